"""Document quality classifier with hierarchical priors estimated per host and path."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.batches import BatchTransform, map_chunks, find_run_offsets
from docmart.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    annotate_documents,
    hint_shuffle_hash,
    select_keyed_texts,
)
from docmart.llm.marker_words import MARKER_FEATURES, Markers
from docmart.llm.words import TokenizedTexts
from docmart.llm.workspace import Workspace
from docmart.operators.lookups import join_lookup

# ASCII character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".,;:?",
    "exclamations": b"!",
    "bars": b"|",
    "symbols": b"#$%&*+<=>@[\\]^_`{}~",
    "line_breaks": b"\n",
}
_WORD_FEATURES = (
    "log_words",
    "log_word_length",
    "distinct_words",
    "top_word",
    "doubled_words",
)
FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES)

_SITE_KEY = ["host", "path"]
# Bounds on the prior strength, as a pseudo-count of documents.
_STRENGTH_RANGE = (2.0, 1e6)
# Clip site priors so that a document's own evidence always affects its score.
_PRIOR_RANGE = (0.01, 0.99)
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on named columns. ``base_rate`` is the positive rate in training.

    Features are clipped to their training range. Otherwise, length alone would determine the score
    of a text much longer than any training example.
    """

    weights: Mapping[str, float]
    ranges: Mapping[str, tuple[float, float]]
    intercept: float
    base_rate: float

    def log_odds(self) -> Column:
        terms = (
            _clip(F.col(name), *self.ranges[name]) * w
            for name, w in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_examples: int = 100_000,
    max_toxicity: float | None = None,
) -> DataFrame:
    """Score each document's quality from its text and a prior based on its host and path.

    A classifier is fitted on a hash-based sample of at most ``max_examples`` documents with
    ``labels`` (``doc_id``, ``quality`` 0 or 1). Its predictions for all documents are summed per
    ``path`` and per ``host``. A host's positive rate is shrunk toward the global rate, and a path's
    toward that of the rest of its host, each with a prior strength estimated from the variance
    between sites. A document's prior is its path's leave-one-out rate, which is combined with the
    classifier's likelihood ratio to give the posterior.

    Returns ``docs`` with ``text_score`` (classifier only), ``site_prior``, ``quality_score`` and
    ``keep`` (whether the score is at least ``threshold``). A text that is null or has no words
    scores 0. A null host or path is treated as a regular site. Null labels are ignored, and
    multiple labels for one id are averaged; with no labels at all, every text with words scores
    0.5. See ``docmart.llm.corpus`` for how duplicate rows and other columns are handled.

    Toxic text can still score high on quality. If ``max_toxicity`` is set, a second classifier is
    fitted to the ``toxic`` label on the words of at most ``max_examples`` texts, with its own site
    priors. Its posterior is added as ``toxic_score``, and ``keep`` is false above the limit. That
    score is 0 for a text without words, and for all texts if no toxic marker words are found.
    """
    site_texts = select_keyed_texts(
        docs, host=host.cast("string"), path=path.cast("string")
    )
    with Workspace(docs.sparkSession) as workspace:
        features_df = workspace.save(
            _featurize_documents(site_texts, _extract_features, FEATURES)
        )
        classifier = _fit_classifier(
            _sample_labeled_examples(features_df, labels, "quality", max_examples),
            FEATURES,
        )
        results = _compute_posteriors(
            features_df, classifier, "quality_score", workspace
        )
        if max_toxicity is not None:
            sampled_labels = _sample_labeled_examples(
                features_df.select(*DOCUMENT_KEY), labels, "toxic", max_examples
            )
            results = _with_toxicity(results, site_texts, sampled_labels, workspace)
        results = workspace.keep(results)
    score_cols = {
        "text_score": F.zeroifnull("text_score"),
        "site_prior": F.col("site_prior"),
        "quality_score": F.zeroifnull("quality_score"),
    }
    keep = score_cols["quality_score"] >= threshold
    if max_toxicity is not None:
        score_cols["toxic_score"] = F.zeroifnull("toxic_score")
        keep &= score_cols["toxic_score"] <= max_toxicity
    return annotate_documents(docs, results, **score_cols, keep=keep)


def with_site_priors(scored: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``site_prior`` to rows with ``host``, ``path`` and a ``text_score`` in [0, 1]."""
    paths = workspace.save(
        scored.groupBy(*_SITE_KEY).agg(
            F.count("*").alias("n"), F.sum("text_score").alias("good")
        )
    )
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    n, positives, host_n, host_positives = map(
        F.col, ("n", "good", "host_n", "host_good")
    )

    global_rate = F.lit(
        paths.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5))).first()[0]
    )
    host_strength = _estimate_prior_strength(hosts, host_positives, host_n, global_rate)
    other_paths_rate = _smoothed_rate(
        host_positives - positives, host_n - n, global_rate, host_strength
    )
    sites = workspace.save(
        join_lookup(paths, hosts, ["host"]).select(
            *paths.columns, other_paths_rate.alias("host_rate")
        )
    )
    path_strength = _estimate_prior_strength(sites, positives, n, F.col("host_rate"))
    prior = _smoothed_rate(
        positives - F.col("text_score"), n - 1, F.col("host_rate"), path_strength
    )
    return join_lookup(scored, sites, _SITE_KEY).select(
        *scored.columns, prior.alias("site_prior")
    )


def _compute_posteriors(
    features_df: DataFrame,
    classifier: Classifier,
    output_col: str,
    workspace: Workspace,
) -> DataFrame:
    """Compute each document's ``text_score``, ``site_prior`` and posterior (as ``output_col``)."""
    scored = features_df.select(
        *DOCUMENT_KEY,
        *_SITE_KEY,
        _sigmoid(classifier.log_odds()).alias("text_score"),
        (classifier.log_odds() - _logit(F.lit(classifier.base_rate))).alias("evidence"),
    )
    posterior = _sigmoid(F.col("evidence") + _logit(F.col("site_prior")))
    return with_site_priors(scored, workspace).select(
        *DOCUMENT_KEY,
        F.round("text_score", 6).alias("text_score"),
        F.round("site_prior", 6).alias("site_prior"),
        F.round(posterior, 6).alias(output_col),
    )


def _with_toxicity(
    results: DataFrame,
    site_texts: DataFrame,
    sampled_labels: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Add ``toxic_score`` from a classifier fitted on the deduplicated texts of ``sampled_labels``.

    The sampled keys, bounded by ``max_examples``, are broadcast to avoid shuffling the corpus.
    """
    site_texts = site_texts.withColumn("text", F.make_valid_utf8("text"))
    text_labels = sampled_labels.groupBy("text_key").agg(F.avg("label").alias("label"))
    labeled_texts = site_texts.join(F.broadcast(text_labels), "text_key").select(
        "text", "label"
    )
    examples = workspace.save(labeled_texts.distinct())
    markers = Markers.learned(examples)
    if not len(markers.words):
        return results.withColumn("toxic_score", F.lit(0.0))
    training_df = map_chunks(
        examples,
        lambda portion: {"label": portion["label"]} | markers.features(portion),
        ", ".join(f"{name} float" for name in ("label", *MARKER_FEATURES)),
    )
    features_df = workspace.save(
        _featurize_documents(
            site_texts, markers.features, [*MARKER_FEATURES, "log_words"]
        )
    )
    scores = _compute_posteriors(
        features_df,
        _fit_classifier(training_df, MARKER_FEATURES),
        "toxic_score",
        workspace,
    )
    return join_lookup(
        results,
        hint_shuffle_hash(scores.select(*DOCUMENT_KEY, "toxic_score")),
        DOCUMENT_KEY,
    )


def _smoothed_rate(
    positives: Column, n: Column, parent_rate: Column, strength: float
) -> Column:
    """Return the posterior mean of a rate under a beta prior, clipped to ``_PRIOR_RANGE``."""
    return _clip((positives + strength * parent_rate) / (n + strength), *_PRIOR_RANGE)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _estimate_prior_strength(
    sites: DataFrame, positives: Column, n: Column, parent_rate: Column
) -> float:
    """Estimate the beta-binomial prior strength by the method of moments.

    The strength is high when sites differ only by sampling noise.
    """
    variance = parent_rate * (1 - parent_rate)
    excess_variance = F.sum((positives - n * parent_rate) ** 2 / n - variance)
    correlation = sites.agg(
        F.try_divide(excess_variance, F.sum((n - 1) * variance))
    ).first()[0]
    strength = 1 / correlation - 1 if correlation and correlation > 0 else np.inf
    return float(np.clip(strength, *_STRENGTH_RANGE))


def _featurize_documents(
    site_texts: DataFrame, feature_fn: BatchTransform, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute features for documents with at least one word.

    A document that appears on several sites is assigned to the first in sort order.
    """

    def featurize_batch(portion: pa.RecordBatch) -> dict[str, object]:
        features = {
            name: values.astype(np.float32)
            for name, values in feature_fn(portion).items()
        }
        return {name: portion[name] for name in (*DOCUMENT_KEY, *_SITE_KEY)} | features

    feature_schema = ", ".join(f"{name} float" for name in feature_cols)
    df = map_chunks(
        site_texts,
        featurize_batch,
        f"{DOCUMENT_KEY_SCHEMA}, host string, path string, {feature_schema}",
    )
    first_row = F.min(F.struct(*_SITE_KEY, *feature_cols)).alias("row")
    return (
        df.filter("log_words > 0")
        .groupBy(*DOCUMENT_KEY)
        .agg(first_row)
        .select(*DOCUMENT_KEY, "row.*")
    )


def _extract_features(portion: pa.RecordBatch) -> dict[str, np.ndarray]:
    words = TokenizedTexts(portion["text"])
    byte_lengths = np.diff(words.offsets)
    word_counts = np.maximum(words.counts, 1)
    spans = pairwise(words.offsets.tolist())
    byte_histograms = np.array(
        [np.bincount(words.data[a:b], minlength=256) for a, b in spans]
    )
    features = {
        name: np.sqrt(byte_histograms[:, list(chars)].sum(axis=1) / byte_lengths)
        for name, chars in _CHARACTER_CLASSES.items()
    }

    def compute_word_fraction(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(word_counts)) / word_counts

    hashes = words.hashes()
    text_idx = np.repeat(np.arange(len(word_counts)), words.counts)
    features["doubled_words"] = 1 - compute_word_fraction(
        text_idx[find_run_offsets(text_idx, hashes)[:-1]]
    )
    for start, end in pairwise(words.bounds.tolist()):
        hashes[start:end].sort()
    run_offsets = find_run_offsets(text_idx, hashes)
    max_word_freq = np.ones(len(word_counts), np.int64)
    np.maximum.at(max_word_freq, text_idx[run_offsets[:-1]], np.diff(run_offsets))
    features["top_word"] = (max_word_freq - 1) / word_counts
    features["distinct_words"] = compute_word_fraction(text_idx[run_offsets[:-1]])
    features["log_words"] = np.log1p(words.counts)
    features["log_word_length"] = np.log(byte_lengths / word_counts)
    return features


def _sample_labeled_examples(
    df: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labeled rows by hash, adding ``label_col`` as ``label``."""
    raw_label = (
        F.col(label_col) if label_col in map(str.lower, labels.columns) else F.lit(None)
    )
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long"), raw_label.cast("double").alias("label")
        )
        .filter("doc_id IS NOT NULL AND label BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    examples = df.join(valid_labels, "doc_id")
    bucket = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(max(examples.count(), 1)))
    return (
        examples.filter(bucket < max_examples)
        .orderBy(bucket, *DOCUMENT_KEY)
        .limit(max_examples)
    )


def _fit_classifier(examples: DataFrame, feature_cols: Sequence[str]) -> Classifier:
    """Fit a logistic regression on standardized features using Newton's method.

    A ridge penalty keeps the weights finite when the classes are separable.
    """
    table = examples.select("label", *feature_cols).toArrow()
    if not table.num_rows:
        return Classifier({}, {}, 0.0, 0.5)
    features = np.column_stack(
        [table[name].to_numpy() for name in feature_cols]
    ).astype(float)
    labels = table["label"].to_numpy().astype(float)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * predicted * (1 - predicted)) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - ridge @ weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / scale
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    intercept = float(weights[-1] - coefficients @ mean)
    ranges = dict(
        zip(
            feature_cols,
            zip(features.min(axis=0).tolist(), features.max(axis=0).tolist()),
        )
    )
    return Classifier(
        dict(zip(feature_cols, coefficients.tolist())), ranges, intercept, base_rate
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
