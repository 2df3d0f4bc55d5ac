"""Predict a specimen's finding code from the words in its conclusion.

Each word votes for the code whose probability it increases most, weighted by the square of that
gain. Words that occur everywhere have no gain and do not contribute. The model is a table with one
row per word, applied with a regular join, so the vocabulary and the set of codes can be any size.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.feeds import DIAGNOSIS, REPORT_TEXTS
from docmart.functions.text import normalize_code, is_blank
from docmart.mart import Mart
from docmart.operators.lookups import join_lookup
from docmart.operators.ordered import ordered_concat_agg, concat_per_slice
from docmart.operators.picking import get_first_per_key, get_last_per_key
from docmart.reports.extracts import get_text_fragments
from docmart.scratch import Scratch
from docmart.sources.store import Replace, Store

WORD_WEIGHTS = "word_votes"
SUGGESTIONS = "suggested_codes"
ACCURACY = "suggestion_accuracy"

# Scale weights to integers so their sums do not depend on summation order.
_WEIGHT_SCALE = 10**6

_LETTER, _GAP = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]"
_BOUNDARY_WORDS_PATTERN = rf"\A{_LETTER}++|(?<!{_LETTER}){_LETTER}++\z"
_INTERIOR_TEXT_PATTERN = rf"(?s){_GAP}(?:.*{_GAP})?"


class Conclusions(NamedTuple):
    """Specimen labels and conclusion text.

    ``specimens`` has one row per ``mate_id``, with its ``label`` and ``held_out`` flag.
    ``passages`` holds each specimen's words in ``text``, split across a few rows.
    """

    specimens: DataFrame
    passages: DataFrame


@dataclass(frozen=True)
class WordWeightModel:
    """Weighted-vote classifier over words.

    ``votes`` has the columns ``word``, ``code`` and ``weight``. ``commonest`` is the most frequent
    label, used as the fallback when no word matches.
    """

    votes: DataFrame
    commonest: str | None

    def predict(self, specimens: DataFrame, passages: DataFrame) -> DataFrame:
        """Return ``specimens`` with a ``predicted_code`` column."""
        matched_votes = join_lookup(
            _explode_words(passages, "mate_id"), self.votes, ["word"], "inner"
        )
        scores = matched_votes.groupBy("mate_id", "code").agg(
            F.expr("sum(weight) AS score")
        )
        top_codes = get_last_per_key(scores, ["mate_id"], ["score", "code"])
        predicted = F.coalesce("code", F.lit(self.commonest)).alias("predicted_code")
        return specimens.join(top_codes, "mate_id", "left").select(
            *specimens.columns, predicted
        )


def read_conclusions(mart: Mart, scratch: Scratch) -> Conclusions:
    """Read the specimens that have a conclusion, labelled with their first finding.

    About 20% are held out. The split is based on text length, so duplicate texts never appear in
    both the training and the held-out set. Very long texts stay split into parts: only the words at
    part boundaries, which may have been cut in two, are concatenated.
    """
    nonblank_texts = mart[REPORT_TEXTS["KONK"]].filter(~is_blank("fritekst"))
    fragments = get_text_fragments(nonblank_texts, F.col("fritekst"))
    parts = scratch.save(
        concat_per_slice(fragments, ["mate_id"], ["place", "row_id"], "text")
    )
    interior_texts = parts.select(
        "mate_id", F.regexp_replace("text", _BOUNDARY_WORDS_PATTERN, "")
    )
    boundary_words = parts.withColumns(
        {
            "length": F.length("text"),
            "text": F.regexp_replace("text", _INTERIOR_TEXT_PATTERN, " "),
        }
    )
    boundary_texts = boundary_words.groupBy("mate_id").agg(
        ordered_concat_agg("text", ["part_no"]),
        F.expr("sum(length) % 5 = 0 AS held_out"),
    )

    codes = mart[DIAGNOSIS].select("parent_id", "row_id", normalize_code("snomedkode"))
    findings = codes.toDF("mate_id", "row_id", "label").filter("startswith(label, 'M')")
    labels = get_first_per_key(findings, ["mate_id"], ["row_id"])
    labelled = scratch.save(boundary_texts.join(labels, "mate_id", "left"))
    return Conclusions(
        labelled.select("mate_id", "label", "held_out"),
        labelled.select("mate_id", "text").union(interior_texts),
    )


def train(specimens: DataFrame, passages: DataFrame) -> WordWeightModel:
    """Train a model on the given specimens only. Every specimen must have a label."""
    label_counts = specimens.groupBy("label").agg(F.expr("count(*) AS label_rows"))
    total, majority_label = label_counts.selectExpr(
        "coalesce(sum(label_rows), 1)", "max_by(label, struct(label_rows, label))"
    ).head()
    examples = join_lookup(passages, specimens, ["mate_id"], "inner")
    pair_counts = _explode_words(examples, "label").groupBy("word", "label").count()
    word_counts = pair_counts.groupBy("word").agg(F.expr("sum(count) AS word_rows"))
    # Smooth the denominator by 1 so that a word seen only once does not get probability 1.
    gains = join_lookup(
        join_lookup(pair_counts, word_counts, ["word"]), label_counts, ["label"]
    ).selectExpr(
        "word",
        "label AS code",
        f"count / (word_rows + 1) - label_rows / {total} AS gain",
    )
    top_gains = get_last_per_key(gains.filter("gain > 0"), ["word"], ["gain", "code"])
    weight = f"ceil(gain * gain * {_WEIGHT_SCALE}) AS weight"
    return WordWeightModel(top_gains.selectExpr("word", "code", weight), majority_label)


def suggest_codes(mart: Mart, store: Store) -> DataFrame:
    """Train, suggest a code for every conclusion, and write the model and its held-out accuracy."""
    with Scratch(store.spark) as scratch:
        specimens, passages = read_conclusions(mart, scratch)
        model = train(specimens.filter("label IS NOT NULL AND NOT held_out"), passages)
        store.commit(
            {WORD_WEIGHTS: Replace(model.votes)}, {"commonest_code": model.commonest}
        )
        store.commit(
            {SUGGESTIONS: Replace(load_model(store).predict(specimens, passages))}
        )
    suggestions = store.read(SUGGESTIONS)
    store.commit(
        {ACCURACY: Replace(_evaluate_accuracy(suggestions, model.commonest), "json")}
    )
    return suggestions


def load_model(store: Store) -> WordWeightModel:
    return WordWeightModel(store.read(WORD_WEIGHTS), store.notes["commonest_code"])


def _explode_words(passages: DataFrame, key_column: str) -> DataFrame:
    words = F.explode(F.regexp_extract_all("text", F.lit(f"{_LETTER}+"), 0)).alias(
        "word"
    )
    return passages.select(key_column, words).withColumn("word", F.lower("word"))


def _evaluate_accuracy(suggestions: DataFrame, majority_label: str | None) -> DataFrame:
    held_out = suggestions.filter("held_out AND label IS NOT NULL")
    return held_out.withColumn("commonest", F.lit(majority_label)).selectExpr(
        "count(*) AS held_out_rows",
        "avg(int(label = predicted_code)) AS accuracy",
        "avg(int(label = commonest)) AS commonest_label_accuracy",
    )
