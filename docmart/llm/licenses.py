"""License detection using MinHash LSH over sliding windows, verified by exact containment.

Implemented entirely with Spark expressions; no Python runs on the executors.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import bind
from docmart.llm.corpus import (
    DOCUMENT_KEY,
    annotate_documents,
    select_keyed_texts,
    array_or_empty,
)
from docmart.llm.license_templates import TEMPLATES, LicenseTemplate
from docmart.llm.workspace import Workspace
from docmart.operators.frames import create_literal_df, with_columns_once
from docmart.operators.lookups import join_lookup

SHINGLE_WORDS = 3

# Split words on non-alphanumeric ASCII characters and on Latin-1, general and CJK punctuation.
_SEPARATOR_PATTERN = r"[\x00-/:-@\[-`{-\xBF\x{2000}-\x{206F}\x{3000}-\x{303F}]+"
# Allow for inserted words making a match up to this many times as long as its template.
_WINDOW_SCALE = 1.25
# Window length in strides. Any passage one stride shorter fits entirely within some window.
_STRIDES_PER_WINDOW = 3
# Template shingles and bands are broadcast; these limits keep the broadcast to tens of MB.
_MAX_TEMPLATE_CHARS = 10_000_000
_MAX_TEMPLATES = 5_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    band_rows: int = 2,
) -> DataFrame:
    """Find passages that contain at least ``min_containment`` of a template's 3-word shingles.

    Matching ignores case and punctuation. Each text is split into overlapping windows, with one
    window size per template size class. Shingles that occur in no template are dropped, since they
    cannot increase containment, and identical windows are hashed only once. Candidate templates are
    retrieved by MinHash LSH, using enough bands of ``band_rows`` rows that even the least similar
    true match is missed with probability at most ``miss_probability``. Candidates are then verified
    by exact containment.

    Returns ``docs`` with two added columns. ``licenses`` lists the matches, best first, each with
    ``license``, ``containment``, ``first_word`` (zero-based) and ``last_word``. ``license`` is the
    name of the best match, or null. Each template matches at most once per document. Only the best
    match per passage is kept, ranked by matched minus missing shingles, with ties broken by name.
    Null or empty texts and templates with fewer than three words never match. See
    ``docmart.llm.corpus`` for how duplicate rows and other columns are handled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    with Workspace(docs.sparkSession) as work:
        templates_df = work.save(_prepare_templates(docs, templates, min_containment))
        min_similarity = templates_df.agg(F.min("least_similarity")).first()[0] or 1.0
        bands = _minhash_band_keys(
            required_band_count(min_similarity, band_rows, miss_probability), band_rows
        )
        windows = work.save(
            _find_candidate_windows(
                _explode_shingles(select_keyed_texts(docs)), templates_df
            )
        )
        matches = work.keep(
            _select_best_per_passage(_verify_containment(windows, templates_df, bands))
        )
    return annotate_documents(
        docs,
        matches,
        license=F.get("licenses", 0)["license"],
        licenses=array_or_empty("licenses"),
    )


def required_band_count(
    similarity: float, band_rows: int, miss_probability: float
) -> int:
    """Return the number of bands needed to meet ``miss_probability`` at this Jaccard similarity."""
    p_collision = similarity**band_rows
    return (
        1
        if p_collision >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-p_collision))
    )


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``shingle``, with the ``position`` of its first word."""
    other_cols = [name for name in texts.columns if name != "text"]
    words = F.array_remove(F.split(F.lower("text"), _SEPARATOR_PATTERN), "")
    tokenized = with_columns_once(texts, words=words).filter(
        F.size("words") >= SHINGLE_WORDS
    )
    starts = F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)
    word_cols = (
        F.get("words", F.col("position") + offset) for offset in range(SHINGLE_WORDS)
    )
    return tokenized.select(
        *other_cols, "words", F.explode(starts).alias("position")
    ).select(*other_cols, "position", F.xxhash64(*word_cols).alias("shingle"))


def _prepare_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    """Compute each template's ``shingles``, minimum overlap (``needed``) and window ``stride``."""
    total_chars = sum(len(template.text) for template in templates)
    if total_chars > _MAX_TEMPLATE_CHARS or len(templates) > _MAX_TEMPLATES:
        raise ValueError("too many templates for one scan; split them over several")
    rows = [
        {"template": i, **template._asdict()} for i, template in enumerate(templates)
    ]
    texts = create_literal_df(
        docs.sparkSession, rows, "template int, license string, text string"
    )
    size = F.size("shingles")
    min_overlap = F.col("needed")
    min_stride = F.count("*") * _WINDOW_SCALE / (_STRIDES_PER_WINDOW - 1)
    stride = F.pow(2, F.greatest(F.ceil(F.log2(min_stride)), F.lit(1))).cast("int")
    max_window_size = F.col("stride") * _STRIDES_PER_WINDOW
    return (
        _explode_shingles(texts)
        .groupBy("template", "license")
        .agg(
            F.sort_array(F.collect_set("shingle")).alias("shingles"),
            stride.alias("stride"),
        )
        .withColumn("needed", F.ceil(F.round(size * min_containment, 9)))
        .withColumn(
            "least_similarity", min_overlap / (max_window_size + size - min_overlap)
        )
    )


def _find_candidate_windows(shingles: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the ``hits`` and ``shingles`` of windows with enough template shingles to match."""
    size_classes = templates_df.groupBy("stride").agg(F.min("needed").alias("fewest"))
    template_shingles = templates_df.select(
        F.explode("shingles").alias("shingle"), "stride"
    ).distinct()
    last_id = F.floor(F.col("position") / F.col("stride"))
    window_ids = F.sequence(
        F.greatest(last_id - _STRIDES_PER_WINDOW + 1, F.lit(0)), last_id
    )
    return (
        shingles.join(
            F.broadcast(template_shingles.join(size_classes, "stride")), "shingle"
        )
        .withColumn("window", F.explode(window_ids))
        .groupBy(*DOCUMENT_KEY, "stride", "fewest", "window")
        .agg(F.collect_set(F.struct("shingle", "position")).alias("hits"))
        .withColumn("shingles", F.sort_array(F.array_distinct("hits.shingle")))
        .filter("size(shingles) >= fewest")
        .select(*DOCUMENT_KEY, "stride", "shingles", "hits")
    )


def _minhash_band_keys(n_bands: int, n_rows: int) -> Column:
    """Return an array of MinHash band keys for the ``shingles`` column."""

    def hash_band(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return F.array_min(
                F.transform("shingles", lambda x: F.xxhash64(x, band * n_rows + row))
            )

        return F.xxhash64(band, *map(minhash, range(n_rows)))

    return F.transform(F.sequence(F.lit(1), F.lit(n_bands)), hash_band)


def _verify_containment(
    windows: DataFrame, templates_df: DataFrame, bands: Column
) -> DataFrame:
    """Return one row per window and template it contains, with their ``common`` shingles."""
    content_key = ["stride", "shingles"]
    band_index = templates_df.select(
        "stride", F.explode(bands).alias("band"), "template"
    )
    template_shingles = templates_df.selectExpr(
        "template", "license", "needed", "shingles AS wording"
    )
    match = F.struct("template", "license", "common", F.size("wording").alias("size"))
    verified = (
        windows.select(*content_key)
        .distinct()
        .withColumn("band", F.explode(bands))
        .join(F.broadcast(band_index), ["stride", "band"])
        .select(*content_key, "template")
        .distinct()
        .join(F.broadcast(template_shingles), "template")
        .withColumn("common", F.array_intersect("shingles", "wording"))
        .filter("size(common) >= needed")
        .groupBy(*content_key)
        .agg(F.collect_list(match).alias("matches"))
    )
    return join_lookup(windows, verified, content_key, "inner").select(
        *DOCUMENT_KEY, "hits", F.inline("matches")
    )


def _select_best_per_passage(verified: DataFrame) -> DataFrame:
    positions = F.filter("hits", lambda hit: F.array_contains("common", hit.shingle))[
        "position"
    ]
    match = F.struct(
        "license",
        (F.size("common") / F.col("size")).alias("containment"),
        F.array_min(positions).alias("first_word"),
        (F.array_max(positions) + SHINGLE_WORDS - 1).alias("last_word"),
    )
    ranked = F.struct(
        (F.col("size") - 2 * F.size("common")).alias("cost"), match.alias("match")
    )

    def suppress_overlaps(matches: Column) -> Column:
        def is_best_in_passage(candidate: Column, rank: Column) -> Column:
            midpoint = (candidate.first_word + candidate.last_word) / 2
            higher_ranked = F.slice(matches, 1, rank)
            return ~F.exists(
                higher_ranked, lambda m: midpoint.between(m.first_word, m.last_word)
            )

        return F.filter(matches, is_best_in_passage)

    return (
        verified.groupBy(*DOCUMENT_KEY, "template")
        .agg(F.min(ranked).alias("best"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            bind(
                F.sort_array(F.collect_list("best"))["match"], suppress_overlaps
            ).alias("licenses")
        )
    )
