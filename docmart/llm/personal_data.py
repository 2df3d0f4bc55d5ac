"""Finding personal data: fixed rules give seeds, and the contexts of those teach further patterns.

Everything here is a Spark expression; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.functions.arrays import bind, case_when
from docmart.llm.corpus import (
    DOCUMENT_KEY,
    annotate_documents,
    select_keyed_texts,
    array_or_empty,
)
from docmart.llm.workspace import Workspace
from docmart.operators.lookups import join_lookup

# Seed regexes. Possessive quantifiers and lookbehinds keep matching linear on very long runs.
SEED_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
PII_KINDS = (*SEED_RULES, DISCOVERED_KIND)

# Candidate identifier: a token containing a digit or @, optionally followed by more digit groups.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9_.%+@/-])(?=[A-Za-z_.%+/-]*+[0-9@])"
    r"[A-Za-z0-9_.%+@/-]+[A-Za-z0-9](?:(?<=[0-9]) [0-9]{2,}+(?![.,]?[\p{L}0-9-]))*+"
)
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 40
_CONTEXT_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence is ``sum(scores) / (count + smoothing)`` over the distinct values it
    matches. It is trusted if it reaches ``min_confidence`` and at least ``min_support`` of those
    values are already scored. Seeds score 1; other values get the confidence of their best trusted
    pattern.
    """

    passes: int = 3
    min_confidence: float = 0.7
    min_support: int = 3
    smoothing: float = 1.0


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans`` locating email and IP addresses, card and phone numbers and other identifiers.

    Each seed rule finds its leftmost non-overlapping matches and drops those that fail validation:
    IP octets must be at most 255, cards need 16 to 19 digits and a valid Luhn checksum, and phone
    numbers need 8 to 15 digits. The words around seeds and candidate identifiers form lexical
    patterns. Patterns and values are scored alternately, so a value found in one pass supports new
    patterns in the next. Candidates matched by trusted patterns become ``identifier`` spans; they
    never overlap or replace a seed.

    A span has ``kind``, ``start``, ``end`` (zero-based code points, end exclusive), ``value`` and
    ``confidence``. Spans are ordered by kind as in ``PII_KINDS``, then by start. Null and empty
    texts have no spans, and duplicate values count once per pattern. See ``docmart.llm.corpus``
    for how duplicate rows and other columns are handled.
    """
    with Workspace(docs.sparkSession) as workspace:
        mentions = workspace.save(_extract_mentions(select_keyed_texts(docs)))
        scores = _bootstrap_scores(mentions, bootstrap, workspace)
        span = F.struct(
            "kind", "start", "end", "value", F.col("score").alias("confidence")
        )
        sortable_span = F.struct(
            F.array_position(F.lit(list(PII_KINDS)), F.col("kind")), span.alias("span")
        )
        doc_spans = workspace.keep(
            join_lookup(mentions.drop("patterns"), scores, ["value"], "inner")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
        )
    return annotate_documents(docs, doc_spans, spans=array_or_empty("spans"))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and candidates that overlap no seed, with their offsets and context patterns."""
    rules = SEED_RULES | {DISCOVERED_KIND: _CANDIDATE_PATTERN}
    matches = (
        texts.filter(F.col("text").rlike("[0-9@]"))
        .select(
            *DOCUMENT_KEY,
            F.inline(F.concat(*(_find_rule_matches(*rule) for rule in rules.items())))
        )
        .distinct()
        .repartition(*DOCUMENT_KEY)
    )
    running_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    valid_matches = (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(running_window)
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(_passes_check(F.col("kind"), F.col("value")))
    )
    is_seed = F.col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        valid_matches.withColumn(
            "is_clear", is_seed | ~F.coalesce(overlaps_seed, F.lit(False))
        )
        .filter("is_clear")
        .select(
            *DOCUMENT_KEY,
            "kind",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns")
        )
    )


def _find_rule_matches(kind: str, regex: str) -> Column:
    """Find regex matches in ``text``, each with its context and distance from the previous match."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def attach_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split("text", regex))
        return bind(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    return bind(F.regexp_extract_all("text", F.lit(regex), 0), attach_context)


def _passes_check(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    checks = {
        "ip": F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        "card": F.length(digits).between(16, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(8, 15),
        DISCOVERED_KIND: F.length(value) >= _MIN_CANDIDATE_CHARS,
    }
    return case_when(
        ((kind == name, check) for name, check in checks.items()), otherwise=True
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _context_patterns() -> Column:
    """Build patterns from the one or two tokens before a mention, the two after, and one per side."""

    def tokenize(context_col: str) -> Column:
        normalized = F.regexp_replace(F.lower(context_col), "[0-9]+", "0")
        return F.regexp_extract_all(normalized, F.lit(_CONTEXT_TOKEN_PATTERN), 0)

    before, after = (tokenize(context_col) for context_col in ("before", "after"))
    second_last, last = (F.try_element_at(before, F.lit(index)) for index in (-2, -1))
    first, second = (F.try_element_at(after, F.lit(index)) for index in (1, 2))
    placeholder = F.lit(" <value> ")
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            F.concat(last, placeholder),
            F.concat(second_last, space, last, placeholder),
            F.concat(last, placeholder, first),
            F.concat(placeholder, first, space, second),
        )
    )


def _bootstrap_scores(
    mentions: DataFrame, bootstrap: BootstrapConfig, workspace: Workspace
) -> DataFrame:
    """Return ``value`` and ``score`` for the seeds and all values matched by trusted patterns."""
    edges = workspace.save(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    seeds = mentions.filter(F.col("kind") != DISCOVERED_KIND).select(
        "value", F.lit(1.0).alias("score")
    )
    scores = workspace.save(seeds.distinct())
    for _ in range(bootstrap.passes):
        confidence = F.sum("score") / (F.count("*") + bootstrap.smoothing)
        trusted_patterns = (
            join_lookup(edges, scores, ["value"])
            .groupBy("pattern")
            .agg(
                F.round(confidence, 9).alias("confidence"),
                F.count("score").alias("support"),
            )
            .filter(F.col("confidence") >= bootstrap.min_confidence)
            .filter(F.col("support") >= bootstrap.min_support)
        )
        matched_values = join_lookup(
            edges, trusted_patterns, ["pattern"], "inner"
        ).select("value", "confidence")
        max_score = F.max("score").alias("score")
        scores = workspace.save(
            scores.union(matched_values).groupBy("value").agg(max_score)
        )
    return scores
