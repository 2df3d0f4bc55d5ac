"""URL filtering by hashed host-suffix and path-prefix expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.corpus import stash_columns, restore_columns
from docmart.llm.text import ascii_lower
from docmart.operators.lookups import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Judge each ``url`` by ``rules``, a table of any size with ``host``, ``path`` and ``verdict``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's. Each URL is
    expanded into its host suffixes times its folder prefixes, as deep as the deepest rule. These
    expressions meet the rules in an equi-join on the first ``prefix_bytes`` of their SHA-256
    digests, and a hit counts once the full digests agree. The longest rule wins; among equally
    long ones a block, and then the longer host.

    Returns ``pages`` with ``host``, ``path``, ``rule`` (like ``example.com/de/``, or null) and
    ``verdict``, which is ``default`` without a rule. A URL that is null or has no ``://`` has an
    empty host and path. A rule with a null path fits every path; one without a host, or with
    another verdict than allow or block, is ignored. Repeated pages are judged alike, repeated
    rules count once, and other columns pass through unless they are named like a result.
    """
    host, path = (
        F.regexp_extract(F.col("url").cast("string"), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    urls = stash_columns(pages, "url").withColumns(
        {
            "host": F.coalesce(ascii_lower(host), F.lit("")),
            "path": F.coalesce(path, F.lit("")),
        }
    )
    listed = _prepare_rules(rules)
    hits = _with_digest_prefix(
        _build_lookup_digests(urls, listed), "digest", prefix_bytes
    ).join(_with_digest_prefix(listed, "rule_digest", prefix_bytes), "prefix")
    precedence = F.struct(
        F.length("rule"),
        F.col("verdict") == BLOCK,
        F.length("rule_host"),
        "rule",
        "verdict",
    )
    # An equality of the digests would be made part of the join key, which is to stay short.
    winners = (
        hits.filter("contains(digest, rule_digest) AND startswith(path, rule_path)")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    return restore_columns(
        join_lookup(urls, winners, ["host", "path"]),
        pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """The valid rules. One whose path ends inside a name is listed under that name's folder."""
    folder = F.regexp_extract("rule_path", "(?s)^.*/", 0)
    return (
        rules.select(
            ascii_lower(F.col("host")).alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
            "verdict",
        )
        .filter((F.col("rule_host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("rule_digest", _digest(F.concat("rule_host", folder)))
    )


def _build_lookup_digests(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """Per distinct host and path, the digest of each host suffix followed by each folder prefix."""
    dots, slashes = listed.agg(
        F.max(_count_occurrences("rule_host", ".")),
        F.max(_count_occurrences("rule_path", "/")),
    ).first()
    labels = F.sequence(
        F.lit(1), F.least(_count_occurrences("host", "."), F.lit(dots or 0)) + 1
    )
    depths = F.sequence(
        F.lit(0), F.least(_count_occurrences("path", "/"), F.lit(slashes or 0))
    )
    suffix = F.expr("substring_index(host, '.', -labels)")
    folder = F.expr("if(depth = 0, '', substring_index(path, '/', depth) || '/')")
    return (
        urls.select("host", "path")
        .distinct()
        .withColumn("labels", F.explode(labels))
        .withColumn("depth", F.explode(depths))
        .select("host", "path", _digest(F.concat(suffix, folder)).alias("digest"))
    )


def _with_digest_prefix(rows: DataFrame, digest: str, prefix_bytes: int) -> DataFrame:
    return rows.withColumn("prefix", F.substring(digest, 1, prefix_bytes))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _count_occurrences(text: str, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))
