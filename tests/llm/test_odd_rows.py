"""Test each operator and stage on nulls, blank and long texts, duplicates and name collisions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docmart.llm import bpe
from docmart.llm.decontamination import find_leaks
from docmart.llm.jaccard_join import link_similar_documents
from docmart.llm.licenses import scan_licenses
from docmart.llm.line_dedup import remove_common_blocks
from docmart.llm.personal_data import find_personal_data
from docmart.llm.quality import score_quality
from docmart.llm.queries import load_vocabulary, read_table
from docmart.llm.substring_dedup import remove_repeats
from tests.llm.corpora import random_words

_rng = random.Random(1)
# The email address is synthetic.
FLAGGED_TEXT = (
    " ".join(random_words(_rng, 60)) + " ann@example.org. All rights reserved."
)
OTHER_TEXT = " ".join(random_words(_rng, 60))
LONG_TEXT = "\n".join(" ".join(random_words(_rng, 10)) for _ in range(12_000))
ROWS = {
    "no id": (None, FLAGGED_TEXT),
    "nothing": (None, None),
    "null": (1, None),
    "empty": (2, ""),
    "blank": (3, " \n\t"),
    "first": (4, FLAGGED_TEXT),
    "first again": (4, FLAGGED_TEXT),
    "copy": (5, FLAGGED_TEXT),
    "same id": (5, OTHER_TEXT),
    "long": (6, LONG_TEXT),
    "long and marked": (7, f"{LONG_TEXT}\n{FLAGGED_TEXT}"),
}
FLAGGED_ROWS = {"no id", "first", "first again", "copy", "long and marked"}
ROWS_WITH_WORDS = FLAGGED_ROWS | {"same id", "long"}
DUPLICATE_ROWS = {"copy", "long and marked"}
# Column names that collide with output or intermediate columns, need quoting, or are duplicated.
CONFLICTING_COLUMNS = [
    "text_key",
    "shelved_0",
    "blocks",
    "removed",
    "Spans",
    "starts",
    "keep",
    "host",
    "licenses",
    "n_links",
    "component_id",
    "leaks",
    "contaminated",
    "n_removed_lines",
    "n_words",
    "token_ids",
    "decoded",
    "a.b`c",
    "count",
    "count",
]


def labels(docs):
    return docs.sparkSession.createDataFrame(
        [(4, 1), (4, 1), (6, 1)], "doc_id long, quality int"
    )


def benchmark(docs):
    return docs.sparkSession.createDataFrame(
        [(1, FLAGGED_TEXT)], "item_id long, text string"
    )


# Operator name -> (transform, SQL predicate on its output, rows expected to match).
OPERATORS = {
    "lines": (
        remove_common_blocks,
        "n_removed_lines > 0 AND text = ''",
        DUPLICATE_ROWS,
    ),
    "passages": (remove_repeats, "n_removed = n_words AND n_words > 0", DUPLICATE_ROWS),
    "similarity": (
        lambda docs: link_similar_documents(docs, count_links=True),
        "component_id < doc_id AND n_links = 1",
        DUPLICATE_ROWS,
    ),
    "personal data": (
        find_personal_data,
        "spans.value = array('ann@example.org')",
        FLAGGED_ROWS,
    ),
    "licenses": (scan_licenses, "size(licenses) = 1", FLAGGED_ROWS),
    "leaks": (
        lambda docs: find_leaks(docs, benchmark(docs)),
        "contaminated",
        FLAGGED_ROWS,
    ),
    "quality": (
        lambda docs: score_quality(docs, labels(docs), F.col("source"), F.col("lang")),
        "keep",
        ROWS_WITH_WORDS,
    ),
    "tokens": (
        lambda docs: bpe.encode(docs, load_vocabulary(), decoded=True),
        "size(token_ids) > 0 AND string(decoded) = text",
        ROWS_WITH_WORDS | {"blank"},
    ),
}
KEPT_BY_STAGE = {
    "quality_classifier": ROWS_WITH_WORDS,
    "line_dedup": ROWS.keys() - DUPLICATE_ROWS,
    "ngram_jaccard_join": ROWS.keys() - DUPLICATE_ROWS,
    "benchmark_decontamination": ROWS.keys() - FLAGGED_ROWS,
    "byte_level_bpe": set(ROWS),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd-corpus"))
    rows = [(*row, None, None, None, name) for name, row in ROWS.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, name string"
    docs = spark.createDataFrame(rows, schema)
    tables = {"documents": docs, "labels": labels(docs), "benchmark": benchmark(docs)}
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return read_table(spark, folder, "documents").select("*", *extra_columns)


def names(df):
    return Counter(row.name for row in df.select("name").collect())


@pytest.mark.parametrize("operator", OPERATORS)
def test_operator_handles_edge_case_rows(docs, operator):
    transform, predicate, expected = OPERATORS[operator]
    result = transform(docs)
    rows = result.selectExpr(
        "name", predicate, "text_key", "shelved_0", "`a.b``c`"
    ).collect()
    assert sorted(row[0] for row in rows) == sorted(ROWS)
    assert {row[0] for row in rows if row[1]} == expected
    assert {value for row in rows for value in row[2:]} == {"extra"}
    assert all(
        old.lower() == new.lower() for old, new in zip(docs.columns, result.columns)
    )


@pytest.mark.parametrize("operator", ["passages", "personal data", "licenses"])
def test_standalone_operator_handles_empty_input(docs, operator):
    assert OPERATORS[operator][0](docs.filter("doc_id < 0")).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_retains_expected_edge_case_rows(spark, docs, folder, name, stage):
    result = stage(spark, docs, folder)
    assert names(result) == Counter(KEPT_BY_STAGE[name])
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.tokenize


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, docs, folder, name, stage):
    assert stage(spark, docs.filter("doc_id < 0"), folder).collect() == []
