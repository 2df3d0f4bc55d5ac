"""Tests for the corpus queries and pipeline on the sample tables."""

from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from docmart.llm import queries, sql
from tests.llm import brute_force
from tests.llm.corpora import as_docs, collect_by_id
from tests.support.results import assert_same_rows, rows_of, table_rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in table_rows(sample_dir, "documents")
    }


@pytest.fixture(scope="module")
def items(sample_dir):
    return [
        " ".join(row["text"].split()) for row in table_rows(sample_dir, "benchmark")
    ]


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, sql.NEAREST_VECTORS_SQL),
        (queries.url_verdicts, sql.URL_VERDICTS_SQL),
        (queries.similarity_classes, sql.SIMILARITY_CLUSTERS_SQL),
        (queries.deduplicated_passages, sql.DEDUPLICATED_PASSAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(statement).to_arrow_table()
    result = query(spark, sample_dir).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, rows_of(expected))


def test_similarity_classes_counts_direct_links_per_document(spark, tmp_path):
    words = [f"w{i}" for i in range(110)]
    chain = [" ".join(words[offset : offset + 102]) for offset in (0, 4, 8, 8)]
    as_docs(spark, [*chain, "alone"]).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, 100, 0, 1),
        (1, 100, 0, 3),
        (2, 100, 0, 2),
        (3, 100, 0, 2),
        (4, 1, 4, 0),
    ]
    assert_same_rows(queries.similarity_classes(spark, str(tmp_path)), expected)


def test_pii_spans_match_regex_reference(spark, sample_dir, texts):
    rows = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    for doc_id, text in texts.items():
        seeds = [":".join(map(str, span)) for span in brute_force.find_seed_spans(text)]
        assert rows[doc_id]["base_sha256"] == digest(",".join(seeds))
        assert rows[doc_id]["spans"].startswith(",".join(seeds))
        for pii_type in ("email", "ip", "card", "phone"):
            assert rows[doc_id][f"n_{pii_type}"] == sum(
                seed.startswith(pii_type) for seed in seeds
            )


def test_token_digests_match_tiktoken(spark, sample_dir, texts):
    ids = {
        i: brute_force.production_tokenizer().encode_ordinary(t)
        for i, t in texts.items()
    }
    expected = [
        (i, len(ids[i]), digest(",".join(map(str, ids[i]))), digest(texts[i]))
        for i in texts
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_detected_licenses_match_substring_search(spark, sample_dir, texts):
    rows = collect_by_id(queries.license_matches(spark, sample_dir))
    for doc_id, text in texts.items():
        expected = {
            license_id for notice, license_id in NOTICES.items() if notice in text
        }
        assert {match["license"] for match in rows[doc_id]["licenses"]} == expected


def test_detects_verbatim_leaks_with_few_extra_matches(spark, sample_dir, texts, items):
    rows = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    flagged = {doc_id for doc_id, row in rows.items() if row["contaminated"]}
    normalized = {doc_id: " ".join(text.split()) for doc_id, text in texts.items()}
    verbatim = {
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in items)
    }
    assert verbatim and verbatim <= flagged and len(flagged) < 1.5 * len(verbatim)


def test_line_dedup_removes_only_lines_seen_in_earlier_documents(
    spark, sample_dir, texts
):
    rows = collect_by_id(queries.deduplicated_lines(spark, sample_dir))
    seen_lines, seen_texts = set(), set()
    for doc_id, text in texts.items():
        lines, retained = (
            set(map(str.strip, t.split("\n"))) for t in (text, rows[doc_id]["text"])
        )
        assert lines - retained <= seen_lines
        assert text not in seen_texts or retained == {""}
        seen_lines |= lines
        seen_texts.add(text)


def test_pipeline_outputs_deduplicated_clean_documents(spark, sample_dir, texts, items):
    rows = collect_by_id(corpus_pipeline.run(spark, sample_dir))
    decoded = [
        brute_force.production_tokenizer().decode(row["token_ids"])
        for row in rows.values()
    ]
    assert all(row["round_trips"] for row in rows.values())
    assert list(map(len, decoded)) == [row["n_chars"] for row in rows.values()]
    assert not any(
        links for _, _, links in brute_force.similarity_clusters(decoded, 5, 0.8)
    )
    corpus_text = " ".join(" ".join(decoded).split())
    assert not any(item in corpus_text for item in items)
    low_quality = {
        row["doc_id"] for row in table_rows(sample_dir, "labels") if row["quality"] == 0
    }
    assert len(low_quality & rows.keys()) < 0.1 * len(low_quality) and len(
        rows
    ) > 0.7 * len(texts)
