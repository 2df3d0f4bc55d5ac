"""Tests for PII detection. All addresses, numbers and codes are synthetic."""

import random

from docmart.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapConfig,
    find_personal_data,
)
from tests.llm.brute_force import find_seed_spans
from tests.llm.corpora import as_docs, collect_by_id

TEXT_FRAGMENTS = [
    "ann@example.org",
    "a@b",
    "x.y+z@a-b.c.d.",
    "10.0.0.1",
    "1.2.3.256",
    "1.2.3.4.5.6.7.8",
    "007",
    "0001.02.3.4",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "6011000990139424",
    "+45 12 34 56 78",
    "+1 (555) 010-0199",
    "+1 23",
    "@",
    ".",
    "-",
    "+",
    " ",
    "  ",
    "\n",
    "é",
    "😀",
]


def spans_of(row, discovered=False):
    spans = (
        span for span in row["spans"] if (span["kind"] == DISCOVERED_KIND) == discovered
    )
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(600)
    ]
    rows = collect_by_id(find_personal_data(as_docs(spark, texts)))
    for doc_id, text in enumerate(texts):
        seeds = spans_of(rows[doc_id])
        assert seeds == find_seed_spans(text), text
        assert all(
            text[span["start"] : span["end"]] == span["value"]
            for span in rows[doc_id]["spans"]
        )
        for _, start, end in spans_of(rows[doc_id], discovered=True):
            assert all(
                end <= seed_start or seed_end <= start
                for _, seed_start, seed_end in seeds
            )


def test_very_long_runs_neither_overflow_nor_take_quadratic_time(spark):
    runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "1." * 150_000,
        "a@" + "b-" * 150_000,
    ]
    texts = [f"{run} x bo@example.org" for run in runs] + ["a@" + "b." * 150_000]
    rows = collect_by_id(
        find_personal_data(as_docs(spark, texts), BootstrapConfig(passes=1))
    )
    for doc_id, run in enumerate(runs):
        assert spans_of(rows[doc_id])[0] == ("email", len(run) + 3, len(texts[doc_id]))
    assert len(spans_of(rows[3])) == 1 + 150_000 // 4
    assert spans_of(rows[5]) == [("email", 0, 300_001)]


def test_discovered_values_bootstrap_patterns_for_next_pass(spark):
    handles = [f"desk-{i}x7" for i in range(12)]
    texts = [
        "ticket owner: crew-99z9",
        "part number sku-123456 in stock",
        *(f"please contact {handle}" for handle in handles),
        *(f"ticket owner: {handle}" for handle in handles),
        *(f"please contact user{i}@example.org" for i in range(100)),
        # Duplicates of a single seed value do not increase a pattern's support.
        *["part number 10.0.0.1 in stock"] * 50,
    ]
    docs = as_docs(spark, texts)
    one_pass, three_passes = (
        collect_by_id(find_personal_data(docs, BootstrapConfig(passes)))
        for passes in (1, 3)
    )
    assert spans_of(one_pass[2], discovered=True) == [(DISCOVERED_KIND, 15, 23)]
    assert not one_pass[0]["spans"]
    assert [span["value"] for span in three_passes[0]["spans"]] == ["crew-99z9"]
    assert not three_passes[1]["spans"]
