import random
from itertools import pairwise, product
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docmart.llm import line_dedup
from docmart.llm.line_dedup import find_patience_matches, remove_common_blocks
from tests.llm.corpora import as_docs, collect_by_id, random_words

sequences = st.lists(st.integers(0, 9), max_size=14)


@given(sequences, sequences)
def test_matches_are_equal_elements_in_order(left, right):
    matches = find_patience_matches(left, right)
    assert all(left[a] == right[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))


@given(st.permutations(range(9)), st.permutations(range(3, 12)))
def test_distinct_lines_yield_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_line in left:
        prev_row = list(row)
        for j, right_line in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_line == right_line
                else max(row[j], prev_row[j + 1])
            )
    assert len(find_patience_matches(left, right)) == row[-1]


def test_alignment_anchors_on_unique_lines():
    assert find_patience_matches([1, 0, 0, 0, 7, 2], [3, 7, 0, 0, 0, 4]) == [(4, 1)]


def test_removes_common_blocks_only_from_later_document(spark):
    rng = random.Random(1)
    a, b, c, d, x, y, z = (" ".join(random_words(rng, 10)) for _ in range(7))
    texts = [
        "\n".join([a, b, "ok", c, d]),
        "\n".join([x, f"  {a}\r", b, y, d]),
        "\n".join([z, "ok", x, "the end"]),
        "\n".join([a, b, "ok", c, d]),
        "short",
        "short",
    ]
    rows = collect_by_id(remove_common_blocks(as_docs(spark, texts)))
    expected = [texts[0], f"{x}\n{y}", f"{z}\nok\nthe end", "", "short", ""]
    assert [rows[doc_id]["text"] for doc_id in range(6)] == expected
    assert [tuple(block.values()) for block in rows[1]["removed_blocks"]] == [
        (1, 2, 0),
        (4, 1, 0),
    ]
    assert [rows[doc_id]["n_removed_lines"] for doc_id in range(6)] == [
        0,
        3,
        1,
        5,
        0,
        1,
    ]


def test_deduplicates_long_boilerplate_line_and_large_near_duplicate_cluster(spark):
    rng = random.Random(2)
    boilerplate = " ".join(random_words(rng, 10))
    body = [" ".join(random_words(rng, 6)) for _ in range(8)]
    unique_lines = [" ".join(random_words(rng, 8)) for _ in range(200)]
    unrelated_texts = [f"{boilerplate}\n{line}" for line in unique_lines[:100]]
    near_duplicates = [
        "\n".join([*body[:4], line, *body[4:]]) for line in unique_lines[100:]
    ]
    rows = collect_by_id(
        remove_common_blocks(as_docs(spark, unrelated_texts + near_duplicates))
    )
    expected = [
        unrelated_texts[0],
        *unique_lines[1:100],
        near_duplicates[0],
        *unique_lines[101:],
    ]
    assert [rows[doc_id]["text"] for doc_id in range(200)] == expected


def test_block_removal_depends_on_size_not_document_frequency(spark):
    texts, expected = [], []
    for num_docs, widths in product(
        [16, 17, 60], [(39,), (40,), (199,), (19, 20), (13, 13, 14)]
    ):
        block = "\n".join(
            f"{len(texts)} {i}".ljust(width, "x") for i, width in enumerate(widths)
        )
        for i in range(num_docs):
            unique_line = f"own {len(texts)}"
            texts.append(f"{unique_line}\n{block}")
            expected.append(unique_line if i and sum(widths) >= 40 else texts[-1])
    rows = collect_by_id(remove_common_blocks(as_docs(spark, texts)))
    assert [rows[doc_id]["text"] for doc_id in range(len(texts))] == expected


def test_compares_against_every_earlier_document_sharing_a_rare_line(spark):
    rng = random.Random(4)
    x, y, b, c = (" ".join(random_words(rng, 12)) for _ in range(4))
    texts = [f"{x}\n{y}", f"{y}\n{x}\n{b}", f"{y}\n{x}\n{c}"]
    rows = collect_by_id(remove_common_blocks(as_docs(spark, texts)))
    assert {"first_line": 0, "n_lines": 2, "source_id": 1} in rows[2]["removed_blocks"]
    assert [rows[doc_id]["text"] for doc_id in range(3)] == [texts[0], b, c]


def assert_matches_pairwise_dedup(spark, documents):
    """Assert that exactly the common blocks are removed, including all found by pairwise diffs."""
    rows = collect_by_id(
        remove_common_blocks(as_docs(spark, map("\n".join, documents)))
    )
    for doc_id, lines in enumerate(documents):
        min_chars, runs = min(40, len("".join(lines))), []
        for earlier_lines in documents[:doc_id]:
            runs += line_dedup._find_contiguous_runs(
                find_patience_matches(lines, earlier_lines)
            )
            for i, j in product(range(len(lines)), range(len(earlier_lines))):
                runs.append((i, len(commonprefix([lines[i:], earlier_lines[j:]]))))
        blocks = [
            range(i, i + n)
            for i, n in runs
            if len("".join(lines[i : i + n])) >= min_chars
        ]
        removed_indices = set().union(*blocks) if min_chars else set()
        expected = [line for i, line in enumerate(lines) if i not in removed_indices]
        assert (rows[doc_id]["text"], rows[doc_id]["n_removed_lines"]) == (
            "\n".join(expected),
            len(removed_indices),
        )


def test_removes_all_common_blocks_of_rare_lines(spark):
    rng = random.Random(5)
    pool = [" ".join(random_words(rng, rng.choice([3, 4, 9]))) for _ in range(40)]
    starts_by_doc = [rng.choices(range(40), k=3) for _ in range(40)]
    documents = [
        [line for start in starts for line in pool[start : start + 2]]
        for starts in starts_by_doc
    ]
    assert_matches_pairwise_dedup(spark, documents)


def test_removes_all_common_blocks_of_frequent_lines(spark):
    rng = random.Random(6)
    pool = [
        letter * width
        for letter, width in zip("abcdefgh", [0, 2, 7, 13, 19, 20, 27, 45])
    ]
    documents = [rng.choices(pool, k=rng.randint(1, 12)) for _ in range(150)]
    long_docs = [lines for lines in documents if len("".join(lines)) >= 40]
    short_docs = [rng.choices(pool[1:4], k=rng.randint(1, 3)) for _ in range(30)]
    assert_matches_pairwise_dedup(spark, long_docs + short_docs)


@pytest.fixture
def batch_sizes(monkeypatch):
    """Capture the line counts of the longer document and its candidates per alignment batch."""
    original_batches, sizes = line_dedup._batches, []

    def batches_spy(*args):
        batches = original_batches(*args)
        sizes.extend(
            batches.selectExpr("size(lines)", "size(flatten(partners.lines))").collect()
        )
        return batches

    monkeypatch.setattr(line_dedup, "_batches", batches_spy)
    return sizes


@pytest.mark.parametrize("anthology_id", [-1, 10**6])
def test_long_document_is_not_replicated_per_candidate(
    spark, batch_sizes, anthology_id
):
    rng = random.Random(3)
    quotes = [" ".join(random_words(rng, 12)) for _ in range(10_000)]
    texts = [f"intro {i}\n\n{quote}" for i, quote in enumerate(quotes)]
    anthology = "\n".join(f"\npart {i}\n{quote}" for i, quote in enumerate(quotes))
    rows = collect_by_id(
        remove_common_blocks(as_docs(spark, [*texts, (anthology_id, anthology)]))
    )
    is_first = anthology_id < 0
    assert rows.pop(anthology_id)["n_removed_lines"] == (0 if is_first else len(quotes))
    assert {row["n_removed_lines"] for row in rows.values()} == {1 if is_first else 0}
    assert sum(map(sum, batch_sizes)) == 6 * len(quotes)


def test_duplicates_of_one_source_are_aligned_in_small_batches(
    spark, batch_sizes, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_BATCH_LINES", 200)
    rows = collect_by_id(remove_common_blocks(as_docs(spark, ["one\ntwo"] * 2001)))
    assert [rows[doc_id]["text"] for doc_id in range(2001)] == ["one\ntwo"] + [
        ""
    ] * 2000
    assert (
        len(batch_sizes) == 20
        and max(candidate_lines for _, candidate_lines in batch_sizes) < 300
    )
