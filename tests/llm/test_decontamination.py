import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from docmart.llm.decontamination import MATCH, PENALTY, find_leaks, smith_waterman
from tests.llm.corpora import as_docs, collect_by_id, apply_random_edits, random_words

sequences = st.lists(st.integers(0, 3), max_size=12)


def best_score(item, passage):
    max_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row = list(row)
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (MATCH if item_word == passage_word else -PENALTY)
            row[j + 1] = max(0, diagonal, row[j] - PENALTY, prev_row[j + 1] - PENALTY)
        max_score = max(max_score, *row)
    return max_score


def as_benchmark(spark, items):
    return as_docs(spark, items).withColumnRenamed("doc_id", "item_id")


@given(sequences, sequences)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert score == best_score(item, passage) == best_score(item, passage[start:end])


def test_edited_copy_scores_match_full_document_alignment(spark):
    rng = random.Random(1)
    items = [random_words(rng, size) for size in (16, 30, 60, 130)]
    texts, expected = [], []
    for item_id in rng.choices(range(4), k=80):
        edited = apply_random_edits(
            rng, items[item_id], rng.randrange(len(items[item_id]) // 4)
        )
        words = [
            *random_words(rng, rng.randrange(150)),
            *edited,
            *random_words(rng, rng.randrange(50)),
        ]
        texts.append(" ".join(words))
        expected.append([(item_id, best_score(items[item_id], words))])
    texts += [
        " ".join(random_words(rng, 50) + item[:5] + random_words(rng, 50))
        for item in items
    ]
    rows = collect_by_id(
        find_leaks(as_docs(spark, texts), as_benchmark(spark, map(" ".join, items)))
    )
    actual = [
        [(leak["item_id"], leak["score"]) for leak in row["leaks"]]
        for _, row in sorted(rows.items())
    ]
    assert actual == expected + [[]] * 4


def test_detects_frequent_leaks_but_ignores_shared_prompt(spark):
    rng = random.Random(2)
    prompt = " ".join(random_words(rng, 20))
    items = [" ".join([prompt, *random_words(rng, 15)]) for _ in range(30)]
    docs = as_docs(spark, [prompt, *[items[3]] * 300])
    rows = collect_by_id(find_leaks(docs, as_benchmark(spark, items)))
    assert not rows.pop(0)["contaminated"]
    assert all(
        [leak["item_id"] for leak in row["leaks"]] == [3] for row in rows.values()
    )


def test_detects_question_regardless_of_variant_count(spark):
    rng = random.Random(3)
    items, texts = [], []
    for num_variants in (8, 9, 30):
        body = random_words(rng, 40)
        *variants, held_out = (
            body[:20] + random_words(rng, 1) + body[21:]
            for _ in range(num_variants + 1)
        )
        items += variants
        texts += [held_out, body[:20] + body[21:], body[3:16], body[24:37]]
    filler = " ".join(random_words(rng, 5000))
    docs = as_docs(spark, [*map(" ".join, texts), filler])
    rows = collect_by_id(find_leaks(docs, as_benchmark(spark, map(" ".join, items))))
    for doc_id, words in enumerate(texts):
        scores = {
            item_id: best_score(item, words) for item_id, item in enumerate(items)
        }
        expected = {
            item_id: score for item_id, score in scores.items() if score >= 13 * MATCH
        }
        assert (
            expected
            and {leak["item_id"]: leak["score"] for leak in rows[doc_id]["leaks"]}
            == expected
        )


def test_coverage_distinguishes_shared_prompt_from_leak(spark):
    rng = random.Random(4)
    prefix = random_words(rng, 20)
    suffix = random_words(rng, 10)
    body = random_words(rng, 40)
    items = [prefix + random_words(rng, 15) + suffix for _ in range(30)]
    items += [prefix + body + random_words(rng, 1) for _ in range(9)]
    # Replace every third word of the question so that only seeds from the prompt still match.
    reworded = [
        "x" if pos in (20, 23, 26, 29, 32, 34) else word
        for pos, word in enumerate(items[3])
    ]
    texts = [
        prefix,
        prefix + random_words(rng, 15) + suffix,
        reworded,
        body,
        random_words(rng, 5000),
    ]
    docs = as_docs(spark, map(" ".join, texts))
    rows = collect_by_id(find_leaks(docs, as_benchmark(spark, map(" ".join, items))))
    actual = [
        sorted(leak["item_id"] for leak in rows[doc_id]["leaks"]) for doc_id in range(5)
    ]
    assert actual == [[], [], [3], list(range(30, 39)), []]


def test_handles_edge_case_items_and_normalizes_case_and_punctuation(spark):
    question = "Où est l'Élysée, s'il vous plaît?"
    items = [
        (5, question),
        (2, question),
        (2, question),
        (3, None),
        (4, "x y"),
        (None, "u v w"),
    ]
    docs = as_docs(spark, ["x y «OÙ EST\nl’élysée» s’il—vous plaît", "x y", "t u v w"])
    rows = collect_by_id(find_leaks(docs, as_benchmark(spark, items)))
    assert rows[0]["leaks"] == [
        {"similarity": 1, "score": 16, "item_id": 2, "start": 2, "end": 10}
    ]
    assert [rows[doc_id]["contaminated"] for doc_id in range(3)] == [True, False, True]
    assert find_leaks(docs, as_benchmark(spark, [])).filter("contaminated").count() == 0
