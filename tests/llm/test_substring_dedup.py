import random

import numpy as np
import pytest

from docmart.llm.substring_dedup import SuffixTree, remove_repeats
from tests.llm.brute_force import deduplicate_words, words_of
from tests.llm.corpora import as_docs, collect_by_id, apply_random_edits, random_words


def make_overlapping_corpus(rng, length):
    """Generate texts mixing shared passages, a hot passage, repeated words and a tiny vocabulary."""
    hot_passage, texts = random_words(rng, length + 6), [random_words(rng, 4 * length)]
    for _ in range(150):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        size = length + rng.choice([-1, 0, 1, length])
        parts = [
            source[start : start + size],
            random_words(rng, rng.randint(1, length)),
            apply_random_edits(rng, hot_passage, rng.randrange(2)),
            ["la", "La"][: rng.randint(1, 2)] * rng.randrange(2 * length),
            rng.choices(["x", "y"], k=length),
        ]
        texts.append([word for part in rng.sample(parts, 3) for word in part])
    texts += rng.choices(texts, k=20)
    rng.shuffle(texts)
    return [rng.choice([" ", "\r\n", "\v "]).join(words) for words in texts]


@pytest.mark.parametrize("length, leaves", [(50, 10_000), (50, 12), (7, 30), (1, 5)])
def test_matches_brute_force_regardless_of_tree_partitioning(spark, length, leaves):
    texts = make_overlapping_corpus(random.Random(leaves), length)
    rows = collect_by_id(remove_repeats(as_docs(spark, texts), length, leaves))
    for i, expected in enumerate(deduplicate_words(texts, length)):
        assert words_of(rows[i]["text"]) == expected
        assert (
            rows[i]["n_words"]
            == len(words_of(texts[i]))
            == len(expected) + rows[i]["n_removed"]
        )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c d e a b c", " x\ty a  b c d\ne z\n\nc d e"]
    rows = collect_by_id(remove_repeats(as_docs(spark, texts), min_words=3))
    assert rows[0]["text"] == texts[0] and rows[1]["text"] == " x\ty z\n\n"
    assert rows[1]["removed_spans"] == [{"start": 2, "end": 7}, {"start": 8, "end": 11}]


def test_leaves_share_nodes_up_to_common_prefix_length():
    paths = np.random.default_rng(1).choice(np.int32([1, 256, 257]), size=(200, 6))
    for depth in range(7):
        nodes = SuffixTree(paths).nodes_at(depth)
        same_prefix = (paths[:, None, :depth] == paths[None, :, :depth]).all(axis=2)
        assert ((nodes[:, None] == nodes) == same_prefix).all()
