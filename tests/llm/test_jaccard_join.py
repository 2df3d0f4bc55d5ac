import random

import pytest

from docmart.llm import jaccard_join
from docmart.llm.jaccard_join import link_similar_documents
from tests.llm.brute_force import similarity_clusters
from tests.llm.corpora import as_docs, collect_by_id, apply_random_edits, random_words
from tests.support.results import assert_same_rows


def make_near_duplicate_corpus(rng):
    """Generate near-duplicates, a large cluster, a long chain, boilerplate and very short texts."""
    boilerplate, texts = random_words(rng, 40), []
    for size in (3, 12, 30, 60, 60, 150, 400):
        original = random_words(rng, size) + boilerplate * rng.randrange(2)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1 + size // 12))
            for _ in range(14)
        ]
    cluster_base = random_words(rng, 90)
    chain = random_words(rng, 200)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(4)) for _ in range(120)
    ]
    texts += [chain[start : start + 80] for start in range(0, 120, 3)]
    texts += [boilerplate + random_words(rng, rng.randrange(12)) for _ in range(30)]
    texts += [
        rng.choices(["a", "A", "b", "é", "É"], k=rng.randrange(7)) for _ in range(60)
    ]
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t\f"]).join(words) for words in texts]


@pytest.mark.parametrize(
    "length, threshold, group_size, count_links",
    [(3, 0.9, 5, False), (5, 0.8, 7, False), (2, 1, 9, False)]
    + [(3, 0.9, 512, True), (1, 0.35, 3, True)],
)
def test_matches_all_pairs_comparison(
    spark, length, threshold, group_size, count_links
):
    texts = make_near_duplicate_corpus(random.Random(length))
    linked = link_similar_documents(
        as_docs(spark, texts), length, threshold, group_size, count_links
    )
    expected = enumerate(similarity_clusters(texts, length, threshold))
    assert_same_rows(
        linked.drop("text"),
        [(doc_id, *row[: 2 + count_links]) for doc_id, row in expected],
    )


def test_large_cluster_avoids_comparing_all_group_pairs(spark, monkeypatch):
    """Copies with two changed words are similar to the original, but rarely to each other."""
    rng = random.Random(1)
    counts = []
    original_group_pairs = jaccard_join._group_pairs
    texts = [random_words(rng, 140)]
    for _ in range(4000):
        texts.append(list(texts[0]))
        for pos in rng.sample(range(140), 2):
            texts[-1][pos] = random_words(rng, 1)[0]

    def group_pairs_spy(groups, *args):
        pairs = original_group_pairs(groups, *args)
        counts.extend([groups.count(), pairs.count()])
        return pairs

    monkeypatch.setattr(jaccard_join, "_group_pairs", group_pairs_spy)
    linked = link_similar_documents(
        as_docs(spark, map(" ".join, texts)), 3, 0.9, group_size=20
    )
    assert linked.filter("component_id = 0").count() == len(texts)
    num_groups, num_pairs = counts
    assert num_groups >= 200 and num_pairs < num_groups


def test_links_pair_exactly_at_threshold(spark):
    texts = []
    for size in range(10, 400, 10):
        words = [f"{size}-{i}" for i in range(size)]
        texts += [words, words[size // 10 :], words[: size * 9 // 10 - 1]]
    docs = as_docs(spark, map(" ".join, texts))
    rows = collect_by_id(
        link_similar_documents(docs, 1, 0.9, group_size=1, count_links=True)
    )
    assert [rows[doc_id]["n_links"] for doc_id in range(len(texts))] == [1, 1, 0] * 39


def test_does_not_broadcast_tables_that_scale_with_corpus(spark, written_plans):
    words = random_words(random.Random(5), 120)
    texts = [" ".join(words[start : start + 80]) for start in (0, 2, 4, 6, 40)]
    linked = link_similar_documents(
        as_docs(spark, texts), 3, 0.9, group_size=2, count_links=True
    )
    expected = enumerate(similarity_clusters(texts, 3, 0.9))
    assert_same_rows(linked.drop("text"), [(doc_id, *row) for doc_id, row in expected])
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )
