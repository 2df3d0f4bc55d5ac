import os
import random

from pyspark.sql import functions as F

from docmart.llm.quality import score_quality, with_site_priors
from docmart.llm.queries import read_table
from docmart.llm.workspace import Workspace
from tests.llm.corpora import as_docs, collect_by_id, random_words


def test_predicts_held_out_labels_from_bounded_training_sample(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 3 > 0")
    test_labels = labels.filter("doc_id % 3 = 0")
    scored = score_quality(
        docs, train_labels, F.col("source"), F.col("lang"), max_examples=200
    )
    by_label = scored.join(test_labels, "doc_id").groupBy("quality")
    keep_rates = dict(by_label.agg(F.expr("avg(int(keep))")).collect())
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.15


def compute_site_priors(spark, scores_by_site):
    """Return the prior of a neutral (0.5) document on each site, given the site's other scores."""
    rows = [
        (*site, score)
        for site, scores in scores_by_site.items()
        for score in [0.5, *scores]
    ]
    scored = spark.createDataFrame(rows, "host string, path string, text_score double")
    with Workspace(spark) as workspace:
        neutral_rows = (
            with_site_priors(scored, workspace).filter("text_score = 0.5").collect()
        )
    return {(row.host, row.path): row.site_prior for row in neutral_rows}


def test_sparse_site_priors_shrink_toward_host_and_corpus_means(spark):
    high_scores, low_scores = [0.95] * 60, [0.05] * 60
    scores_by_site = {
        (f"good{i}", path): high_scores for i in range(4) for path in "ab"
    }
    scores_by_site |= {(f"bad{i}", path): low_scores for i in range(4) for path in "ab"}
    scores_by_site |= {
        ("good0", "spam"): low_scores,
        ("bad0", "gems"): high_scores,
        ("tiny", "a"): low_scores[:1],
    }
    scores_by_site |= {("good1", "new"): [], ("bad1", None): [], (None, None): []}
    priors = compute_site_priors(spark, scores_by_site)
    assert priors["good2", "a"] > 0.9 and priors["bad2", "a"] < 0.1
    assert priors["bad0", "gems"] > 0.85 and priors["good0", "spam"] < 0.15
    assert priors["good1", "new"] > 0.9 and priors["bad1", None] < 0.1
    assert 0.25 < priors["tiny", "a"] < 0.45 < priors[None, None] < 0.55


def test_sites_differing_only_by_sampling_noise_share_one_prior(spark):
    scores_by_site = {
        (f"host{i}", "a"): [1.0] * (8 + i % 2) + [0.0] * 2 for i in range(20)
    }
    priors = compute_site_priors(spark, scores_by_site).values()
    assert max(priors) - min(priors) < 0.001


def test_without_usable_labels_only_blank_texts_are_rejected(spark):
    labels = spark.createDataFrame(
        [(0, None), (None, 0), (9, 0)], "doc_id long, quality int"
    )
    docs = as_docs(spark, ["some words", "!!! $$$", " \n", None])
    rows = collect_by_id(
        score_quality(docs, labels, host=F.lit(None), path=F.col("doc_id"))
    )
    assert [rows[doc_id]["quality_score"] for doc_id in range(4)] == [0.5, 0.5, 0, 0]
    assert [rows[doc_id]["keep"] for doc_id in range(4)] == [True, True, False, False]


def test_rejects_held_out_toxic_documents_and_keeps_clean_ones(spark, sample_dir):
    folder = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    train_labels = labels.filter("doc_id % 3 > 0")
    test_labels = labels.filter("doc_id % 3 = 0")
    scored = score_quality(
        docs, train_labels, F.col("source"), F.col("lang"), max_toxicity=0.5
    )
    high_quality_docs = scored.join(test_labels.filter("quality = 1"), "doc_id")
    keep_rates = dict(
        high_quality_docs.groupBy("toxic").agg(F.expr("avg(int(keep))")).collect()
    )
    assert keep_rates[0] >= 0.99 and keep_rates[1] <= 0.15


def test_detects_toxic_words_in_edge_case_rows_and_deduplicates_training_data(spark):
    rng = random.Random(1)
    # These toxic words are made up for the test.
    toxic_words = ["grumbo", "snarkle", "blørt"]
    neutral_words = random_words(rng, 200)
    sentences = [" ".join(rng.choices(neutral_words, k=20)) for _ in range(200)]
    texts = [
        f"{text} {rng.choice(toxic_words)}" for text in sentences[:40]
    ] + sentences[40:]
    texts += [f"{sentences[0]} bystander grumbo"] * 50
    label_rows = [(doc_id, 1, int(not 40 <= doc_id < 200)) for doc_id in range(250)]
    label_rows += [label_rows[0], (None, 1, 1), (60, None, None)]
    edge_cases = {
        300: f"{sentences[50]} «BLØRT!»",
        301: " ".join(sentences * 30) + " snarkle",
        None: f"grumbo {sentences[51]}",
        302: f"{sentences[52]} bystander",
        303: " ".join(sentences * 30),
        304: None,
        305: "?!",
    }
    docs = as_docs(
        spark, [*texts, *edge_cases.items(), *edge_cases.items()]
    ).selectExpr("*", "'' toxic_score")
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    scored = score_quality(docs, labels, F.lit(None), F.lit(None), max_toxicity=0.5)
    rows = collect_by_id(scored)
    assert {doc_id for doc_id in edge_cases if rows[doc_id]["toxic_score"] > 0.5} == {
        300,
        301,
        None,
    }
    assert not rows[300]["keep"] and rows[302]["keep"]
    assert rows[304]["toxic_score"] == rows[305]["toxic_score"] == 0
    assert scored.count() == docs.count()
