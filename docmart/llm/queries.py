"""Queries that run each operator with production settings on the corpus tables in ``data_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import bpe
from docmart.llm.corpus import text_or_empty
from docmart.llm.decontamination import find_leaks
from docmart.llm.jaccard_join import link_similar_documents
from docmart.llm.licenses import scan_licenses
from docmart.llm.line_dedup import remove_common_blocks
from docmart.llm.personal_data import DISCOVERED_KIND, SEED_RULES, find_personal_data
from docmart.llm.quality import score_quality
from docmart.llm.substring_dedup import remove_repeats
from docmart.llm.text import normalize_whitespace
from docmart.llm.top_k import top_inner_products
from docmart.llm.url_filter import ALLOW, BLOCK, classify_urls
from docmart.operators.frames import create_literal_df
from docmart.sources.hadoop import HadoopPath

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = [
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
]
MAX_TOXICITY = 0.5
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for one split per core."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = HadoopPath(spark, f"{data_dir}/documents.parquet").size_bytes()
    return (
        docs.repartition(num_cores, "doc_id")
        if size_bytes < num_cores * _SMALLEST_SPLIT_BYTES
        else docs
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(vocab_dir, VOCABULARY_FILE))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    deduplicated = remove_common_blocks(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_blocks")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, with components quantized to 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a hash of its seed spans, and all PII spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    seeds = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_RULES),
        F.sha2(serialize_spans(seeds), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode(docs, load_vocabulary(tokenizer_dir), decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and toxicity, using ``source`` as host and ``lang`` as path."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = score_quality(
        docs, labels, F.col("source"), F.col("lang"), max_toxicity=MAX_TOXICITY
    )
    score_cols = ["text_score", "site_prior", "quality_score", "toxic_score"]
    return scored.select("doc_id", *score_cols, "keep")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document declares."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select("doc_id", "license", "licenses")


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, linking at 3-word shingle Jaccard >= 0.9."""
    docs = read_documents(spark, data_dir)
    linked = link_similar_documents(
        docs, shingle_words=3, threshold=0.9, count_links=True
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a text hash."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(docs, min_words=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(text_or_empty()), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and return the match locations."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(docs, benchmark).select("doc_id", "contaminated", "leaks")
