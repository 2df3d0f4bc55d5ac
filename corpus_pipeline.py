"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve the input columns, and empty input
produces empty output. Duplicate rows count as one document and are kept or dropped together; rows
with a null ID are never compared with other rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import bpe
from docmart.llm.corpus import stash_columns, restore_columns, text_or_empty
from docmart.llm.decontamination import find_leaks
from docmart.llm.jaccard_join import link_similar_documents
from docmart.llm.line_dedup import remove_common_blocks
from docmart.llm.quality import score_quality
from docmart.llm.queries import (
    MAX_TOXICITY,
    load_vocabulary,
    read_documents,
    read_table,
)
from docmart.llm.workspace import Workspace
from docmart.session import open_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Toxic, null and blank texts are dropped."""
    labels_df = read_table(spark, sf_dir, "labels")
    input_df = stash_columns(docs, "doc_id", "text", "source", "lang")
    scored_df = score_quality(
        input_df, labels_df, F.col("source"), F.col("lang"), max_toxicity=MAX_TOXICITY
    )
    return restore_columns(scored_df.filter("keep"), docs)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks that appear in an earlier document, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    deduped_df = remove_common_blocks(stash_columns(docs, "doc_id", "text", "n_chars"))
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return restore_columns(
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")),
        docs,
        n_chars=n_chars,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and blank texts are always kept."""
    clustered_df = link_similar_documents(
        stash_columns(docs, "doc_id", "text"), shingle_words=5, threshold=0.8
    )
    return restore_columns(clustered_df.filter("doc_id <=> component_id"), docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited benchmark item. Keep null and blank texts."""
    flagged_df = find_leaks(
        stash_columns(docs, "doc_id", "text"), read_table(spark, sf_dir, "benchmark")
    )
    return restore_columns(flagged_df.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` (empty for null) and check that it round-trips."""
    encoded_df = bpe.encode(
        stash_columns(docs, "text"), load_vocabulary(), decoded=True
    )
    return restore_columns(
        encoded_df,
        docs,
        token_ids=F.col("token_ids"),
        n_tokens=F.size("token_ids").cast("long"),
        round_trips=F.col("decoded") == text_or_empty().cast("binary"),
    ).drop("text")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_copied_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for the token ids")
    options = parser.parse_args()
    run(open_session("corpus-pipeline"), options.data).write.parquet(options.out)
