"""Helpers for keying documents and joining operator results back to the input rows.

A corpus is any DataFrame with ``doc_id`` and ``text``. All operators share these rules:

- Null text is treated as empty, and empty input gives empty output.
- A document is identified by its id and text. Duplicate rows count as one document and all get its
  result. Rows that share only the id are evaluated separately, and neither precedes the other.
- Other columns pass through, whatever their names, unless an output column of the same name
  replaces them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.operators.lookups import join_lookup

DOCUMENT_KEY = ["doc_id", "text_key"]
DOCUMENT_KEY_SCHEMA = "doc_id long, text_key long"


def select_keyed_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, the text (never null) and any ``extra_columns``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _text_key().alias("text_key"),
        text_or_empty().alias("text"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Stash the passthrough columns of ``docs`` and left join ``results`` on the document key."""
    keyed_docs = stash_columns(docs, "doc_id", "text").withColumn(
        "text_key", _text_key()
    )
    return join_lookup(keyed_docs, hint_shuffle_hash(results), DOCUMENT_KEY)


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Request a shuffle hash join between per-document results and the texts.

    Results grow with the corpus, so they are never broadcast. Within a partition they are much
    smaller than the texts, so using them as the build side avoids sorting the texts.
    """
    return results.hint("shuffle_hash")


def annotate_documents(
    docs: DataFrame, results: DataFrame, /, **added: Column
) -> DataFrame:
    """Add columns to ``docs`` from ``results``, which must have at most one row per document."""
    return restore_columns(join_results(docs, results), docs, **added)


def stash_columns(df: DataFrame, *input_columns: str) -> DataFrame:
    """Give all but ``input_columns`` temporary names that do not collide with operator columns."""
    return df.toDF(
        *(
            (
                name.lower()
                if name.lower() in input_columns
                else _stashed_column_name(position)
            )
            for position, name in enumerate(df.columns)
        )
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, /, **added: Column
) -> DataFrame:
    """Restore the column names of ``original_df``, and add or replace the ``added`` columns."""
    columns, remaining = [], dict(added)
    for position, name in enumerate(original_df.columns):
        if name.lower() in remaining:
            columns.append(remaining.pop(name.lower()).alias(name.lower()))
        elif name.lower() not in added:
            current_name = (
                _stashed_column_name(position)
                if _stashed_column_name(position) in df.columns
                else name
            )
            columns.append(F.col(current_name).alias(name))
    return df.select(
        *columns, *(value.alias(name) for name, value in remaining.items())
    )


def array_or_empty(column: str) -> Column:
    return F.coalesce(column, F.array())


def _stashed_column_name(position: int) -> str:
    return f"shelved_{position}"


def _text_key() -> Column:
    return F.xxhash64(text_or_empty())
