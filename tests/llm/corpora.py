"""Helpers for building small test corpora. All words and texts are synthetic."""

import pyarrow as pa

_LETTERS = "abcdefghiklmnoprstuvæøéß"


def random_words(rng, count):
    """Generate ``count`` random words, varied enough that separate calls won't share a phrase."""
    return ["".join(rng.choices(_LETTERS, k=rng.randint(3, 11))) for _ in range(count)]


def apply_random_edits(rng, words, num_edits):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_deleted] = random_words(rng, num_inserted)
    return words


def as_docs(spark, texts, num_partitions=3):
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array([text for _, text in rows], pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_by_id(df, key="doc_id"):
    """Collect the rows of ``df`` as dicts, indexed by the ``key`` column."""
    return {row[key]: row for row in df.toArrow().to_pylist()}
