"""Classifier features based on marker words: words associated with positive training examples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.batches import expand_runs, map_chunks, find_run_offsets
from docmart.llm.words import tokenize_normalized

_TOP_MARKER_FEATURES = ("first_marker", "second_marker", "third_marker")
# Long texts contain weak markers by chance, so length is a feature, but only if a marker is present.
MARKER_FEATURES = (*_TOP_MARKER_FEATURES, "marked_length")

# Minimum number of positive texts containing a marker, and its minimum smoothed positive rate.
_MIN_POSITIVES, _MIN_RATE = 2, 0.4
# Pseudo-count of negative texts added to every word, which down-weights rare words.
_SMOOTHING = 2


@dataclass(frozen=True)
class Markers:
    """Word hashes with their document frequencies (``holders``) and label sums (``positives``)."""

    words: pa.Array
    holders: np.ndarray
    positives: np.ndarray

    @classmethod
    def learned(cls, examples: DataFrame, max_words: int = 100_000) -> "Markers":
        """Learn the top ``max_words`` markers from distinct ``text`` with a ``label`` in [0, 1]."""
        table = (
            map_chunks(
                examples,
                _count_document_frequencies,
                "word long, holders long, positives double",
            )
            .groupBy("word")
            .agg(
                F.sum("holders").alias("holders"), F.sum("positives").alias("positives")
            )
            .filter(F.col("positives") >= _MIN_POSITIVES)
            # Leave-one-out scoring also needs words that qualify only with one negative excluded.
            .filter(
                F.col("positives") >= _MIN_RATE * (F.col("holders") - 1 + _SMOOTHING)
            )
            .orderBy(F.desc("positives"), "word")
            .limit(max_words)
            .toArrow()
        )
        counts = (table[name].to_numpy() for name in ("holders", "positives"))
        return cls(table["word"].combine_chunks(), *counts)

    def features(self, portion: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Compute ``MARKER_FEATURES`` and ``log_words`` per ``text``, ignoring case and punctuation.

        Rows with a ``label`` are training examples. Their features use leave-one-out counts to
        avoid target leakage, so that they look like unseen texts to the classifier.
        """
        words = tokenize_normalized(portion["text"])
        vocab_indices = (
            pc.index_in(pa.array(words.hashes()), self.words).fill_null(-1).to_numpy()
        )
        text_idx, word_idx = _distinct_text_entry_pairs(words.counts, vocab_indices)
        doc_freqs = self.holders[word_idx]
        positives = self.positives[word_idx]
        if "label" in portion.column_names:
            doc_freqs = doc_freqs - 1
            positives = positives - portion["label"].to_numpy()[text_idx]
        rates = positives / (doc_freqs + _SMOOTHING)
        rates[(positives < _MIN_POSITIVES) | (rates < _MIN_RATE)] = 0
        rates = rates[np.lexsort((-rates, text_idx))]
        rank = expand_runs(np.bincount(text_idx))[1]
        is_top = rank < len(_TOP_MARKER_FEATURES)
        strengths = np.zeros((len(_TOP_MARKER_FEATURES), portion.num_rows))
        strengths[rank[is_top], text_idx[is_top]] = -np.log1p(-rates[is_top])
        log_words = np.log1p(words.counts)
        values = [*strengths, log_words * (strengths[0] > 0)]
        return dict(zip(MARKER_FEATURES, values), log_words=log_words)


def _count_document_frequencies(portion: pa.RecordBatch) -> dict[str, object]:
    words = tokenize_normalized(portion["text"])
    encoded = pa.array(words.hashes()).dictionary_encode()
    text_idx, word_idx = _distinct_text_entry_pairs(
        words.counts, encoded.indices.to_numpy()
    )
    positives = np.bincount(word_idx, portion["label"].to_numpy()[text_idx])
    return {
        "word": encoded.dictionary,
        "holders": np.bincount(word_idx),
        "positives": positives,
    }


def _distinct_text_entry_pairs(
    word_counts: np.ndarray, vocab_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, vocabulary index) pairs, skipping negative indices."""
    pairs = np.sort(
        (np.repeat(np.arange(len(word_counts)), word_counts) << 32 | vocab_indices)[
            vocab_indices >= 0
        ]
    )
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF
