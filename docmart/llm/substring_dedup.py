"""Substring deduplication using a suffix tree partitioned by prefix.

Variable-length prefix partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel
Suffix Tree Construction for Very Long Strings" (2011). The tree is sparse: each sliding window of
words is represented by the suffix at its *anchor*, its half-window with the smallest hash. Equal
windows have equal anchors, so no repeat is missed, and adjacent windows usually share a suffix.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.batches import (
    to_numpy_arrays,
    expand_runs,
    add_columns_by_chunk,
    map_groups,
    map_chunks,
    find_run_offsets,
    take_rows,
    unpack_lists,
)
from docmart.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    hint_shuffle_hash,
    join_results,
    select_keyed_texts,
    restore_columns,
)
from docmart.llm.words import TokenizedTexts, build_ngrams
from docmart.llm.workspace import Workspace
from docmart.operators.frames import union_all, with_columns_once
from docmart.operators.lookups import join_lookup

# A leaf holds the ``suffix`` from its anchor to the end of its last window, and the words
# ``before`` the anchor from the start of its first window. ``places`` lists every position in the
# document where this exact word sequence starts.
_LEAF_COLUMNS = ["before", "suffix"]
_LEAF_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, places array<int>, before string, suffix string"
_REPEAT_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, places array<int>, start int, end int"
_DEDUPLICATED_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, min_words: int = 50, subtree_leaves: int = 10_000
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly; hashes only determine where the
    comparison happens.

    1. Drop suffixes whose anchor occurs in no other document, since they cannot be repeats.
    2. Partition the rest by their first word, using progressively longer prefixes for partitions
       with more than ``subtree_leaves`` leaves.
    3. Build each partition's subtree in memory. Its deep internal nodes, extended to the left, are
       the maximal repeats. Remove those of at least ``min_words`` from all but the first document.
    4. A partition that no prefix can split is a single passage shared by many documents. Merge its
       identical paths by aggregation, so no single task has to hold it in memory.

    Returns ``docs`` with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (zero-based, end-exclusive word indices). Windows are matched against the
    original text, and repeats within a single document are kept. Null texts and rows without an id
    are unchanged. Duplicate rows are not treated as copies of each other; see
    ``docmart.llm.corpus``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    with Workspace(docs.sparkSession) as workspace:
        leaves = _find_candidate_leaves(
            select_keyed_texts(docs).filter("doc_id IS NOT NULL"), min_words, workspace
        )
        partitioned, skewed = _partition_by_prefix(
            leaves, _anchor_length(min_words), subtree_leaves, workspace
        )
        find_repeats = partial(_find_subtree_repeats, min_words)
        repeats = map_groups(
            partitioned, "prefix", find_repeats, _REPEAT_SCHEMA, subtree_leaves
        )
        if skewed is not None:
            repeats = repeats.unionByName(_find_skewed_repeats(skewed, min_words))
        span = F.expr("struct(place + start AS start, place + end AS end)")
        spans = workspace.keep(
            repeats.withColumn("place", F.explode("places"))
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_list(span)).alias("spans"))
            .selectExpr(*DOCUMENT_KEY, "spans.start AS starts", "spans.end AS ends")
        )
    docs_with_spans = join_results(docs, spans).withColumn(
        "text", F.col("text").cast("string")
    )
    result_columns = ("text", "n_words", "n_removed", "removed_spans")
    deduplicated = add_columns_by_chunk(
        docs_with_spans, _deduplicate_texts, _DEDUPLICATED_SCHEMA
    )
    return restore_columns(
        deduplicated, docs, **{name: F.col(name) for name in result_columns}
    )


class SuffixTree:
    """A compact trie of word sequences, stored as sorted leaves and their branching depths.

    Each row of ``paths`` holds the word ids of one sequence, right-padded with zeros.
    """

    def __init__(self, paths: np.ndarray):
        self.leaf_depths = np.count_nonzero(paths, axis=1)
        self._order = np.argsort(paths.view(f"S{paths[0].nbytes}").ravel())
        sorted_paths = paths[self._order]
        in_common_prefix = np.logical_and.accumulate(
            sorted_paths[1:] == sorted_paths[:-1], axis=1
        )
        self._fork_depths = in_common_prefix.sum(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor that is at least ``depth`` deep."""
        nodes = np.zeros(len(self._order), np.int64)
        nodes[self._order[1:]] = np.cumsum(self._fork_depths < depth)
        return nodes


class _Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, word position, window span and hash."""

    text: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def _anchor_length(min_words: int) -> int:
    return (min_words + 1) // 2


def _select_anchors(words: TokenizedTexts, min_words: int) -> _Anchors:
    ngrams = build_ngrams(words.hashes(), words.bounds, _anchor_length(min_words))
    ngrams_per_window = min_words - _anchor_length(min_words) + 1
    # Pack the position into the low 32 bits of each key, so ties go to the leftmost n-gram.
    min_keys = ngrams.hashes >> 32 << 32 | np.arange(len(ngrams.hashes))
    covered = 1
    while covered < ngrams_per_window:
        shift = min(covered, ngrams_per_window - covered)
        min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
        covered = covered + shift
    windows = np.flatnonzero(ngrams.place + min_words <= words.counts[ngrams.text])
    window_anchors = min_keys[windows] & 0xFFFFFFFF
    run_offsets = find_run_offsets(window_anchors)
    anchors = window_anchors[run_offsets[:-1]]
    starts = ngrams.place[windows]
    span = starts[run_offsets[:-1]], starts[run_offsets[1:] - 1] + min_words
    return _Anchors(
        ngrams.text[anchors], ngrams.place[anchors], *span, ngrams.hashes[anchors]
    )


def _find_candidate_leaves(
    texts: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Return the leaves whose anchor occurs under more than one ``doc_id``."""
    anchors = map_chunks(
        texts, partial(_build_anchor_rows, min_words), "doc_id long, anchor long"
    )
    anchors = workspace.save(anchors)
    is_shared = F.expr("min(doc_id) < max(doc_id) AS is_shared")
    shared_anchors = anchors.groupBy("anchor").agg(is_shared).filter("is_shared")
    anchors_by_doc = workspace.save(
        join_lookup(anchors, shared_anchors, ["anchor"], "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    candidates = texts.join(hint_shuffle_hash(anchors_by_doc), "doc_id").distinct()
    return workspace.save(
        map_chunks(candidates, partial(_build_leaf_rows, min_words), _LEAF_SCHEMA)
    )


def _build_anchor_rows(min_words: int, portion: pa.RecordBatch) -> dict[str, object]:
    anchors = _select_anchors(TokenizedTexts(portion["text"]), min_words)
    run_starts = find_run_offsets(anchors.text, anchors.hashes)[:-1]
    return take_rows(portion, ["doc_id"], anchors.text[run_starts]) | {
        "anchor": anchors.hashes[run_starts]
    }


def _build_leaf_rows(min_words: int, portion: pa.RecordBatch) -> dict[str, object]:
    texts = portion["text"].cast(pa.binary()).to_pylist()
    words = TokenizedTexts(
        pa.array([b" ".join(text.split()) for text in texts], pa.binary())
    )
    anchors = _select_anchors(words, min_words)
    is_shared = np.isin(anchors.hashes, unpack_lists(portion["anchors"])[0])
    text_idx, position, start, end, _ = (field[is_shared] for field in anchors)
    data = words.data.tobytes()
    first_word = words.bounds[text_idx]

    def slice_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        left = words.starts[first_word + starts]
        right = np.where(starts < ends, words.ends[first_word + ends - 1], left)
        return pa.array(
            [data[a:b] for a, b in zip(left.tolist(), right.tolist())], pa.binary()
        )

    segments = {
        "before": slice_words(start, position),
        "suffix": slice_words(position, end),
    }
    leaves = (
        pa.table({"row": text_idx, "place": start} | segments)
        .group_by(["row", *_LEAF_COLUMNS], use_threads=False)
        .aggregate([("place", "list")])
    )
    paths = {
        name: leaves[name].combine_chunks().view(pa.string()) for name in _LEAF_COLUMNS
    }
    doc_keys = take_rows(portion, DOCUMENT_KEY, leaves["row"].to_numpy())
    return doc_keys | paths | {"places": leaves["place_list"]}


def _partition_by_prefix(
    leaves: DataFrame, max_length: int, max_leaves: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the leaves keyed by ``prefix``, and any skewed leaves that no prefix can split."""
    partitions = []
    for length in sorted(
        {min(3**step, max_length) for step in range(max_length.bit_length() + 1)}
    ):
        keyed = leaves.withColumn(
            "prefix", F.xxhash64(F.substring_index("suffix", " ", length))
        )
        hot_prefixes = workspace.save(
            keyed.groupBy("prefix").count().filter(F.col("count") > max_leaves)
        )
        if hot_prefixes.isEmpty():
            return union_all([*partitions, keyed]), None
        partitions.append(keyed.join(hot_prefixes, "prefix", "left_anti"))
        leaves = workspace.save(
            keyed.join(hot_prefixes, "prefix", "left_semi").drop("prefix")
        )
    return union_all(partitions), leaves


def _find_subtree_repeats(min_words: int, leaves: pa.RecordBatch) -> dict[str, object]:
    """Return the span of each leaf covered by windows that also occur in an earlier document.

    Two windows starting ``lead`` words before their anchors are equal if their leaves share an
    ancestor at depth ``min_words - lead`` and the preceding ``lead`` words match.
    """
    forward = SuffixTree(_encode_paths(leaves["suffix"], backward=False))
    backward = SuffixTree(_encode_paths(leaves["before"], backward=True))
    doc_ids = leaves["doc_id"].to_numpy()
    leaf_count = leaves.num_rows
    start = np.zeros(leaf_count, np.int32)
    end = np.zeros(leaf_count, np.int32)
    for lead in range(backward.leaf_depths.max() + 1):
        depth = min_words - lead
        eligible = np.flatnonzero(
            (backward.leaf_depths >= lead) & (forward.leaf_depths >= depth)
        )
        window_keys = (
            forward.nodes_at(depth)[eligible] * leaf_count
            + backward.nodes_at(lead)[eligible]
        )
        unique_keys, group_idx = np.unique(window_keys, return_inverse=True)
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_idx, doc_ids[eligible])
        duplicates = eligible[doc_ids[eligible] > min_doc_ids[group_idx]]
        start[duplicates] = backward.leaf_depths[duplicates] - lead
        end[duplicates] = np.maximum(end[duplicates], start[duplicates] + min_words)
    rows = np.flatnonzero(end)
    return take_rows(leaves, [*DOCUMENT_KEY, "places"], rows) | {
        "start": start[rows],
        "end": end[rows],
    }


def _encode_paths(texts: pa.Array, backward: bool) -> np.ndarray:
    binary_texts = texts.cast(pa.binary())
    words = pc.split_pattern(
        pc.if_else(pc.equal(binary_texts, b""), None, binary_texts), " "
    )
    sizes = pc.list_value_length(words).fill_null(0).to_numpy()
    row, position = expand_runs(sizes)
    paths = np.zeros((len(sizes), sizes.max() + 1), np.int32)
    word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
    paths[row, sizes[row] - 1 - position if backward else position] = word_ids
    return paths


def _find_skewed_repeats(leaves: DataFrame, min_words: int) -> DataFrame:
    """Find duplicate leaves by aggregation, then duplicate windows among the first occurrences."""
    paths = leaves.select(
        *DOCUMENT_KEY, "places", F.trim(F.concat_ws(" ", *_LEAF_COLUMNS)).alias("path")
    )
    flagged_paths = _with_is_later(paths)
    starts = F.sequence(F.lit(0), F.size("words") - min_words)
    windows = (
        with_columns_once(
            flagged_paths.filter("NOT is_later"), words=F.split("path", " ")
        )
        .select(*DOCUMENT_KEY, "places", "words", F.explode(starts).alias("start"))
        .withColumn(
            "path", F.array_join(F.slice("words", F.col("start") + 1, min_words), " ")
        )
        .drop("words")
    )
    combined = flagged_paths.withColumn("start", F.lit(0)).unionByName(
        _with_is_later(windows)
    )
    end = F.col("start") + F.size(F.split("path", " "))
    return combined.filter("is_later").select(
        *DOCUMENT_KEY, "places", "start", end.alias("end")
    )


def _with_is_later(paths: DataFrame) -> DataFrame:
    earliest = paths.groupBy("path").agg(F.min("doc_id").alias("earliest"))
    return join_lookup(paths, earliest, ["path"]).selectExpr(
        *paths.columns, "doc_id > earliest AS is_later"
    )


def _deduplicate_texts(portion: pa.RecordBatch) -> dict[str, object]:
    words = TokenizedTexts(portion["text"])
    texts = portion["text"].cast(pa.binary()).to_pylist()
    spans = list(
        map(
            _merge_spans,
            to_numpy_arrays(portion["starts"]),
            to_numpy_arrays(portion["ends"]),
        )
    )
    for row, removed in enumerate(spans):
        if removed:
            texts[row] = _remove_spans(texts[row], removed, words, row)
    return {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": [sum(end - start for start, end in removed) for removed in spans],
        "removed_spans": spans,
    }


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    if not len(starts):
        return []
    max_ends = np.maximum.accumulate(ends)
    bounds = np.flatnonzero(
        np.concatenate([[True], starts[1:] > max_ends[:-1], [True]])
    )
    return [
        (int(starts[first]), int(max_ends[stop - 1]))
        for first, stop in pairwise(bounds)
    ]


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], words: TokenizedTexts, row: int
) -> bytes:
    """Remove the given word spans and their trailing whitespace from ``text``."""
    word_starts = (
        words.starts[words.bounds[row] : words.bounds[row + 1]] - words.offsets[row]
    )
    offsets = [
        0,
        *np.append(word_starts, len(text))[np.ravel(spans)].tolist(),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(offsets[0::2], offsets[1::2]))
