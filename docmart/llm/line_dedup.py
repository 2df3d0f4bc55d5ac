"""Line deduplication by pairwise alignment of overlapping documents."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import bind, array_indices
from docmart.llm.batches import (
    sizes_to_offsets,
    to_numpy_arrays,
    expand_runs,
    map_chunks,
    take_rows,
    unpack_lists,
)
from docmart.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    annotate_documents,
    select_keyed_texts,
    array_or_empty,
)
from docmart.llm.words import hash_runs
from docmart.llm.workspace import Workspace
from docmart.operators.frames import with_columns_once
from docmart.operators.lookups import join_lookup

_PADDING_CHARS = " \t\r"
_BLOCK_COLUMNS = [*DOCUMENT_KEY, "source_id", "first_line", "n_lines"]
# Target line count per batch of a document's partners, raised to its own line count if greater.
_BATCH_LINES = 20_000


class IndexedLines(list):
    """A list of line hashes with a position index that is cached across alignments."""

    @cached_property
    def _places(self) -> dict[int, list[int]]:
        positions = defaultdict(list)
        for pos, line in enumerate(self):
            positions[line].append(pos)
        return positions

    def only_place(self, line: int, start: int, end: int) -> int | None:
        """Return the index of ``line`` if it occurs exactly once in ``[start, end)``, else None."""
        positions = self._places.get(line, ())
        first = bisect_left(positions, start)
        return (
            positions[first]
            if bisect_left(positions, end, first) == first + 1
            else None
        )


class _LineProfile(NamedTuple):
    doc_id: int
    text_key: int
    lines: IndexedLines
    widths: np.ndarray
    chars: int
    seeds: dict[int, list[tuple[int, int, bool]]]


class _Seeds(NamedTuple):
    """The document row, fingerprint and range of each run of lines, and whether it is a block."""

    row: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    end: np.ndarray
    is_block: np.ndarray


def remove_common_blocks(
    docs: DataFrame, rare_documents: int = 16, min_block_chars: int = 40
) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document.

    Text is split on line feeds, and lines are trimmed before comparison. A *block* is a run of
    lines that has at least ``min_block_chars`` characters or spans its entire document. It is
    removed if any earlier document contains the same run, regardless of how many do. Boilerplate
    lines too short to form a block are kept.

    Each document is aligned with

    - every earlier text that shares a rare line with it, meaning a line that occurs in at most
      ``rare_documents`` distinct texts,
    - the first document containing each of its minimal blocks, so that documents sharing a frequent
      block form a star graph instead of being compared pairwise, and
    - the first document with exactly the same lines.

    Each pair is aligned using patience diff, and moved or repeated blocks that the diff misses are
    then added. ``rare_documents`` therefore limits how many sources are reported for a block, not
    which blocks are found. The cost of a pair depends only on the line counts of its shorter
    document and its blocks, so a long document can overlap with any number of others.

    Returns ``docs`` with the blocks removed from ``text``, plus ``n_removed_lines`` and
    ``removed_blocks``, each with its ``first_line`` (zero-based), ``n_lines`` and ``source_id``.
    Comparisons use the original input, not the deduplicated text. Blank or null texts and rows
    without an id are unchanged. Repeated rows are not deduplicated against each other; see
    ``docmart.llm.corpus``.
    """
    with Workspace(docs.sparkSession) as work:
        outlines = work.save(_build_line_profiles(docs))
        pairs = work.save(
            _find_overlapping_pairs(outlines, rare_documents, min_block_chars)
        )
        blocks = map_chunks(
            _batches(pairs, outlines),
            partial(_find_aligned_blocks, min_block_chars),
            f"{DOCUMENT_KEY_SCHEMA}, source_id long, first_line int, n_lines int",
            by="lines",
        )
        block = F.struct("first_line", "n_lines", "source_id")
        removals = work.keep(
            blocks.groupBy(*DOCUMENT_KEY).agg(
                F.sort_array(F.collect_set(block)).alias("blocks")
            )
        )
    return _remove_blocks(docs, removals)


def find_patience_matches(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the index pairs matched by patience diff, in ascending order on both sides.

    The common prefix and suffix are matched first. Between them, elements that occur exactly once
    on each side anchor the alignment, and the gaps between anchors are aligned in the same way.
    """
    left, right = (
        side if isinstance(side, IndexedLines) else IndexedLines(side)
        for side in (left, right)
    )
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_lo, left_hi, right_lo, right_hi = gaps.pop()
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_lo] == right[right_lo]
        ):
            matches.append((left_lo, right_lo))
            left_lo, right_lo = left_lo + 1, right_lo + 1
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_hi - 1] == right[right_hi - 1]
        ):
            left_hi, right_hi = left_hi - 1, right_hi - 1
            matches.append((left_hi, right_hi))
        if left_lo == left_hi or right_lo == right_hi:
            continue
        is_left_shorter = left_hi - left_lo <= right_hi - right_lo
        positions = (
            (
                left.only_place(line, left_lo, left_hi),
                right.only_place(line, right_lo, right_hi),
            )
            for line in (
                left[left_lo:left_hi] if is_left_shorter else right[right_lo:right_hi]
            )
        )
        anchors = _longest_increasing_subsequence(
            sorted(pair for pair in positions if None not in pair)
        )
        for left_pos, right_pos in anchors:
            gaps.append((left_lo, left_pos, right_lo, right_pos))
            left_lo, right_lo = left_pos + 1, right_pos + 1
        if anchors:
            gaps.append((left_lo, left_hi, right_lo, right_hi))
            matches += anchors
    return sorted(matches)


def _build_line_profiles(docs: DataFrame) -> DataFrame:
    """Compute the digest, line hashes and line widths of each non-blank document."""
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_PADDING_CHARS))
    )
    split_docs = with_columns_once(
        select_keyed_texts(docs).filter("doc_id IS NOT NULL"), text=lines
    )
    return (
        split_docs.filter(F.exists("text", lambda line: line != ""))
        .select(
            *DOCUMENT_KEY,
            F.unhex(F.md5(F.array_join("text", "\n"))).alias("digest"),
            F.transform("text", lambda line: F.xxhash64(line)).alias("lines"),
            F.transform("text", lambda line: F.length(line)).alias("widths"),
        )
        .distinct()
    )


def _find_overlapping_pairs(
    outlines: DataFrame, rare_documents: int, min_chars: int
) -> DataFrame:
    """Return overlapping document pairs as ``longer`` and ``shorter``, each with its ``size``."""
    profiles = outlines.withColumn("size", F.size("lines"))
    document = F.struct(*DOCUMENT_KEY, "size")
    first_doc = F.min(document).alias("source")
    line_structs = F.arrays_zip(
        F.col("lines").alias("line"), F.col("widths").alias("width")
    )
    lines = profiles.select(*DOCUMENT_KEY, "size", F.inline(line_structs)).filter(
        "width > 0"
    )
    postings = lines.groupBy("line", "text_key", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    rare_lines = (
        postings.groupBy("line")
        .count()
        .filter(F.col("count").between(2, rare_documents))
    )
    sources = F.sort_array(F.collect_list(document)).alias("sources")
    rare_line_index = (
        join_lookup(postings, rare_lines, ["line"], "left_semi")
        .groupBy("line")
        .agg(sources)
    )
    rare_line_matches = (
        join_lookup(lines, rare_line_index, ["line"], "inner")
        .select(*DOCUMENT_KEY, "size", "sources")
        .distinct()
        .withColumn("source", F.explode("sources"))
    )
    schema = f"{DOCUMENT_KEY_SCHEMA}, size int, seed long, is_block boolean"
    seeds = map_chunks(
        profiles.drop("digest"),
        partial(_build_seed_rows, min_chars),
        schema,
        by="lines",
    )
    shared_seeds = (
        seeds.groupBy("seed")
        .agg(
            first_doc,
            F.max(F.when(F.col("is_block"), F.col("doc_id"))).alias("last_id"),
        )
        .filter("source.doc_id < last_id")
    )
    block_matches = join_lookup(
        seeds.filter("is_block"), shared_seeds, ["seed"], "inner"
    )
    duplicates = join_lookup(
        profiles, profiles.groupBy("digest").agg(first_doc), ["digest"], "inner"
    )
    pair_cols = [document.alias("later"), "source"]
    return (
        block_matches.select(*pair_cols)
        .union(rare_line_matches.select(*pair_cols))
        .union(duplicates.select(*pair_cols))
        .filter("source.doc_id < later.doc_id")
        .distinct()
        .selectExpr(
            "if(later.size > source.size, later, source) AS longer",
            "if(later.size > source.size, source, later) AS shorter",
        )
    )


def _batches(pairs: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return one row per longer document and batch of ``partners``, with their line profiles."""
    capacity = F.greatest(F.max("longer.size"), F.lit(_BATCH_LINES))
    batch_counts = pairs.groupBy("longer").agg(
        F.ceil(F.sum("shorter.size") / capacity).alias("batches")
    )
    batch_id = F.pmod(F.xxhash64("shorter"), "batches").alias("batch")
    outlines = outlines.drop("digest")
    batches = (
        join_lookup(pairs, batch_counts, ["longer"])
        .select("longer", batch_id, "shorter.*")
        .join(outlines, DOCUMENT_KEY)
        .groupBy("longer", "batch")
        .agg(F.collect_list(F.struct(*outlines.columns)).alias("partners"))
    )
    return batches.select("longer.*", "partners").join(outlines, DOCUMENT_KEY)


def _find_aligned_blocks(
    min_chars: int, batches: pa.RecordBatch
) -> dict[str, np.ndarray]:
    partner_rows = pa.RecordBatch.from_struct_array(batches["partners"].flatten())
    partners = _unpack_line_profiles(partner_rows, min_chars)
    partner_counts = batches["partners"].value_lengths().to_pylist()
    records = []
    for longer, count in zip(_unpack_line_profiles(batches, min_chars), partner_counts):
        for partner in islice(partners, count):
            source, later = sorted(
                (longer, partner), key=lambda profile: profile.doc_id
            )
            required_chars = min(min_chars, later.chars)
            blocks = [
                (first, size)
                for first, size in _find_contiguous_runs(
                    find_patience_matches(later.lines, source.lines)
                )
                if later.widths[first : first + size].sum() >= required_chars
            ]
            for first, size in (*blocks, *_find_moved_blocks(later, source, blocks)):
                records.append(
                    (later.doc_id, later.text_key, source.doc_id, first, size)
                )
    return dict(
        zip(
            _BLOCK_COLUMNS,
            np.array(records, np.int64).reshape(-1, len(_BLOCK_COLUMNS)).T,
        )
    )


def _find_moved_blocks(
    later: _LineProfile, source: _LineProfile, aligned: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield the first line and length of each common block not covered by an ``aligned`` block."""
    seed_matches = sorted(
        (first, end, source.seeds[seed][0][1])
        for seed in later.seeds.keys() & source.seeds.keys()
        for first, end, is_block in later.seeds[seed]
        if is_block
    )
    lines = later.lines
    src_lines = source.lines
    pending = aligned[::-1]
    covered_end = 0
    for first, end, src_end in seed_matches:
        while pending and pending[-1][0] <= first:
            covered_end = max(covered_end, sum(pending.pop()))
        if end > covered_end:
            while (
                end < len(lines)
                and src_end < len(src_lines)
                and lines[end] == src_lines[src_end]
            ):
                end, src_end = end + 1, src_end + 1
            covered_end = end
            yield first, end - first


def _extract_seeds(outlines: pa.RecordBatch, min_chars: int) -> _Seeds:
    """Extract seeds in line order, such that every block is covered by the seeds within it.

    Seeds are the shortest runs of at least ``min_chars`` characters that start or end at each line.
    Shorter runs are also included, since they may match an entire short document.
    """
    (lines, offsets), (widths, _) = unpack_lists(outlines["lines"]), unpack_lists(
        outlines["widths"]
    )
    row = expand_runs(np.diff(offsets))[0]
    pos = np.arange(len(lines))
    char_offsets = sizes_to_offsets(widths)
    ends = np.maximum(
        np.searchsorted(char_offsets, char_offsets[:-1] + min_chars), pos + 1
    )
    starts = np.minimum(
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1, pos
    )
    forward = ends <= offsets[row + 1]
    backward = (starts >= offsets[row]) & (ends[starts] != pos + 1)
    non_blank = np.flatnonzero(widths)
    limits = np.searchsorted(
        non_blank, np.minimum(ends - 1, offsets[row + 1])[non_blank]
    )
    short_starts, step = expand_runs(limits - np.arange(len(non_blank)))
    first = np.concatenate([pos[forward], starts[backward], non_blank[short_starts]])
    end = np.concatenate(
        [ends[forward], pos[backward] + 1, non_blank[short_starts + step] + 1]
    )
    order = np.argsort(first, kind="stable")
    first, end, row = first[order], end[order], row[first[order]]
    is_block = (
        char_offsets[end] - char_offsets[first]
        >= np.minimum(np.diff(char_offsets[offsets]), min_chars)[row]
    )
    hashes = hash_runs(lines, first, end)
    return _Seeds(row, hashes, first - offsets[row], end - offsets[row], is_block)


def _build_seed_rows(min_chars: int, outlines: pa.RecordBatch) -> dict[str, object]:
    seeds = _extract_seeds(outlines, min_chars)
    doc_cols = take_rows(outlines, [*DOCUMENT_KEY, "size"], seeds.row)
    return doc_cols | {"seed": seeds.hashes, "is_block": seeds.is_block}


def _unpack_line_profiles(
    batch: pa.RecordBatch, min_chars: int
) -> Iterator[_LineProfile]:
    keys = (batch[name].to_pylist() for name in DOCUMENT_KEY)
    arrays = to_numpy_arrays(batch["lines"]), to_numpy_arrays(batch["widths"])
    row, *seed_cols = _extract_seeds(batch, min_chars)
    ranges = pairwise(np.searchsorted(row, np.arange(len(batch) + 1)).tolist())
    for *key, lines, widths, (start, end) in zip(*keys, *arrays, ranges):
        seed_index = defaultdict(list)
        for seed, *occurrence in zip(
            *(column[start:end].tolist() for column in seed_cols)
        ):
            seed_index[seed].append(tuple(occurrence))
        yield _LineProfile(
            *key, IndexedLines(lines.tolist()), widths, widths.sum(), seed_index
        )


def _find_contiguous_runs(matches: list[tuple[int, int]]) -> list[list[int]]:
    """Return the left start index and length of each run of matches contiguous on both sides."""
    runs, expected_next = [], None
    for left_pos, right_pos in matches:
        if (left_pos, right_pos) != expected_next:
            runs.append([left_pos, 0])
        runs[-1][1] += 1
        expected_next = left_pos + 1, right_pos + 1
    return runs


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _remove_blocks(docs: DataFrame, removals: DataFrame) -> DataFrame:
    ranges = F.transform(
        "blocks", lambda b: F.sequence(b.first_line, b.first_line + b.n_lines - 1)
    )
    remaining_text = bind(
        F.split("text", "\n"),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(array_indices(lines), "removed"), lambda i: lines[i]
            ),
            "\n",
        ),
    )
    return annotate_documents(
        docs,
        removals.withColumn("removed", F.array_distinct(F.flatten(ranges))),
        text=F.when(F.col("removed").isNull(), F.col("text")).otherwise(remaining_text),
        n_removed_lines=F.size(array_or_empty("removed")),
        removed_blocks=array_or_empty("blocks"),
    )
