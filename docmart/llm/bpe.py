"""Byte-level BPE tokenization that applies the merges once to the distinct words of a corpus."""

import base64
import heapq
import sys
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.batches import (
    sizes_to_offsets,
    expand_runs,
    add_columns_by_chunk,
    map_chunks,
    pack_lists,
    find_run_offsets,
    unpack_lists,
)
from docmart.llm.corpus import stash_columns, restore_columns, text_or_empty
from docmart.llm.words import pack_bytes, hash_spans, unpack_bytes
from docmart.llm.workspace import Workspace

# Pre-tokenize into pieces: contractions, letters, numbers, other symbols and whitespace.
# Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
_MAX_SHARED_WORD_BYTES = 32
# Each merge is visited once per chunk, so use larger chunks than elsewhere to amortize that cost.
_CHUNK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank, the pair merge table, and the pre-tokenization pattern."""

    tokens: pa.BinaryArray
    byte_ranks: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    split_pattern: str

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must cover all 256 single bytes.

        Any two tokens can merge if their concatenation is also a token.
        """
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = np.array([*merges, (np.iinfo(np.int64).max, _NO_MERGE)]).T
        return cls(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs.copy(),
            pair_ranks.astype(np.int32),
            _build_split_pattern(),
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], _NO_MERGE
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    decoded: bool = False,
    max_cached_words: int = 500_000,
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's encoding of ``text`` without special tokens.

    The most frequent words in the corpus are encoded once and broadcast as a cache, limited to
    ``max_cached_words`` words of at most 32 bytes each. Each task encodes its remaining distinct
    words locally, so no text is shuffled and the ids do not depend on the cache size. If
    ``decoded`` is set, the same pass also decodes the ids into a binary ``decoded`` column.

    Null or empty text yields no ids, and invalid UTF-8 bytes are preserved and treated as symbols.
    Rows are encoded independently, including duplicates, and empty input gives empty output. Other
    columns pass through unless an output column has the same name. Letters are classified using
    tiktoken's Unicode version.
    """
    sc = docs.sparkSession.sparkContext
    frequent = sc.broadcast(
        _build_frequent_word_cache(docs, vocabulary, max_cached_words)
    )
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if decoded else {}
    )
    encoded_df = add_columns_by_chunk(
        stash_columns(docs, "text").withColumn("text", F.col("text").cast("string")),
        partial(_encode_texts, vocabulary, frequent, decoded),
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items()),
        portion_bytes=_CHUNK_BYTES,
    )
    return restore_columns(
        encoded_df, docs, **{name: F.col(name) for name in output_types}
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    decoded_df = add_columns_by_chunk(
        stash_columns(df, "token_ids"),
        lambda portion: {"decoded": _decode_tokens(vocabulary, portion["token_ids"])},
        "decoded binary",
        by="token_ids",
    )
    return restore_columns(decoded_df, df, decoded=F.col("decoded"))


class BpeMerger:
    """Apply BPE merges to many pieces at once.

    All pieces share one linked list of tokens, and an index maps each pending merge to its
    positions. Merges are applied in rank order, each at all of its positions at once. Only pairs
    adjacent to a merge are looked up again; stale entries are skipped when they are dequeued.
    """

    def __init__(self, vocabulary: Vocabulary, pieces: pa.BinaryArray):
        data, offsets = unpack_bytes(pieces)
        self._vocabulary = vocabulary
        self._fences = (offsets + np.arange(len(offsets))).astype(np.int32)
        self._tokens = np.insert(vocabulary.byte_ranks[data], offsets, _NO_MERGE)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._due_at = np.full(len(positions), _NO_MERGE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._post(positions[:-1])

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each piece."""
        while self._due:
            rank = heapq.heappop(self._due)
            queued_positions = np.concatenate(self._index.pop(rank))
            valid_positions = queued_positions[self._due_at[queued_positions] == rank]
            if len(valid_positions):
                self._merge(rank, self._ready(rank, np.sort(valid_positions)))
        is_token = self._tokens != _NO_MERGE
        return pack_lists(self._tokens[is_token], np.cumsum(is_token)[self._fences])

    def _post(self, positions: np.ndarray) -> None:
        """Enqueue the mergeable pairs that start at ``positions``."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._due_at[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_MERGE)]
        positions, ranks = positions[order], ranks[order]
        offsets = find_run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._due, rank)
            self._index[rank].append(positions[start:end])

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions where left-to-right BPE would apply this merge before any other."""
        first_per_piece = find_run_offsets(np.searchsorted(self._fences, positions))[
            :-1
        ]
        if len(first_per_piece) == len(positions):
            return positions
        adjacent_pairs = (
            (self._tokens[self._before[positions]], rank),
            (rank, self._tokens[self._after[self._after[positions]]]),
            (rank, rank),
        )
        if any(
            np.min(self._vocabulary.merged(*pair)) < rank for pair in adjacent_pairs
        ):
            # The new token enables a lower-rank merge that must run first, so requeue all but the
            # first position in each piece.
            self._post(np.delete(positions, first_per_piece))
            return positions[first_per_piece]
        # In a chain of overlapping pairs, as in "aaaa", merge every other pair.
        chain_ids = np.cumsum(
            np.append(True, self._after[positions[:-1]] != positions[1:])
        )
        return positions[expand_runs(np.diff(find_run_offsets(chain_ids)))[1] % 2 == 0]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._due_at[right_positions] = _NO_MERGE
        self._after[positions], self._before[next_positions] = next_positions, positions
        prev_positions = self._before[positions]
        is_prev_unmerged = np.append(True, prev_positions[1:] != positions[:-1])
        self._post(np.concatenate([prev_positions[is_prev_unmerged], positions]))


@cache
def _build_split_pattern() -> str:
    """Restrict ``SPLIT_PATTERN`` to the letters and numbers in tiktoken's Unicode version.

    tiktoken treats newer ones as symbols, so the splits would otherwise differ. It is called only
    to determine these two character classes.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    pattern = SPLIT_PATTERN
    for char_class in (r"\p{L}", r"\p{N}"):
        encoding = tiktoken.Encoding(
            "", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        supported = encoding.decode(encoding.encode_ordinary(characters))
        unsupported = np.array(
            sorted(
                map(ord, set(regex.findall(char_class, characters)) - set(supported))
            )
        )
        if len(unsupported):
            runs = pairwise(find_run_offsets(unsupported - np.arange(len(unsupported))))
            ranges = "".join(
                f"{chr(unsupported[start])}-{chr(unsupported[end - 1])}"
                for start, end in runs
            )
            # Check the overall span first: that single test rules out most characters.
            span = f"{chr(unsupported[0])}-{chr(unsupported[-1])}"
            pattern = pattern.replace(
                char_class, f"[{char_class}--[[{span}]&&[{ranges}]]]"
            )
    return pattern


def _build_frequent_word_cache(
    docs: DataFrame, vocabulary: Vocabulary, limit: int
) -> pa.Table:
    """Return ``hash``, ``word`` and ``ids`` for up to ``limit`` frequent words, sorted by hash."""
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = map_chunks(
        texts, _count_words, "word binary, n long", "text", _CHUNK_BYTES
    )
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.save(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
        )
        bucket = F.floor(8 * F.log2("n"))
        histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
        cutoff = np.searchsorted(
            np.cumsum([size for _, size in histogram]), limit, side="right"
        )
        top_words = (
            counts.filter(bucket > histogram[cutoff][0])
            if cutoff < len(histogram)
            else counts
        )
        transform = partial(_build_cache_entries, vocabulary)
        schema = "hash long, word binary, ids array<int>"
        entries = map_chunks(
            top_words.select("word"), transform, schema, "word"
        ).toArrow()
    return entries.sort_by("hash").combine_chunks()


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into words and return the words with each text's offsets into them.

    A word starts at a space adjacent to a visible ASCII character. No split pattern match spans
    such a boundary or depends on text beyond it, so words can be encoded independently.
    """
    data, offsets = unpack_bytes(texts.fill_null(""))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return pack_bytes(data, starts), np.searchsorted(starts, offsets)


def _count_words(portion: pa.RecordBatch) -> dict[str, pa.Array]:
    counts = pc.value_counts(_split_words(portion["text"])[0])
    is_cacheable = pc.less_equal(
        pc.binary_length(counts.field("values")), _MAX_SHARED_WORD_BYTES
    )
    return dict(zip(("word", "n"), counts.filter(is_cacheable).flatten()))


def _build_cache_entries(
    vocabulary: Vocabulary, portion: pa.RecordBatch
) -> dict[str, object]:
    words = portion["word"]
    return {
        "hash": _hash_words(words),
        "word": words,
        "ids": _encode_words(vocabulary, words),
    }


def _hash_words(words: pa.BinaryArray) -> np.ndarray:
    data, offsets = unpack_bytes(words)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _encode_words(vocabulary: Vocabulary, words: pa.BinaryArray) -> pa.ListArray:
    pretokenize = regex.compile(vocabulary.split_pattern, regex.VERSION1).findall
    pieces, offsets = [], [0]
    for word in words.to_numpy(zero_copy_only=False):
        pieces += pretokenize(word.decode(errors="surrogateescape"))
        offsets.append(len(pieces))
    piece_bytes = [piece.encode(errors="surrogateescape") for piece in pieces]
    dict_encoded = pa.array(piece_bytes, pa.binary()).dictionary_encode()
    # A piece that is already in the vocabulary maps directly to its token, even if no sequence of
    # merges produces it.
    direct_ids = pc.index_in(dict_encoded.dictionary, vocabulary.tokens)
    ids = _interleave_lists(
        direct_ids.is_valid().to_numpy(zero_copy_only=False),
        pack_lists(
            direct_ids.drop_null(),
            np.arange(len(direct_ids) - direct_ids.null_count + 1),
        ),
        BpeMerger(
            vocabulary, dict_encoded.dictionary.filter(direct_ids.is_null())
        ).run(),
    )
    return _concat_lists(ids.take(dict_encoded.indices), np.array(offsets))


def _encode_texts(
    vocabulary: Vocabulary, frequent: Broadcast, decoded: bool, portion: pa.RecordBatch
) -> dict[str, pa.Array]:
    words, offsets = _split_words(portion["text"])
    dict_encoded = words.dictionary_encode()
    word_cache = frequent.value
    cache_indices = np.searchsorted(
        word_cache["hash"].to_numpy(), _hash_words(dict_encoded.dictionary)
    )
    entries = word_cache.take(
        pa.array(cache_indices, mask=cache_indices == len(word_cache))
    )
    is_cached = (
        pc.equal(entries["word"], dict_encoded.dictionary).fill_null(False).to_numpy()
    )
    word_ids = _interleave_lists(
        is_cached,
        entries["ids"].filter(is_cached).combine_chunks(),
        _encode_words(vocabulary, dict_encoded.dictionary.filter(~is_cached)),
    )
    ids = _concat_lists(word_ids.take(dict_encoded.indices), offsets)
    return {"token_ids": ids} | (
        {"decoded": _decode_tokens(vocabulary, ids)} if decoded else {}
    )


def _interleave_lists(
    mask: np.ndarray, first: pa.ListArray, second: pa.ListArray
) -> pa.ListArray:
    """Take the next list from ``first`` where ``mask`` is true, and from ``second`` otherwise."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first.cast(second.type), second]).take(indices)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    values, inner_offsets = unpack_lists(lists)
    return pack_lists(values, inner_offsets[offsets])


def _decode_tokens(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.BinaryArray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    )
    offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    texts = pc.binary_join(pack_lists(vocabulary.tokens.take(masked_ids), offsets), b"")
    return pc.if_else(ids.is_valid(), texts, None)
