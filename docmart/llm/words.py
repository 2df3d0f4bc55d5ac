"""Vectorized tokenization and 64-bit hashing of words and word sequences."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docmart.llm.batches import sizes_to_offsets, expand_runs, sum_runs

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Latin-1, general and CJK punctuation ranges.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(_GOLDEN_GAMMA), -1, 2**64))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Ngrams(NamedTuple):
    """Parallel arrays of each n-gram's text index, starting word position and hash."""

    text: np.ndarray
    place: np.ndarray
    hashes: np.ndarray


class TokenizedTexts:
    """An Arrow array of texts, split into words on the bytes in ``separators``.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``bounds[t]``. Its bytes start at ``offsets[t]`` and have a trailing space appended.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self.offsets = unpack_bytes(padded)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize valid UTF-8 texts into lowercase words, dropping punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    return TokenizedTexts(normalized, PUNCTUATION)


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offset_buffer, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``unpack_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(masked + remaining.view(np.uint64) * _GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = expand_runs(extra_blocks)
    offsets = starts[long_spans][span_idx] + 8 * (block_idx + 1)
    hashes[long_spans] += sum_runs(
        hash_blocks(offsets, ends[long_spans][span_idx] - offsets),
        sizes_to_offsets(extra_blocks),
    )
    return hashes


def build_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int, short_texts: bool = False
) -> Ngrams:
    """Build the word n-grams of each text.

    With ``short_texts``, a non-empty text of fewer than ``n`` words yields a single n-gram. Uses a
    polynomial rolling hash computed from prefix sums, so the cost is independent of ``n``.
    """
    sizes = np.diff(bounds)
    text_idx, position = expand_runs(
        np.maximum(sizes - n + 1, (sizes > 0) & short_texts)
    )
    starts = bounds[text_idx] + position
    terms = hashes.view(np.uint64) * np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA))
    prefix_sums = sizes_to_offsets(terms.view(np.int64)).view(np.uint64)
    inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
    ngram_sums = (
        prefix_sums[starts + np.minimum(sizes, n)[text_idx]] - prefix_sums[starts]
    )
    return Ngrams(text_idx, position, mix64(ngram_sums * inverse_powers[starts]))


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Combine each range of hashes into one hash, at a cost independent of the range's length."""
    terms = hashes.view(np.uint64) * np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA))
    prefix_sums = sizes_to_offsets(terms.view(np.int64)).view(np.uint64)
    inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer and return signed 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    bits ^= bits >> np.uint64(27)
    bits *= _MIX_MULTIPLIERS[1]
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)
