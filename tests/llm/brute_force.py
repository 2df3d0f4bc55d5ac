"""Brute-force reference implementations used to verify operator output."""

import base64
import os
import re
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken

from docmart.llm.bpe import SPLIT_PATTERN
from docmart.llm.queries import VOCABULARY_FILE

_SEED_RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_seed_spans(text):
    """Return ``(kind, start, end)`` for each seed rule match that passes validation."""
    return [
        (kind, *match.span())
        for kind, pattern in _SEED_RULES.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]


def similarity_clusters(texts, shingle_size, threshold):
    """Return each text's shingle count, lowest index in its connected component, and link count."""
    shingle_sets = [_shingles(text, shingle_size) for text in texts]
    roots, degrees, min_jaccard = (
        list(range(len(shingle_sets))),
        [0] * len(shingle_sets),
        Fraction(str(threshold)),
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= min_jaccard * len(
            left | right
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return list(zip(map(len, shingle_sets), roots, degrees))


def deduplicate_words(texts, ngram_size):
    """Return each text's words, excluding those covered by an n-gram seen in an earlier text."""
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        removed = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(ngram_size)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed]
        )
        seen.update(ngrams)
    return deduplicated


def build_tokenizer(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def production_tokenizer():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    entries = map(bytes.split, lines)
    return build_tokenizer(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def _shingles(text, shingle_size):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def _is_valid(kind, value):
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15
