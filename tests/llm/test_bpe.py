import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from docmart.llm import bpe
from docmart.llm.queries import load_vocabulary
from tests.llm.brute_force import production_tokenizer, build_tokenizer
from tests.llm.corpora import as_docs, collect_by_id, random_words

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x1f",
    "\x00",
    "\x85",
    "\xa0",
    "\u2003",
    "\u180e",
    "\u200b",
    "\u3000",
    "'s",
    "'LL",
    "'",
    "the",
    "aaaaa",
    "====",
    "12",
    "٣",
    "½",
    "é",
    "e\u0301",
    "日本語",
    "😀",
    "<|endoftext|>",
    ".",
    "!?",
]
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.mark.parametrize("shared_words", [0, 40, 100_000])
def test_token_ids_match_tiktoken_regardless_of_shared_words(
    spark, vocabulary, shared_words
):
    rng = random.Random(1)
    fragments = TEXT_FRAGMENTS + random_words(rng, 10)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    texts += [
        " " * 30_001,
        "a" * 30_001,
        "=" * 30_001,
        "".join(random_words(rng, 3000)),
    ]
    rows = collect_by_id(
        bpe.encode(as_docs(spark, texts), vocabulary, True, shared_words)
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["token_ids"] == production_tokenizer().encode_ordinary(
            text
        ), ascii(text)
        assert rows[doc_id]["decoded"] == text.encode()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.text("ab", min_size=6, max_size=24), max_size=6),
)
def test_merger_matches_tiktoken_even_if_tokens_rank_before_their_parts(tokens, words):
    ranks = BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    merger = bpe.BpeMerger(
        bpe.Vocabulary.from_ranks(ranks), pa.array(words, pa.binary())
    )
    assert merger.run().to_pylist() == list(
        map(build_tokenizer(ranks).encode_ordinary, words)
    )


def test_pretokenization_matches_tiktoken_for_recent_unicode_characters(
    spark, vocabulary
):
    unassigned = (
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) == "Cn"
    )
    recent_chars = regex.findall(r"[\p{L}\p{N}]", "".join(unassigned))
    text = "".join(f" a{c}'s 1{c}'ll" for c in recent_chars)
    token_ids = bpe.encode(as_docs(spark, [text]), vocabulary).first().token_ids
    assert token_ids == production_tokenizer().encode_ordinary(text)


def test_pretoken_in_vocabulary_is_encoded_without_merges(spark):
    vocabulary = bpe.Vocabulary.from_ranks(BYTE_RANKS | {b"abc": 256})
    assert bpe.encode(as_docs(spark, ["abc,ab"]), vocabulary).first().token_ids == [
        256,
        44,
        97,
        98,
    ]


def test_invalid_utf8_bytes_round_trip(spark, vocabulary):
    docs = spark.sql("SELECT string(X'6120FFFE20C3') AS text")
    decoded = bpe.decode(bpe.encode(docs, vocabulary).drop("text"), vocabulary)
    assert decoded.first().decoded == b"a \xff\xfe \xc3"


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [256], [-1]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = collect_by_id(bpe.decode(df, bpe.Vocabulary.from_ranks(BYTE_RANKS)))
    assert [decoded[doc_id]["decoded"] for doc_id in range(6)] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
    ]
