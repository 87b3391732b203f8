"""Encoding equals the tiktoken library on odd texts, and decoding gives the bytes back."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quire.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def coder(ranks):
    return byte_pairs.Coder(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


ODD = ["", " ", "   ", "a  b   c \n  d\t \n e", "don't we'll I'M 's ''t o're've'd'l", "'", "a'", "l", "l'l", "'r", "ex", "x" * 5000, "ab" * 900, "=" * 2000 + "  !", "日本語 テキスト 한국어",
       "emoji 👩‍👩‍👧 ¼ ² x y  z", "null \0 byte", "\r\n\r\n a", "<|endoftext|>", "abcdefghijklmnopqrstuvwxyz" * 40]


def check(coder, library, texts):
    packed = coder.encode(texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [library.encode_ordinary(t or "") for t in texts]
    assert coder.decode(packed) == [(t or "").encode() for t in texts]


def test_odd_texts(coder, library):
    check(coder, library, [*ODD, None, *ODD])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'aesthdllre1,."), st.characters(exclude_categories=["Cs"]))), max_size=5))
def test_any_text(coder, library, texts):
    check(coder, library, texts)


def test_frames_keep_rows_and_other_columns(spark, ranks):
    docs = spark.createDataFrame([(1, None, "x"), (1, "a b", "y"), (None, "a b", "y")], "doc_id long, text string, ids string")
    got = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    assert got.columns == ["doc_id", "text", "n_tokens", "ids", "decoded"]
    assert sorted(bytes(r.decoded) for r in got.collect()) == [b"", b"a b", b"a b"]
    assert sorted(byte_pairs.round_trip(docs, ranks).select(*got.columns).collect(), key=str) == sorted(got.collect(), key=str)
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_words_whose_polynomial_hashes_are_equal(coder, library):
    # Two words that collide in every polynomial hash modulo a power of two.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    check(coder, library, [word, word.translate(str.maketrans("ab", "ba"))])
