"""Token ids equal those of the tiktoken library, and decode to the same bytes."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from bytovka.llm.token_ids import NOT_PLAIN, PLAIN_WORDS, WORDS, decode_texts, encode_texts, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_library_and_decode(spark, tokens):
    library = tiktoken.Encoding("x", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    said = [None, "", " ", "it's  ME\n\n x", "½ ²³ ٣ Ⅷ", "a\x1cb\x1f c\x85d　e", "日本語 text", "<|endoftext|>", "né́ 🙂👩‍👧",
            "_a_ 1_000", "word " * 60_000, "it's  ME\n\n x", "\r\n\t end ", "'S 'll'", "x" * 3000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(said)], "doc_id long, text string, block string")
    found = decode_texts(encode_texts(docs.repartition(3), tokens), tokens).collect()
    expected = sorted((i // 2, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(said))
    assert sorted((r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.decoded)) for r in found) == expected


def test_empty_table(spark, tokens):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), tokens).collect() == []


@given(st.text(st.characters(max_codepoint=0x2100, exclude_categories=["Cs"])))
def test_both_splits_agree_where_both_apply(text):
    text = NOT_PLAIN.sub("", text)
    assert PLAIN_WORDS.findall(text) == WORDS.findall(text)
