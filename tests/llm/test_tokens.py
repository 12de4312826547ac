"""Token counts and ids against the tokenizer libraries."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
import tiktoken

from tripledger.llm import byte_bpe, token_counts
from tripledger.sources.tables import read_table

SCHEMA = "doc_id long, text string, n_tokens string"
ODD_TEXTS = [None, "", " ", "   ", "a", "a  b", " x \n\n y\t", "<s>hi</s> <unk><0x0A> <|endoftext|>", "▁a ▁",
             "Ａ éé \U0001f600\U0001f468‍\U0001f469", "it's we'll I'D 3.14159  12345678", "x" * 5000,
             "\x00\x1f 　 .", "日本語 " * 300, "= " * 2000, "ab" * 3000 + " end  "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return ODD_TEXTS + [r.text for r in read_table(spark, small_dir, "documents").select("text").collect()]


def test_counts_equal_the_library(spark, folder, texts):
    path = f"{folder}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, path, max_tokens=100).collect()}
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len(library.encode(text or "")), repr(text)[:80]
        assert got[i].n_bytes == len((text or "").encode())
        assert got[i].over_limit == (got[i].n_tokens > 100)


def test_emptied_memory_changes_no_count(folder, texts, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 3)
    counter = token_counts.PieceCounter(f"{folder}/piece_bpe_32k.model")
    assert [counter.count(t) for t in texts[-20:]] == [len(counter.model.encode(t)) for t in texts[-20:]]


@pytest.mark.parametrize("file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library_and_decode(spark, folder, texts, file):
    path = f"{folder}/{file}"
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                                special_tokens={})
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], SCHEMA)
    for row in byte_bpe.encode_documents(docs, path).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text), repr(text)[:80]
        assert bytes(row.decoded) == text.encode()


def test_emptied_memory_changes_no_id(folder, texts, monkeypatch):
    coder = byte_bpe.ByteBpe(f"{folder}/byte_bpe_50k.tiktoken")
    want = [coder.encode(t or "") for t in texts[-20:]]
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PARTS", 5)
    coder.known.clear()
    assert all(np.array_equal(coder.encode(t or ""), w) for t, w in zip(texts[-20:], want))


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model").count() == 0
    assert byte_bpe.encode_documents(docs, f"{folder}/byte_bpe_50k.tiktoken").count() == 0
