"""Wavelet matrices against plain lists, and token files against the tokenizer library."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripledger.llm import token_files
from tripledger.llm.wavelet import WaveletMatrix
from tripledger.sources.tables import read_table

ODD_TEXTS = [None, "", " ", "a  b\n c", "\n", " <|endoftext|> x", "it's 12,000 \U0001f600", "x " * 3000, "y" * 3000]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000) | st.integers(0, 3), max_size=1300))
def test_matrix_equals_list(tokens):
    matrix = WaveletMatrix.of(np.array(tokens, dtype=np.uint32))
    assert matrix.tokens().tolist() == tokens
    for place in range(0, len(tokens), 97):
        token = tokens[place]
        assert matrix.access(place) == token
        assert matrix.count(token, place) == tokens[:place].count(token)
        assert matrix.select(token, tokens[:place].count(token)) == place
    assert matrix.count(99_999) == 0
    with pytest.raises(IndexError):
        matrix.select(99_999, 0)


def test_files_hold_what_the_library_encodes(spark, small_dir):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    texts = ODD_TEXTS + [r.text for r in read_table(spark, small_dir, "documents").select("text").collect()]
    ids = [7 * i % 1009 - 300 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, path string, start int").repartition(7)
    files = token_files.write_token_files(docs, path, token_files.shared_folder(spark, "tokens"), file_tokens=9000)
    assert files.count() > 8
    got = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    library, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(zip(ids, texts)):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_texts_are_split_as_the_library_splits_them():
    before = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json").pre_tokenizer
    characters = [c for c in map(chr, range(0x3000)) if re.fullmatch(f"[{token_files.LATIN}]", c)]
    assert len(characters) > 600
    for c in characters:
        text = f"a{c}b 1{c}2 .{c}. {c}{c} {c}a  {c}\n{c}"
        assert token_files.latin_parts(text) == [text[a:b] for _, (a, b) in before.pre_tokenize_str(text)]


def test_parts_are_merged_once(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_PARTS", 40)
    encoder, merged = token_files.TextEncoder(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"), []
    monkeypatch.setattr(encoder.known, "merged", lambda part: merged.append(part) or type(encoder.known).merged(
        encoder.known, part))
    letters = "abcdefghij"
    rare = [x + y + z for x in letters for y in letters for z in letters]
    for word in rare:
        text = f"A word, {word}: word.\nA word"
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    # A frequent part stays known however many rare ones come between, whatever sign follows it.
    assert merged.count(" word") == 1 and len(merged) < len(rare) + 10


def test_empty_table_repeated_and_missing_ids(spark):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    schema = "doc_id long, text string"
    assert token_files.store_corpus(spark, spark.createDataFrame([], schema), path).count() == 0
    docs = spark.createDataFrame([(5, "b"), (None, "a"), (5, "b")], schema)
    got = sorted(token_files.store_corpus(spark, docs, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 2), (5, 2, 2), (5, 4, 2)]
