"""Spelling variants against plain edits of every word."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from tripledger.llm import spelling_variants as variants

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
SCHEMA = "doc_id long, text string, word string, n string"


def plain_variants(docs):
    """The same by trying every edit of every word, with the definition written out."""
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda letter: letter[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, rows = {}, {}
    for word, n in counts.items():
        edits = {word[:i] + word[i + 1:] for i in range(len(word))}
        edits |= {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in LETTERS}
        edits |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in LETTERS}
        near = sorted((-counts[w], w) for w in edits - {word} if w in counts)
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        forms[word], rows[word] = form, (n, len(near), counts[form] if form else None)
    result = []
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        result.append((word, forms[word], root, n, n_near, form_n))
    return sorted(result, key=repr)


def made_up_texts(seed, count):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abenoñó") for _ in range(rng.randint(7, 9))) for _ in range(40)]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(60):
            word = stems[min(int(rng.expovariate(0.2)), 39)]
            if rng.random() < 0.1:
                place = rng.randrange(len(word))
                word = word[:place] + rng.choice(["", "x", "B", "ab"]) + word[place + rng.randint(0, 1):]
            words.append(word)
        texts.append(" ".join(words))
    return texts


def test_equals_plain_edits(spark, monkeypatch):
    monkeypatch.setattr(variants, "CELL_WORDS", 40)
    docs = list(enumerate(made_up_texts(1, 150)))
    # Made-up odd rows: repeated, missing and long ones, and letters beyond Latin-1.
    docs += [docs[0], docs[0], (None, "missing missing"), (900, None), (901, ""), (902, "q" * 3000 + " " + "q" * 3000),
             (903, "q" * 3001 + " Łódźwords Abcdefgh ÀBCDEFG " * 3)]
    table = spark.createDataFrame([(i, t, "w", "9") for i, t in docs], SCHEMA).repartition(3)
    want = plain_variants(docs)
    assert len({row[2] for row in want}) < len(want) > 100
    assert sorted(map(tuple, variants.spelling_variants(table).collect()), key=repr) == want


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert variants.spelling_variants(spark.createDataFrame([(1, "few word", "", "")], SCHEMA)).count() == 0


def test_cells_reach_every_near_word(monkeypatch):
    """With many small cells, every near pair still meets in the cell of one of the two."""
    monkeypatch.setattr(variants, "CELL_WORDS", 8)
    words = sorted({word for text in made_up_texts(4, 80) for word in text.lower().split() if len(word) == 8})
    cells = variants.Cells(words, {8: len(words)})
    assert cells.count > 8
    counts = variants.letter_counts(variants.codes_of(words))
    home = {row: cell for cell, rows, *_ in cells.reached(counts, 8, 0, 0) for row in rows.tolist()}
    assert sorted(home) == list(range(len(words)))
    reached = {(row, cell) for cell, rows, *_ in cells.reached(counts, 8, 1, 1) for row in rows.tolist()}
    codes = variants.codes_of(words)
    for row in range(len(words)):
        for other in np.flatnonzero((codes != codes[row]).sum(axis=1) == 1).tolist():
            assert (row, home[other]) in reached or (other, home[row]) in reached
