"""Words that are one edit apart, and the frequent word that each rare one is probably a variant of.

One inserted, deleted or replaced letter changes a word's letter counts by one or two in all. So near
words are looked for by their counts, in k-d trees that split words by how often they hold one letter:
a word crosses a split only by a letter it can gain or lose. Words that pass are compared letter by letter.

The upper levels of the trees divide long lists of words of one length into cells, which are searched
by one task each; the lower levels are built inside the tasks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.storage import small_batches, written

MIN_LETTERS, MIN_COUNT = 7, 2
# A form must be so many times as frequent as its variant.
FORM_RATIO = 10
# One in so many words of the texts loses a letter before it is counted.
LOSS = 31

# Cells hold about so many words of one length; the cuts between them come from a sample of words,
# which has no influence on the result.
CELL_WORDS = 15_000
SAMPLE_WORDS = 100_000
LEAF = 128
# Words that a task counts before it hands them on.
HELD_WORDS = 500_000

# Latin letters have one byte each in Latin-1, where lower() changes A-Z only.
_RUN = re.compile(rb"[a-z\xc0-\xff]{%d,}" % MIN_LETTERS)
_LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
_COLUMN = np.zeros(256, dtype=np.int64)
_COLUMN[_LETTERS] = np.arange(len(_LETTERS))


def counted_words(doc_id: int | None, text: str | None) -> Iterator[tuple[bytes, int]]:
    """(word, occurrences) of one text, in Latin-1, after the loss of letters."""
    start = zlib.crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
    for run, n in Counter(_RUN.findall((text or "").encode("latin-1", "replace").lower())).items():
        draw = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if draw % LOSS == 0:
            lost = draw % len(run)
            run = run[:lost] + run[lost + 1:]
            if len(run) < MIN_LETTERS:
                continue
        yield run, n


def word_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) over all texts, for words that occur at least ``min_count`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def handed_on() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in held], pa.string())
            rows = pa.RecordBatch.from_arrays([words, pa.array(list(held.values()), pa.int64())], names=["word", "n"])
            held.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for word, n in counted_words(doc_id, text.as_py()):
                    held[word] += n
                if len(held) >= HELD_WORDS:
                    yield handed_on()
        yield handed_on()

    small_batches(docs.sparkSession)
    partial = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def codes_of(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word holds each letter, in the smallest type that has room."""
    cells = _COLUMN[codes] + np.arange(len(codes))[:, None] * len(_LETTERS)
    counts = np.bincount(cells.ravel(), minlength=len(codes) * len(_LETTERS)).reshape(len(codes), -1)
    return counts.astype(np.min_scalar_type(codes.shape[1]))


def cut_of(counts: np.ndarray) -> tuple[int, int] | None:
    """(letter, highest count of the left side) of the split that divides the words most evenly."""
    best, share = None, 0.0
    for cut in range(int(min(counts.max(initial=0), 4))):
        right = (counts > cut).mean(axis=0)
        letter = int(np.argmin(np.abs(right - 0.5)))
        if min(right[letter], 1 - right[letter]) > share:
            best, share = (letter, cut), min(right[letter], 1 - right[letter])
    return best


def sides(values: np.ndarray, cut: int, gains: np.ndarray, losses: np.ndarray):
    """For the left and the right side of a split: (who has near words there, gains and losses left).

    ``values`` are the words' counts of the split's letter, ``gains`` and ``losses`` how many letters
    they may still gain and lose. A word gains first: of two words of one length that a split parts, only
    the one on its left looks for the other.
    """
    left, right = values <= cut, values > cut
    down, up = (values == cut + 1) & (losses > 0) & (gains == 0), (values == cut) & (gains > 0)
    return ((left | down, gains, losses - down), (right | up, gains - up, losses))


class Cells:
    """The upper levels of the trees: which cells hold the words near a given one."""

    def __init__(self, sample: list[str], sizes: dict[int, int]):
        self.trees, self.count = {}, 0
        by_length: dict[int, list[str]] = {}
        for word in sample:
            by_length.setdefault(len(word), []).append(word)
        for length, size in sorted(sizes.items()):
            counts = letter_counts(codes_of(by_length[length])) if length in by_length else None
            self.trees[length] = self._grown(counts, size)

    def _grown(self, counts: np.ndarray | None, size: float):
        cut = cut_of(counts) if size > CELL_WORDS and counts is not None and len(counts) > 1 else None
        if cut is None:
            self.count += 1
            return self.count - 1
        right = counts[:, cut[0]] > cut[1]
        return (*cut, self._grown(counts[~right], size * (1 - right.mean())),
                self._grown(counts[right], size * right.mean()))

    def reached(self, counts: np.ndarray, length: int, gains: int, losses: int) -> Iterator[tuple]:
        """(cell, which of the words, gains and losses left) for every cell of ``length`` that may hold near ones."""
        if length not in self.trees:
            return
        every = np.arange(len(counts))
        open_nodes = [(self.trees[length], every, np.full(len(counts), gains), np.full(len(counts), losses))]
        while open_nodes:
            node, words, gain, loss = open_nodes.pop()
            if isinstance(node, int):
                yield node, words, gain, loss
                continue
            letter, cut, *below = node
            for child, (there, gain_left, loss_left) in zip(below, sides(counts[words, letter], cut, gain, loss)):
                if there.any():
                    open_nodes.append((child, words[there], gain_left[there], loss_left[there]))


def near_by_counts(members: np.ndarray, asking: np.ndarray, gains: np.ndarray, losses: np.ndarray,
                   change: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (row of ``asking``, row of ``members``) whose counts differ by ``change`` letters in all.

    The third array tells where no split has parted the two, so that each may have found the other.
    """
    nodes = [(np.arange(len(members)), np.arange(len(asking)), gains, losses)]
    while nodes:
        inside, words, gain, loss = nodes.pop()
        cut = cut_of(members[inside]) if len(inside) > LEAF else None
        if cut is not None:
            letter, highest = cut
            right = members[inside, letter] > highest
            for part, (there, gain_left, loss_left) in zip(
                    (inside[~right], inside[right]), sides(asking[words, letter], highest, gain, loss)):
                if len(part) and there.any():
                    nodes.append((part, words[there], gain_left[there], loss_left[there]))
            continue
        # Sums of squared differences of counts: 1 for a gained letter, 2 with another one lost. They are
        # exact in single precision as long as no count reaches a thousand.
        exact = np.float32 if members.dtype == np.uint8 else np.float64
        rows = members[inside].astype(exact)
        for start in range(0, len(words), 4096):
            block = words[start:start + 4096]
            counts = asking[block].astype(exact)
            distance = (counts ** 2).sum(axis=1)[:, None] + (rows ** 2).sum(axis=1) - 2 * counts @ rows.T
            a, b = np.nonzero(distance == change)
            yield block[a], inside[b], gain[start:start + 4096][a] > 0


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letter codes, of equal length or one apart, differ by exactly one edit."""
    length = short.shape[1]
    if length == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(short == long[:, :length], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= length


def _near_words(cell: pd.DataFrame) -> pd.DataFrame:
    """(word, n, other, other_n) for near pairs of one cell; its own words have the greatest length."""
    found = []
    own = cell[cell["own"]]
    words, counts = own["word"].to_numpy(), own["n"].to_numpy()
    if len(own):
        codes = codes_of(words.tolist())
        members = letter_counts(codes)
        for length, asking in cell.groupby(cell["word"].str.len()):
            names, ns = asking["word"].to_numpy(), asking["n"].to_numpy()
            other_codes = codes_of(names.tolist())
            same = length == codes.shape[1]
            for a, b, together in near_by_counts(members, letter_counts(other_codes), asking["gains"].to_numpy(),
                                                 asking["losses"].to_numpy(), change=1 + same):
                # Long words and many pairs are compared piece by piece.
                step = max(1, (1 << 22) // codes.shape[1])
                for start in range(0, len(a), step):
                    x, y, both = a[start:start + step], b[start:start + step], together[start:start + step]
                    if same:
                        once = ~both | (names[x] < words[y])
                        x, y = x[once], y[once]
                    near = one_edit_apart(other_codes[x], codes[y])
                    x, y = x[near], y[near]
                    found.append(pd.DataFrame({"word": names[x], "n": ns[x], "other": words[y], "other_n": counts[y]}))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "n": [], "other": [], "other_n": []}).astype(
        {"word": str, "n": int, "other": str, "other_n": int})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) once for each two of the stored ``words`` that are one edit apart."""
    length = F.char_length("word")
    sizes = {row[0]: row[1] for row in words.groupBy(length).count().collect()}
    sample = [row.word for row in words.orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).collect()]
    cells = Cells(sample, sizes)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(codes_of(group["word"].tolist()))
                for longer in (0, 1):
                    for cell, rows, gains, losses in cells.reached(counts, size + longer, 1, 1 - longer):
                        # A word of this length that has crossed no split is at home.
                        yield group.iloc[rows].assign(cell=cell, gains=gains, losses=losses, own=(gains > 0) & (not longer))

    placed = words.select("word", "n").mapInPandas(
        place, "word string, n long, cell long, gains long, losses long, own boolean")
    # Cells take long for their size, so they are not put together into few tasks.
    return placed.repartition(cells.count, "cell").groupBy("cell").applyInPandas(
        _near_words, "word string, n long, other string, other_n long") if cells.count else placed.select(
        "word", "n", F.col("word").alias("other"), F.col("n").alias("other_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) of all words that have a form: the last one when forms are followed on."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        # Each step doubles the way that is followed; counts grow tenfold on it, so it is short.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that the texts hold at least twice.

    Words are runs of Latin letters, with only A-Z in lower case, of at least seven letters. One in 31
    different words of a document first loses a letter, chosen by document and word. ``form`` is
    the most frequent word one edit away (of equally frequent ones the first in code-point order) if it is
    ten times as frequent, ``root`` where following the forms ends: the word itself without a form.

    Missing and empty texts have no words, repeated rows count each time, a missing ``doc_id`` is taken as
    empty text, and other columns play no part.
    """
    words = written(word_counts(docs), "words")
    pairs = written(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    is_form = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    rows = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    roots = with_roots(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                   "n_near", "form_n")
