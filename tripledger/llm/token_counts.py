"""Token counts of a sentencepiece BPE vocabulary, by merging symbols in a heap.

A text's symbols form a linked list. The adjacent pair with the best rank is merged until none is
left, and the count is the number of symbols less the number of merges; no token ids are made.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripledger.llm.storage import small_batches

SPACE = "▁"
MAX_TOKENS = 4096
# Distinct words whose counts a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 300_000
# Longer words are rare and not worth remembering.
REMEMBERED_LENGTH = 40


class PieceCounter:
    """Counts the tokens of texts under one sentencepiece BPE model."""

    def __init__(self, model_path: str):
        self.model = SentencePieceProcessor(model_file=model_path)
        ids = range(self.model.get_piece_size())
        self.ranks = {self.model.id_to_piece(i): -self.model.get_score(i) for i in ids
                      if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))}
        self.byte_fallback = any(map(self.model.is_byte, ids))
        # Words can be counted one by one when no piece reaches over the start of a word.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ranks)
        self.counts: dict[str, int] = {}

    def merged(self, word: str) -> int:
        """Tokens of a piece of normalised text, by merging its characters."""
        ranks, symbols = self.ranks, list(word)
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(map("".join, zip(symbols, symbols[1:])))
                if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if not symbols[left] or right == end or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            merges += 1
            if following < end:
                before[following] = left
                if (new := pair + symbols[following]) in ranks:
                    heapq.heappush(heap, (ranks[new], left, new))
            if (previous := before[left]) >= 0 and (new := symbols[previous] + pair) in ranks:
                heapq.heappush(heap, (ranks[new], previous, new))
        return len(symbols) - merges + self._unknown(symbols)

    def _unknown(self, symbols: list[str]) -> int:
        """What characters outside the vocabulary add: a token per byte, or one per run of them."""
        unknown = [i for i, symbol in enumerate(symbols) if symbol and symbol not in self.ranks]
        if self.byte_fallback:
            return sum(len(symbols[i].encode()) - 1 for i in unknown)
        return -sum(a + 1 == b for a, b in zip(unknown, unknown[1:]))

    def count(self, text: str) -> int:
        text = self.model.normalize(text)
        if not self.by_word or not self.byte_fallback:
            return self.merged(text)
        counts, total = self.counts, 0
        words = text.split(SPACE)
        if words[0]:
            total += self.merged(words[0])
        spaces = ""
        for word in words[1:]:
            spaces += SPACE
            if word:
                word, spaces = spaces + word, ""
                found = counts.get(word)
                if found is None:
                    found = self.merged(word)
                    if len(word) <= REMEMBERED_LENGTH:
                        if len(counts) >= REMEMBERED_WORDS:
                            counts.clear()
                        counts[word] = found
                total += found
        return total + (self.merged(spaces) if spaces else 0)


@lru_cache(maxsize=2)
def piece_counter(model_path: str) -> PieceCounter:
    return PieceCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each document.

    Counts equal the sentencepiece library's, without begin and end tokens. ``model_path`` must
    be readable on every executor. Missing and empty texts have no tokens. Repeated rows each
    get their count; other columns play no part.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = piece_counter(model_path)
        for texts in batches:
            yield pd.Series([counter.count(text) if text else 0 for text in texts], dtype="int64")

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       counted("text").alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > max_tokens)
