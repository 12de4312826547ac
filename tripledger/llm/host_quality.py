"""Quality rules per document and a verdict per host.

A document is measured by simple rules. The share of a host's documents that fail any rule is
shrunk towards the rate of all hosts by a beta prior fitted to the hosts themselves, so a host
with three bad pages is not judged like one with three million. Hosts whose shrunk rate is too
high are rejected with all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.llm.shingles import WINDOW, window_hashes, word_hashes
from tripledger.llm.storage import small_batches, written

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.75


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a five-word window that the text holds at least twice."""
    windows = window_hashes(words)
    if len(windows) < 2:
        return 0
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[place] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + WINDOW, 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The values of ``MEASURES`` for one text; all zero for a missing one."""
    text = text or ""
    words = word_hashes(text.encode())
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words),
            len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)),
            len(lines),
            len(lines) - len(set(lines)),
            repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(text) for text in texts], columns=MEASURES)


def with_rules(rows: DataFrame) -> DataFrame:
    """``rows`` with a struct column ``rules``: the measures, ``base_failed`` and ``any_failed``."""
    rows = rows.withColumn("rules", measures("text"))
    n = {name: F.col(f"rules.{name}") for name in MEASURES}
    base = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEAT_PERCENT * n["n_words"])
    more = ((100 * n["n_symbols"] > MAX_SYMBOL_PERCENT * n["n_words"])
            | (100 * n["n_dup_lines"] > MAX_DUP_LINE_PERCENT * n["n_lines"]))
    return rows.withColumn("rules", F.col("rules").withField("base_failed", base)
                           .withField("any_failed", base | more))


def host_verdicts(judged: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether it is rejected.

    The prior's mean is the rate over all documents. Its strength follows from how much the
    hosts' rates differ beyond what chance explains; with no such difference every host gets
    the common rate. Documents without a host belong to none.
    """
    hosts = written(judged.filter(F.col("host").isNotNull()).groupBy("host")
                    .agg(F.count(F.lit(1)).alias("n_docs"),
                         F.sum(F.col("rules.any_failed").cast("long")).alias("n_failed")), "hosts")
    n, rate = F.col("n_docs"), F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"),
                      F.count(F.lit(1)).alias("hosts"), F.sum(n.cast("double") * n).alias("squares"),
                      F.sum(n * rate * rate).alias("spread")).first()
    docs, mean = float(total.docs or 0), float(total.failed or 0) / float(total.docs or 1)
    chance = mean * (1 - mean)
    # Between-host variance by moments: the weighted variance less what sampling alone gives.
    between = 0.0
    if total.hosts > 1 and docs * docs > total.squares:
        between = ((total.spread - docs * mean * mean - (total.hosts - 1) * chance)
                   / (docs - total.squares / docs))
    strength = max(chance / between - 1, 1.0) if between > 0 else max(docs, 1.0)
    shrunk = (F.col("n_failed") + strength * mean) / (n + strength)
    return (hosts.withColumn("failure_rate", shrunk)
            .withColumn("host_rejected", F.col("failure_rate") > max_failure_rate))


def judge_documents(docs: DataFrame, carry: list[str], host: str = "source",
                    max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per document: ``document`` (a struct of the columns in ``carry``), ``rules``,
    ``host_failure_rate`` and ``kept``.

    A document is kept when it passes the base rules (enough words, little repetition) and its
    host is not rejected. Missing and empty texts fail. Documents without a host are judged by
    the base rules alone. Repeated rows each get the same verdict. An empty table gives an empty
    result. Other columns of ``docs`` play no part, whatever their names.
    """
    small_batches(docs.sparkSession)
    judged = with_rules(docs.select(F.struct(*carry).alias("document"), "text", F.col(host).alias("host")))
    verdicts = host_verdicts(judged, max_failure_rate).select(
        "host", F.col("failure_rate").alias("host_failure_rate"), "host_rejected")
    kept = ~F.col("rules.base_failed") & ~F.coalesce("host_rejected", F.lit(False))
    return (judged.drop("text").join(verdicts, "host", "left")
            .select("document", "rules", "host_failure_rate", kept.alias("kept")))
