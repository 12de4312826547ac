"""Quality rules against a plain count, and verdicts of hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripledger.llm.host_quality import judge_documents, measure
from tripledger.sources.tables import read_table

SCHEMA = "doc_id long, text string, source string, rules string, kept string, host string"


def plain_measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if count[window] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures(spark, small_dir):
    texts = [None, "", " \n ", "a " * 9, "a b\n\na b\n a b\r\n", "# é é | x" * 7, "x y z v w x y z v w x"]
    texts += [r.text for r in read_table(spark, small_dir, "documents").select("text").collect()]
    rnd = random.Random(1)
    texts += [" ".join(rnd.choices("ab", k=rnd.randint(1, 60))) for _ in range(200)]
    assert all(measure(t) == plain_measure(t) for t in texts)


def test_hosts(spark):
    good = "this is a fine text with more than ten words in a line {}"
    rows = [(i, good.format(i), f"host{i % 10}") for i in range(400)]
    rows += [(1000 + i, "bad", f"host{i % 10}") for i in range(40)]
    rows += [(2000 + i, "bad" if i % 20 else good, "junk") for i in range(200)]
    rows += [(3000, "bad", "tiny"), (3001, good, "tiny"), (3002, good, None), (3003, None, None), (3002, good, None)]
    docs = spark.createDataFrame([(*r, "r", "k", "h") for r in rows], SCHEMA)
    got = judge_documents(docs, ["doc_id", "kept"]).collect()
    assert len(got) == len(rows) and got[0].document.kept == "k"
    kept = {r.document.doc_id for r in got if r.kept}
    assert kept == {i for i, text, host in rows if text and text != "bad" and host != "junk"}
    rate = {r.document.doc_id: r.host_failure_rate for r in got}
    assert rate[2000] > 0.9 and 0.1 < rate[3000] < 0.5 and rate[3002] is None


def test_empty_and_clean_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine ten", "a", "", "", "")], SCHEMA)
    assert [r.kept for r in judge_documents(docs, ["doc_id"]).collect()] == [True]
    assert judge_documents(docs.limit(0), ["doc_id"]).count() == 0
