"""Personal data against the formats in plain regular expressions. All identifiers are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tripledger.llm.personal_data import find_personal_data, redact, running_sums
from tripledger.sources.tables import read_table

SCHEMA = "doc_id long, text string, base string, word string"


def luhn(digits):
    return not sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def plain_spans(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, valid) in enumerate(PLAIN)
             for m in re.finditer(pattern, text or "") if valid(m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_known_formats(spark, small_dir):
    rnd = random.Random(8)
    texts = [None, "", "a@b.c_d@e.f.g@h.i", "1.2.3.4.5.6.7.8.9", "é 4111 1111-1111 1111, +1 (286) 555-5136 \U0001f600 a@b.cc",
             "1.2.3.0256 0001.2.3.4", "9" * 3000 + "@x.y", "a" * 20000, "a@b.co " * 1500, "+1 2 " * 700, "1 " * 4000]
    texts += ["".join(rnd.choices("ab1234567890@.. -+()", k=rnd.randint(5, 200))) for _ in range(600)]
    texts += [r.text for r in read_table(spark, small_dir, "documents").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "b", "w") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i].base_spans == plain_spans(text), repr(text)[:200]
        assert got[i].n_email == got[i].base_spans.count("email")


def test_words_before_known_identifiers_reveal_others(spark):
    texts = [f"Please write to contact user{i}@example.com for help." for i in range(12)]
    texts += ["Their contact jdoe-77 is away.", "Ask contact mm_1234, then account mm_1234 again."]
    texts += [f"Use account {a} now." for a in ("jdoe-77", "mm_1234", "zz-9", "q-55")] + ["See page 12 of 30."] * 9
    texts += ["The account zz-9 and contact q-55 are one."]
    docs = spark.createDataFrame([(i, t, "b", "w") for i, t in enumerate(texts)] + [(0, texts[0], "", "")], SCHEMA)
    got = find_personal_data(docs).collect()
    assert len(got) == len(texts) + 1
    spans = {r.doc_id: r.spans for r in got}
    assert spans[12] == "id:14:21" and spans[13] == "id:12:19,id:34:41"
    assert spans[14] == "id:12:19" and spans[18] == "" and spans[0].startswith("email:24:")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[12] == "Their contact [ID] is away." and clean[0] == "Please write to contact [EMAIL] for help."
    assert clean[18] == texts[18] and redact(docs).columns == docs.columns


def test_scores_are_refined_until_they_settle(spark):
    ids = [f"k-{i}" for i in range(4)]
    texts = [f"contact user{i}@example.com" for i in range(6)] + [f"contact {i}" for i in ids]
    # "account" becomes a pattern only once the score of "contact" has risen twice.
    texts += [f"account {i}" for i in [*ids, *ids[:3], "only-1"]] + ["account closed"] * 2
    docs = spark.createDataFrame([(i, t, "b", "w") for i, t in enumerate(texts)], SCHEMA)
    assert "account only-1" in {texts[r.doc_id] for r in find_personal_data(docs).collect() if r.n_id}


def test_identifiers_far_from_known_ones_are_found(spark):
    texts = [f"contact user{i}@example.com" for i in range(12)]
    # Each of these words is known by the identifiers of the one before it.
    chain = ["contact", "badge", "login", "member", "ticket", "voucher", "locker"]
    for step, (known, new) in enumerate(zip(chain, chain[1:])):
        texts += [f"{word} s{step}-{i}" for i in range(3) for word in [known, *[new] * 5]]
    texts.append("locker last-1")
    docs = spark.createDataFrame([(i, t, "b", "w") for i, t in enumerate(texts)], SCHEMA)
    assert "locker last-1" in {texts[r.doc_id] for r in find_personal_data(docs).collect() if r.n_id}


def test_empty_table_and_long_sums(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_personal_data(docs).count() == 0 and redact(docs).count() == 0
    rows = spark.createDataFrame([(list(range(n)),) for n in (0, 1, 255, 256, 257, 2000)], "n array<int>")
    for row in rows.select("n", running_sums(F.col("n")).alias("sums")).collect():
        assert row.sums == [i * (i + 1) // 2 for i in row.n]


def test_redaction_leaves_nothing_of_a_reported_span(spark):
    rnd = random.Random(4)
    # Made up: identifiers whose parts are found elsewhere by the words before them, and overlapping formats.
    texts = [f"contact user{i}@example.com now" for i in range(12)] + [f"card {n} is used" for n in (4111, 4222, 4333)]
    texts += ["contact 4111, contact jdoe77, contact 4222.", "card 4111 1111 1111 1111", "contact jdoe77@example.com",
              "a@1.2.3.4 and +4111 1111 1111 1111", None, "", "contact" + " -" * 200 + " jdoe77"]
    texts += ["".join(rnd.choices("ab1234567890@.. -+()é", k=rnd.randint(5, 90))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "b", "w") for i, t in enumerate(texts)], SCHEMA)
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert spans[15] and spans[21].startswith("id:")
    for row in redact(docs).collect():
        want, end = "", 0
        for span in filter(None, spans[row.doc_id].split(",")):
            kind, first, last = span.split(":")
            want += texts[row.doc_id][end:int(first)] + f"[{kind.upper()}]" * (int(first) >= end)
            end = max(end, int(last))
        assert row.text == (None if texts[row.doc_id] is None else want + texts[row.doc_id][end:])
