"""Quotation links in small, made-up mail threads."""

from __future__ import annotations

import random

from tripledger.llm.quotations import link_quotations, parse

SCHEMA = "message_id long, text string, parent_id string, depth string"


def quoted(text):
    return "\n".join("> " + line for line in text.split("\n"))


def test_parse_levels():
    own, key, runs = parse("Hi\n>> deep\n> one\n> two\n\nbye\n> three")
    assert own == "Hi\n\nbye" and [level for level, _ in runs] == [2, 1, 1]
    assert runs[1][1] == parse("ONE  two")[1] and parse(None) == ("", None, []) and key is not None


def test_threads(spark):
    root, other = "How do I sort\nthis table?", "Thanks."
    answer = quoted(root) + "\nUse orderBy."
    rows = [(10, root), (11, root), (12, answer), (13, quoted(answer) + "\n" + other),
            (14, quoted("lost text\n" + quoted(root)) + "\nLate."), (15, None), (16, ""), (17, "> > \n>"),
            (18, quoted("matches nothing")), (12, answer + "z"), (None, root), (19, quoted(other) + "\n" + other)]
    docs = spark.createDataFrame([(i, t, "p", "d") for i, t in rows], SCHEMA)
    got = {r.message_id: r for r in link_quotations(docs).collect()}
    assert {i: r.parent_id for i, r in got.items()} == {
        10: None, 11: None, 12: 11, 13: 12, 14: 11, 15: None, 16: None, 17: None, 18: None, 19: 13}
    assert [(got[i].conversation_id, got[i].position, got[i].depth) for i in (11, 12, 13, 14, 19)] == [
        (11, 0, 0), (11, 1, 1), (11, 2, 2), (11, 3, 1), (11, 4, 3)]
    assert got[13].text == other and got[15].text == "" and got[12].text == "Use orderBy."
    assert link_quotations(docs.limit(0)).count() == 0


def test_one_text_and_one_thread_hold_most_rows(spark):
    rnd = random.Random(2)
    rows = [(i, "Hello all.") for i in range(0, 3000, 3)]
    rows += [(i + 1, quoted("Hello all.") + f"\nanswer {i}") for i in range(0, 3000, 3)]
    rows += [(5000 + i, quoted("answer 0") + f"\nmore {i}") for i in range(1000)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA).repartition(8)
    got = {r.message_id: r for r in link_quotations(docs).collect()}
    assert all(got[i + 1].parent_id == i for i in range(0, 3000, 3))
    assert all(got[5000 + i].position == i + 2 and got[5000 + i].conversation_id == 0 for i in range(1000))
