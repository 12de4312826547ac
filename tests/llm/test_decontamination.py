"""Benchmark matches against a plain edit-distance table."""

from __future__ import annotations

import random

from tripledger.llm import decontamination as dc


def plain_closest(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(text, edits, rnd):
    characters = list(text)
    for _ in range(edits):
        place = rnd.randrange(len(characters))
        rnd.choice([lambda: characters.insert(place, "q"), lambda: characters.pop(place),
                    lambda: characters.__setitem__(place, "z")])()
    return "".join(characters)


def test_distance_equals_table():
    rnd = random.Random(3)
    for _ in range(300):
        item = "".join(rnd.choices("abc ", k=rnd.randint(1, 90)))
        text = "".join(rnd.choices("abc ", k=rnd.randint(0, 90)))
        text = text + edited(item, rnd.randint(0, 5), rnd) + text[:20] if rnd.random() < 0.5 else text
        assert dc.closest(item, text)[0] == plain_closest(item, text)


def test_every_match_within_the_budget_is_found(spark, monkeypatch):
    rnd = random.Random(4)
    sentence = lambda n: " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(n))
    items = {i: sentence(rnd.randint(4, 50)) for i in range(30)} | {40: "Yes.", 41: None, 42: " "}
    items[43] = items[0]
    docs = [(100 + i, sentence(30) + " " + edited(items[i % 30], rnd.randint(0, 8), rnd).upper() + "\n" + sentence(40))
            for i in range(60)] + [(1, "yes."), (2, "yes. no"), (3, None), (4, ""), (5, sentence(2000))]
    want = {(d, i) for d, text in docs for i, item in items.items()
            for a, b in [(dc.normalised(item), dc.normalised(text))]
            if a and (a == b or len(a) >= 16 and plain_closest(a, b) <= len(a) // 10)}
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for block in (dc.BLOCK_CHARACTERS, 2000):
        monkeypatch.setattr(dc, "BLOCK_CHARACTERS", block)
        rows = dc.benchmark_matches(table, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert len(want) > 40
    assert dc.benchmark_matches(table, benchmark.limit(0)).count() == 0
    assert dc.benchmark_matches(table.limit(0), benchmark).count() == 0


def test_a_tenth_of_the_characters_may_differ():
    rnd = random.Random(5)
    letters = lambda n: "".join(rnd.choices("abcdefghij", k=n))
    for length in (16, 20, 31, 95, 233, 394):
        for changes in (length // 10, length // 10 + 1):
            item = letters(length)
            changed = list(item)
            for i in range(changes):
                changed[(2 * i + 1) * length // (2 * changes)] = "z"
            text = letters(300) + "".join(changed) + letters(300)
            distance = plain_closest(item, text)
            found = dc.ItemSearch([(7, item)]).search(text)
            assert [(i, d) for i, d, _ in found] == ([(7, distance)] if distance <= length // 10 else [])
            assert changes > length // 10 or found
