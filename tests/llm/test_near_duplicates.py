"""Near duplicates against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

from tripledger.llm import near_duplicates as nd
from tripledger.llm.components import connected_components

SCHEMA = "doc_id long, text string, set_key string, component string"


def exact_sets(text):
    words = (text or "").lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(5))))


def by_all_pairs(rows):
    """doc_id -> smallest id reachable, by comparing every pair."""
    sets = {doc_id: exact_sets(text) for doc_id, text in rows}
    label = {doc_id: doc_id for doc_id in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def made_up_texts():
    """Invented texts: copies, chains of small edits, shared passages and odd rows."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    words = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "word " * 3000]
    base = words(200)
    for _ in range(60):
        edited = list(base)
        for _ in range(rnd.randint(0, 8)):
            edited[rnd.randrange(len(edited))] = rnd.choice(vocabulary)
        texts.append(" ".join(edited))
    texts += [texts[10]] * 40
    passage = words(60)
    texts += [" ".join(words(rnd.randint(5, 80)) + passage) for _ in range(60)]
    chain = words(100)
    for _ in range(20):
        chain = list(chain)
        chain[rnd.randrange(100)] = rnd.choice(vocabulary)
        chain[rnd.randrange(100)] = rnd.choice(vocabulary)
        texts.append("  ".join(chain).upper().replace("W", "w"))
    texts += [" ".join(words(rnd.randint(1, 300))) for _ in range(100)]
    ids = rnd.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in nd.near_duplicates(docs.repartition(5)).collect()}
    want = by_all_pairs(rows)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(exact_sets(t)) for i, t in rows for r in [got[i]])
    assert all(r.kept == (i == want[i]) for i, r in got.items())


def test_empty_table_and_rows_without_id(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", None, None), (3, "a b c d e f", None, None), (3, "a b c d e f", None, None)]
    got = sorted(nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(3, 3, True), (3, 3, True), (None, None, True)]


def test_components_of_paths_stars_and_cycles(spark):
    edges = ([(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 800)] + [(799, 7)]
             + [(30, 31), (31, 32), (32, 30), (40, 40)])
    random.Random(1).shuffle(edges)
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == ({i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(500, 800)]}
                   | {30: 30, 31: 30, 32: 30})
