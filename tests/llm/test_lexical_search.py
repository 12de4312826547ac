"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tripledger.llm import lexical_search
from tripledger.llm.lexical_search import BallTree, best_documents

DOCS = "doc_id long, text string, item_id string, n int"
ITEMS = "item_id long, text string, doc_id int"


def plain_search(docs, items, k):
    """The definition written out, with Python's integers."""
    def split(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in words]

    held = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    held = [(doc_id, counts) for doc_id, counts in held if counts]
    n_docs, total = len(held), sum(sum(counts.values()) for _, counts in held)
    df = Counter(term for _, counts in held for term in counts)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            m = 100 - 90 + (90 * sum(counts.values()) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                        * ((1000000000 * counts[term]) // (1000 * counts[term] + 8 * m))
                        for term in set(split(text)) if term in counts)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_equals_scoring_every_document(spark):
    rng = random.Random(8)
    words = [f"{rng.choice(['Ab', 'é', '中', 'x1'])}{i}" for i in range(150)]
    texts = [" ".join(words[min(int(rng.expovariate(0.05)), 149)] for _ in range(rng.randint(1, 80)))
             for _ in range(500)]
    docs = list(enumerate(texts))
    # Made-up odd rows: repeated, missing, empty and long texts, and a missing id.
    docs += [(900, texts[0]), (900, texts[0]), (901, None), (902, ""), (903, "ab1 " * 30000), (None, texts[1])]
    items = [(i, " ".join(rng.sample(words, 12))) for i in range(12)] + [(50, None), (51, "unheard"), (52, texts[0])]
    got = best_documents(spark.createDataFrame([(i, t, "z", 1) for i, t in docs], DOCS).repartition(3),
                         spark.createDataFrame([(i, t, 7) for i, t in items], ITEMS), 6, block_characters=700)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 6)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0


def test_trees_prune_and_stay_exact(monkeypatch):
    """Balls of similar documents are skipped, and what is found is still the best."""
    rng, width, k = np.random.default_rng(3), 60, 5
    rows = []
    for _ in range(3000):
        topic = rng.integers(0, 10)
        columns = np.unique(rng.integers(topic * 6, topic * 6 + 6, 5))
        rows.append((columns, rng.integers(1, 10 ** 6, len(columns))))
    indptr = np.concatenate([[0], np.cumsum([len(columns) for columns, _ in rows])])
    tree = BallTree(indptr, np.concatenate([c for c, _ in rows]), np.concatenate([v for _, v in rows]), width)
    looked_at, plain = [], BallTree.products
    monkeypatch.setattr(lexical_search.BallTree, "products",
                        lambda self, rows, dense: (looked_at.append(len(rows)), plain(self, rows, dense))[1])
    for topic in range(10):
        query = np.zeros(width, dtype=np.int64)
        query[topic * 6:topic * 6 + 3] = rng.integers(1, 8000, 3)
        scores = plain(tree, np.arange(3000), query)
        want = sorted((int(s), -i) for i, s in enumerate(scores) if s > 0)[-k:]
        assert tree.best(query, np.arange(3000), k, []) == want
    assert sum(looked_at) < 0.5 * 10 * 3000
