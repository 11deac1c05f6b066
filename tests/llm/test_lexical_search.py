import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from mobiflow.llm import lexical_search
from mobiflow.llm.lexical_search import resolve, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, k):
    counts = [(i, Counter(terms(text))) for i, text in documents]
    holding = Counter(t for _, c in counts for t in c)
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted & c.keys())
            if score:
                scores.append((-score, i is None, i or 0))
        found += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture
def corpus():
    rng = random.Random(3)
    words = ["The", "the", "café", "É", "naïve", "x1", "_", "a-b", "tail", *(f"w{i}" for i in range(60))]
    text = lambda: " ".join(rng.choice(words[:rng.choice([6, 20, 69])]) for _ in range(rng.randrange(0, 40)))
    documents = [(i, text()) for i in range(300)]
    documents += [(i + 300, t) for i, t in documents[:40]]  # copies have equal scores
    return documents + [(900, None), (901, ""), (902, "w1 " * 30_000), (None, "w2 w3 w4"), (5, "w5 again")], text


def test_equal_to_brute_force(spark, documents, corpus, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", 200)  # several blocks of items
    rows, text = corpus
    items = [(i, text()) for i in range(40)] + [(50, None), (51, "unheard of"), (None, "w7 w8"), (1, "tail"), (2, "W9"), (2, "W9")]
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as term", "2 as doc_id")
    got = sorted(map(tuple, search(documents(rows), asked, 5).collect()), key=str)
    assert got == brute_force(rows, items, 5)


def test_empty_tables(spark, documents, empty_documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(empty_documents, items).count() == search(documents([(1, "a")]), items.limit(0)).count() == 0


def test_intervals_resolve_ties_and_stop_early():
    rng = np.random.default_rng(1)
    for documents in (3, 50, 4000):
        gains = rng.integers(0, 6, (5, documents)) * np.array([[1], [1], [3], [9], [40]])
        lists = []
        for row in gains:
            order = np.argsort(-row, kind="stable")[:np.count_nonzero(row)]
            if len(order):
                lists.append((order, row[order]))
        total = gains.sum(0)
        best = [p for p in np.lexsort((np.arange(documents), -total)) if total[p]][:4]
        places, scores = resolve(lists, documents, 4)
        assert places.tolist() == best and scores.tolist() == total[best].tolist()
        assert resolve(lists, documents, 4, int(total.max()) + 1)[0].size == 0
