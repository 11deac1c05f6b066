import random

import pytest

from mobiflow.llm.spelling_variants import count_words, document_variants, group_variants, letter_runs, near_words


def edits(a, b):
    """Whether one character inserted, deleted or replaced makes b of a."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words):
    near = {w: sorted((v for v in words if edits(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= 10 * words[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


@pytest.fixture
def words():
    """Made-up words, many of them one or two letters apart or made of the same letters."""
    rng = random.Random(5)
    found = {}
    for base in ("station", "straßen", "anthems", "rivière"):
        for _ in range(170):
            w = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(w))
                w[at:at + rng.randrange(2)] = rng.choice(["", "e", "t", "à", "æ", "語", "z"])
            if rng.random() < 0.2:
                rng.shuffle(w)
            found["".join(w)] = rng.choice([2, 3, 20, 31, 400, 4000])
    return found | {"a": 1, "b": 10, "": 5, "x" * 40_000: 2, "x" * 40_001: 20} | {"chain" + "s" * i: 10 ** i for i in range(9)}


def test_equal_to_brute_force(spark, words):
    rows = spark.createDataFrame([*words.items(), (None, 3)], "word string, n long").selectExpr("*", "1 as root", "2 as block")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(rows).collect()}
    words.pop("")
    assert got == brute_force(words)


@pytest.mark.parametrize("groups, crowd", [(3, 1 << 15), (6, 1 << 15), (4, 20)])
def test_groups_and_divided_blocks_find_the_same(spark, words, groups, crowd):
    rows = spark.createDataFrame([w for w in words.items() if w[0]], "word string, n long").repartition(3).checkpoint()
    same = near_words(rows).exceptAll(near_words(rows, groups, crowd))
    assert same.count() == 0


def test_words_of_documents(spark, documents, empty_documents):
    rows = [(1, "Stations, STATIONS stations;stations Éstations"), (2, None), (3, ""), (3, "station2stations " * 20), (None, "statiens statiens")]
    runs = letter_runs(documents(rows))
    assert {(r.word, r.n) for r in count_words(runs).collect()} == {("stations", 24), ("station", 20), ("statiens", 2)}
    found = {r.word: (r.form, r.n_near) for r in document_variants(documents(rows)).collect()}
    assert found == {"stations": (None, 2), "station": (None, 1), "statiens": ("stations", 1)}
    assert document_variants(empty_documents).count() == 0
