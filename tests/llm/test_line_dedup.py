import random
import re

import pytest

from mobiflow.llm.line_dedup import distinct_lines, lasting_lines, lines_of, pairs_by_rare_words, remove_repeated_lines


def similar(a, b):
    return len(a & b) >= 0.8 * len(a | b)


def corpus(seed):
    rng = random.Random(seed)
    words = [f"é{i}" for i in range(800)] + ["the", "of"] * 20
    base = [[rng.choice(words) for _ in range(rng.choice([1, 2, 3, 5, 9, 20, 50]))] for _ in range(40)]
    rows = []
    for doc in range(120):
        lines = []
        for _ in range(rng.randrange(7)):
            line = list(rng.choice(base)) if rng.random() < 0.7 else [rng.choice(words) for _ in range(rng.randrange(30))]
            for _ in range(rng.randrange(1 + len(line) // 8)):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(rng.choice([" ", "\t"]).join(line))
        rows.append((doc * 2, "\n".join(lines)))
    return rows


def places(frame):
    return {r.doc: r.lines for r in lasting_lines(frame).collect()}


def expected(rows):
    """Compares each line with all earlier ones."""
    lines = [(doc, at, set(re.findall(r"[^ \t-\r]+", line))) for doc, text in sorted(rows) for at, line in enumerate(text.split("\n"))]
    lines = [x for x in lines if x[2]]
    stay = {}
    for i, (doc, at, words) in enumerate(lines):
        if not any(similar(words, earlier) for *_, earlier in lines[:i]):
            stay.setdefault(doc, []).append(at)
    return stay, len(lines)


@pytest.mark.parametrize("seed, spread", [(1, 1), (2, 1), (3, 2**45 + 7)])
def test_a_line_goes_if_and_only_if_it_matches_an_earlier_one(documents, seed, spread):
    rows = [((doc * 77 % 251 - 50) * spread, text) for doc, text in corpus(seed)]
    stay, lines = expected(rows)
    assert 0 < sum(map(len, stay.values())) < lines
    assert places(documents(rows).selectExpr("*", "1 as doc", "2 as words", "3 as mark")) == stay


def test_a_line_that_goes_still_removes_later_ones(documents):
    rows, stay = [], {}
    for n in range(0, 80, 10):  # other words each time, as hashes must not matter
        words = [f"{n}w{i}" for i in range(14)]
        rows += [(n + 1, " ".join(words[:10])), (n + 2, " ".join(words[1:11])), (n + 3, " ".join(words[2:12])), (n + 4, " ".join(words[4:14]))]
        stay |= {n + 1: [0], n + 4: [0]}
    assert places(documents(rows)) == stay == expected(rows)[0]


def test_lines_of_different_rows_with_one_id_are_told_apart(documents):
    text = lambda name: " ".join(f"{name}{i}" for i in range(20))
    frame = documents([(1, text("a")), (2, text("a") + " end"), (2, text("b")), (3, text("b"))])
    assert places(frame) == {1: [0], 2: [0]}


def test_text_without_repeated_lines(documents, empty_documents):
    line, near = " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}" for i in range(1, 20))
    rows = [(1, f"first\n\n{line}\nlast"), (2, f"{near}\n \nother\nfirst"), (3, None), (4, ""), (None, line), (5, line), (5, line), (6, f"x\n{line}\ny")]
    frame = documents(rows)
    found = remove_repeated_lines(frame)
    assert found.schema == frame.schema
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(
        [(1, f"first\n\n{line}\nlast"), (2, " \nother"), (3, None), (4, ""), (None, line), (5, ""), (5, ""), (6, "x\ny")], key=str)
    assert remove_repeated_lines(empty_documents).count() == 0


def test_a_large_group_of_near_copies_leaves_one_line(documents):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(1500):
        line = list(base)
        line[rng.randrange(60)] = f"own{i}"
        rows.append((i, " ".join(line)))
    assert lasting_lines(documents(rows)).count() == 1


def test_different_words_with_equal_short_hashes_are_no_copies(documents):
    pairs = [("item253140", "item296858"), ("item221404", "item790579"), ("item590943", "item697159")]
    frame = documents([(i, "\n".join(pair)) for i, pair in enumerate(pairs)])
    assert frame.selectExpr("split(text, '\n') as w").where("hash(w[0]) = hash(w[1])").count() == len(pairs)
    assert {r.doc: r.lines for r in lasting_lines(frame).collect()} == {i: [0, 1] for i in range(len(pairs))}


def test_candidates_carry_places_without_hashes(documents):
    rows = [(i, " ".join(f"w{j}" for j in range(i, i + 20))) for i in range(3)]
    sets = distinct_lines(lines_of(documents(rows)))
    pairs = pairs_by_rare_words(sets, sets.where("false"))
    assert pairs.columns == ["doc", "at", "doc2", "at2"]
    assert {(1, 0, 0, 0), (2, 0, 1, 0)} <= set(map(tuple, pairs.collect()))


def test_rows_with_one_id_and_several_lines_at_a_place(documents):
    text = lambda name, first=0: " ".join(f"{name}{i}" for i in range(first, first + 20))
    frame = documents([(1, text("a")), (2, text("a", 1)), (2, text("b")), (2, text("c")), (3, text("b", 1)), (3, text("d")), (4, text("d", 1))])
    assert places(frame) == {1: [0], 2: [0], 3: [0]}
