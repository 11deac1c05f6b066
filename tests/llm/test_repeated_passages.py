import hashlib
import random
import re

import numpy as np
import pytest

from mobiflow.llm.repeated_passages import _END, anchors, remove_repeated_passages


def expected(rows, length):
    texts = [re.findall(r"[^ \t-\r]+", t or "") for _, t in rows]
    owner = {}
    for (doc, _), words in zip(rows, texts):
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            owner[key] = min(doc, owner.get(key, doc))
    out = []
    for (doc, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - length + 1):
            if owner[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def corpus(seed, vocabulary):
    rng = random.Random(seed)
    words = [f"é{i}" for i in range(vocabulary)]
    passages = [[rng.choice(words) for _ in range(rng.randrange(10, 60))] for _ in range(12)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randrange(0, 6)):
            text += [rng.choice(words) for _ in range(rng.randrange(0, 25))]
            passage = rng.choice(passages)
            cut = rng.randrange(0, 8)
            text += passage[cut:] if rng.random() < 0.5 else passage
        rows.append((i * 2, rng.choice([" ", "\n"]).join(text)))
    return rows + [(1, "same " * 40), (3, "same " * 17), (5, "x " + "same " * 13 + "y"), (7, None), (9, ""), (11, "ab " * 30),
                   (13, "ab " * 13 + "c"), (15, rows[5][1]), (17, rows[5][1])]


@pytest.mark.parametrize("vocabulary, length", [(2, 13), (5, 13), (3000, 13), (300, 20)])
def test_removal_equals_comparison_of_all_windows(documents, vocabulary, length):
    rows = corpus(vocabulary, vocabulary)
    found = remove_repeated_passages(documents(rows), length, with_text=False)
    assert sorted(map(tuple, found.collect())) == expected(rows, length)


def test_equal_windows_have_equal_anchors_whatever_surrounds_them():
    rng = np.random.default_rng(3)
    for size in (2, 3, 50):
        for _ in range(200):
            window = rng.integers(1, 1 + size, 13).astype(np.uint64)
            found = set()
            for _ in range(6):
                before, after = (rng.integers(1, 1 + size, rng.integers(0, 9)).astype(np.uint64) for _ in range(2))
                row = np.concatenate([[_END], before, window, after, [_END]])
                found.add(int(anchors(row, 13)[1 + len(before)]))
            assert len(found) == 1


def test_kept_text_repeated_ids_and_empty_tables(documents, empty_documents):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(1, passage), (2, f"before {passage} after"), (2, f"other words first {passage}"), (None, passage)]
    frame = documents(rows).selectExpr("*", "1 as anchor", "2 as spans", "3 as text_key")
    found = sorted((str(r.doc_id), r.n_removed, r.kept_text) for r in remove_repeated_passages(frame).collect())
    assert found == [("1", 0, passage), ("2", 50, "before after"), ("2", 50, "other words first"), ("None", 0, passage)]
    assert remove_repeated_passages(empty_documents).count() == 0
