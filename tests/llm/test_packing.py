import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mobiflow.llm.packing import Island, best_fit, pack_documents, word_ids


@pytest.fixture
def vocabulary():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


TEXTS = [None, "", "Hello, World! It's 42 o'clock.", "ÀÉÎ straße ÿ × ÷", "<|endoftext|> text", "日本語 Ångström ﬁ",
         "a" * 3000, "tab\tand\nnew\r\nline  they'Re", "it''s !'s 's", "İstanbul ΣΑΣ", "word " * 9000]


def test_ids_equal_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(word_ids(vocabulary).encode(text or ""), "<u4").tolist() == ids


def test_every_piece_has_its_place(documents, vocabulary):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100 + i, "some words of text " * (i % 37)) for i in range(300)] + [(7, "again"), (None, "x")]
    frame = documents(rows).selectExpr("*", "1 as item", "2 as block", "3 as length")
    found = pack_documents(frame, vocabulary, capacity=256, with_ids=True).collect()
    library = Tokenizer.from_file(vocabulary)
    wanted = sorted(library.encode(t or "", add_special_tokens=False).ids + [1] for _, t in rows)
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) <= 256 and r.start == 256 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id not in (7, None):
            texts[r.doc_id].append((r.piece, r.ids))
    for doc, text in rows:
        if doc not in (7, None):
            ids = [i for _, piece in sorted(texts[doc]) for i in piece]
            assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    assert sum(r.length for r in found) == sum(map(len, wanted))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in found) / 256 + 1


def test_evolution_saves_sequences_that_best_fit_needs():
    lengths = np.sort(np.random.default_rng(4).integers(20, 50, 3000))[::-1].copy()
    packing = np.zeros(len(lengths), np.int32)
    best_fit(lengths.tolist(), list(range(len(lengths))), [], 100, packing)
    island = Island(lengths, 100, seed=1)
    best = island.evolve([packing], size=4, generations=40)[0]
    assert island.fill(best).max() <= 100
    assert island.cost(best) <= island.cost(packing)
    assert len(island.fill(best)) < len(island.fill(packing))


def test_empty_table(empty_documents, vocabulary):
    assert pack_documents(empty_documents, vocabulary).count() == 0
