import hashlib
import os

import pytest
from tokenizers import Tokenizer

from mobiflow.llm.bpe import decode, encode, encoding_digests


@pytest.fixture
def vocabulary():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


TEXTS = [None, "", " ", "Hello, world! It's  two  spaces\n\n and\ttabs ", "ÀÉ straße × ÷ ª", "日本語 🙂 é", "<|endoftext|> in <|endoftext|>text",
         "a" * 3000, "don't we'll I'M", "\x00\x1f\xa0 x", "word " * 9000, "1234567 ½ ²"]


def test_ids_and_text_equal_the_library(documents, empty_documents, vocabulary):
    rows = list(enumerate(TEXTS)) + [(3, "again"), (None, "no id")]
    frame = documents(rows).selectExpr("*", "1 as ids", "2 as n_tokens")
    library = Tokenizer.from_file(vocabulary)
    wanted, digests = [], []
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        wanted.append((doc, ids))
        digests.append((doc, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest()))
    encoded = encode(frame, vocabulary)
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=str) == sorted(wanted, key=str)
    assert sorted((r.text for r in decode(encoded, vocabulary).collect())) == sorted(t or "" for _, t in rows)
    assert sorted(map(tuple, encoding_digests(frame, vocabulary).collect()), key=str) == sorted(digests, key=str)
    assert encoding_digests(empty_documents, vocabulary).count() == 0
