"""Byte-pair encoding of whole texts, computing shared word beginnings once.

The last token of a prefix's encoding is fixed by that prefix: it is the one token that ends
there and that no merge joins with the last token before it. The distinct words of a batch form
a trie. Walked depth first, each node finds its last token from the nodes above it, so a
beginning that many words share is encoded once, and a word's ids are read off backwards from its
leaf. Words keep their ids for later texts of the same worker.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mobiflow.sources.tables import read_table

#: Words that a worker remembers, and characters of text that it takes apart at a time.
REMEMBERED, AT_ONCE = 400_000, 2_000_000
#: Texts of these characters only are split into words here; others are split by the library.
UNUSUAL = re.compile(r"[^\t\n\r -~À-ÿ]")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TrieEncoder:
    """Encodes and decodes with a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.letters = byte_letters()
        vocabulary = described["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.text_of = {i: self.raw(token) for token, i in vocabulary.items()}
        self.text_of |= {i: token.encode() for token, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(described["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocabulary[left], vocabulary[right]
            if any(self.parts.get(x, (0, 0, -1))[2] >= rank for x in pair):
                raise ValueError(f"{path}: a merge comes before the merges that make its parts")
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (*pair, rank))
        # Some vocabularies hold tokens that no text is encoded to; they end no prefix.
        plain = Tokenizer(self.library.model)
        tokens = [t for t in vocabulary if t not in self.special]
        reached = plain.encode_batch(tokens, add_special_tokens=False)
        self.ids = {self.text_of[e.ids[0]]: e.ids[0] for e in reached if len(e.ids) == 1}
        # The longest token for each ending of three bytes; other endings have tokens of up to two.
        self.longest: dict[bytes, int] = {}
        for text in self.ids:
            if len(text) > 2:
                self.longest[text[-3:]] = max(len(text), self.longest.get(text[-3:], 0))
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.apart = lru_cache(300_000)(self._apart)
        self.known: dict[str, tuple[str, bytes]] = {}

    def raw(self, token: str) -> bytes:
        return bytes(self.letters[c] for c in token) if all(c in self.letters for c in token) else token.encode()

    def _side(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stood at one end of a token while it was merged, and when each was used up."""
        out, until = [(token, float("inf"))], 0.0
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            out.append((token, until))
        return out

    def _apart(self, a: int, b: int) -> bool:
        """Whether no merge joins the end of token a with the start of token b.

        Of equal merges the leftmost comes first.
        """
        return not any((rank := self.rank.get((x, y))) is not None and rank < x_until and rank <= y_until
                       for x, x_until in self._side(a, 1) for y, y_until in self._side(b, 0))

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """The ids of each word. Sorted words visit their trie depth first; ``path`` is the way from its root."""
        out: dict[bytes, list[int]] = {}
        path: list[tuple[int, int]] = [(-1, 0)]  # by length of the prefix: its last token and that token's length
        before, token_of, longest, apart = b"", self.ids.get, self.longest.get, self.apart
        for word in sorted(words):
            depth = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                depth += 1
            del path[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                for start in range(max(0, end - longest(word[end - 3:end], 2)) if end > 3 else 0, end):
                    token = token_of(word[start:end])
                    if token is not None and (start == 0 or apart(path[start][0], token)):
                        path.append((token, end - start))
                        break
                else:
                    raise ValueError(f"no token ends the prefix {word[:end]!r}")
            ids, end = [], len(word)
            while end:
                ids.append(path[end][0])
                end -= path[end][1]
            out[word] = ids[::-1]
            before = word
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join([self.text_of[i] for i in ids])

    def words(self, text: str) -> list[str]:
        """The pieces of a text that are encoded on their own; special tokens are pieces too."""
        if self.split and "<" in text and len(parts := self.split.split(text)) > 1:
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))]
        if not UNUSUAL.search(text):
            return WORD.findall(text)
        pieces = self.library.pre_tokenizer.pre_tokenize_str(text)
        return [self.raw(piece).decode() for piece, _ in pieces]

    def learn(self, words: set[str]) -> None:
        """Remembers the ids, as text, and the decoded bytes of words."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]  # set difference would walk through all known words
        found = self.encode_words({w.encode() for w in new if w not in self.special})
        for word in new:
            ids = [self.special[word]] if word in self.special else found[word.encode()]
            self.known[word] = ",".join(map(str, ids)), self.decode(ids)

    def digest(self, words: list[str]) -> tuple[int, str, str]:
        """For a text's words: number of ids, SHA-256 of the ids and SHA-256 of the decoded text."""
        count, ids, decoded = 0, hashlib.sha256(), hashlib.sha256()
        for at in range(0, len(words), AT_ONCE // 4):
            some = words[at:at + AT_ONCE // 4]
            self.learn(set(some))
            known = [self.known[w] for w in some]
            listed = ",".join([x[0] for x in known])
            ids.update((("," if at else "") + listed).encode())
            count += listed.count(",") + 1
            decoded.update(b"".join([x[1] for x in known]))
        return count, ids.hexdigest(), decoded.hexdigest()


@cache
def encoder(path: str) -> TrieEncoder:
    """One encoder for each worker process."""
    return TrieEncoder(path)


def _ids(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            ids = []
            for value in batch.column("text"):
                words = bpe.words(value.as_py() or "")
                bpe.learn(set(words))
                ids.append([int(i) for w in words for i in bpe.known[w][0].split(",")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    return run


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) for each row of ``documents`` (doc_id, text); null texts have no ids."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _ids(vocabulary), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text) from the rows of :func:`encode`; bytes that are not UTF-8 become U+FFFD."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            texts = [bpe.decode(x.as_py() or []).decode(errors="replace") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def _digests(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            texts = batch.column("text")
            at = 0
            rows: list[tuple[int, str, str]] = []
            while at < len(texts):  # the new words of many texts make one trie
                some, size = [], 0
                while at < len(texts) and size < AT_ONCE:
                    text = texts[at].as_py() or ""
                    some.append(bpe.words(text))
                    size += len(text)
                    at += 1
                if len(some) > 1:
                    bpe.learn(set().union(*some))
                rows += [bpe.digest(words) for words in some]
            counts, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def encoding_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the decimal ids joined by commas, and of the text decoded from the ids. They
    compare an encoding with another one without storing either. Null texts count as empty.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _digests(vocabulary), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and decoded text under the 50k byte-level vocabulary.

    ``tokenizers`` is the folder of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return encoding_digests(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
