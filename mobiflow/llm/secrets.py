"""Secrets in texts: known formats, and strings that look random.

Known formats are found by their patterns. Any other string of key characters is put to a battery
of tests under the encoding its characters suggest: are all symbols equally frequent, are there
as many runs above and below the middle as chance makes, is a symbol independent of the one
before it, and do neighbours differ from those in words? The last test tells short strings apart. It
weighs changes between small letters, capitals and digits, and pairs of letters by how often the
corpus has them in words. The battery's result is the smallest of the four p-values, times four.

How many ordinary strings pass depends on their length, so the cut is set for each length
class from the corpus. Each tested string brings a decoy: as many letters of the text before it.
The cut is the lowest at which decoys are at most ``FALSE_SHARE`` of what passes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.text_arrays import CHUNK, Texts
from mobiflow.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Bytes that strings of keys are made of; everything else divides them.
OUTSIDE = np.ones(256, bool)
OUTSIDE[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = False
LEAST_LENGTH = 16
#: Words, numbers and identifiers of words, which aren't tested unless they have a ``LONG_PART``.
PLAIN = re.compile(r"(?:[+/_=-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))?(?:[+/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*")
#: As many letters as a key has, or more digits than a 64-bit number.
LONG_PART = re.compile(f"[A-Za-z]{{{LEAST_LENGTH},}}|[0-9]{{21,}}")
ENCODINGS = [(re.compile(chars), order) for chars, order in [
    ("[0-9]+", "0123456789"), ("[A-Z]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[0-9a-f]+", "0123456789abcdef"), ("[0-9A-F]+", "0123456789ABCDEF"), ("[a-z]+", "abcdefghijklmnopqrstuvwxyz"),
    ("[A-Z2-7]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), ("[0-9a-z]+", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("[0-9A-Z]+", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[0-9A-Za-z]+", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("[0-9A-Za-z+/_-]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")]]
#: Share of a word's neighbours of one kind: small letters, capitals, digits or signs. A capital may start small letters.
SAME_KIND = 0.9
#: Share of letter pairs that are as good as random, as between joined words.
ANY_PAIR = 0.1
LETTER = np.full(256, 26, np.uint16)
LETTER[97:123] = LETTER[65:91] = np.arange(26)
LENGTH_CLASSES = (16, 20, 24, 32, 40, 56, 80)
FALSE_SHARE = 0.05
BINS = 50
#: A cut never falls below this bin, at which one random string in fifty is missed.
LOWEST_BIN = 1


def _tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


class Words:
    """Tells how much the neighbours in a string are like those in words.

    ``pairs`` counts each letter after each other one. For every encoding, a table has the logarithm of
    how likely words make a pair of symbols. The sum over a string is compared with its mean and
    spread over evenly random strings.
    """

    def __init__(self, pairs: np.ndarray | None = None):
        pairs = np.zeros((26, 26)) if pairs is None else pairs
        share = (pairs + 1) / (pairs + 1).sum(1, keepdims=True)
        letters = np.zeros((27, 27))
        letters[:26, :26] = np.log(26 * (1 - ANY_PAIR) * share + ANY_PAIR)
        self.tables: dict[str, tuple[list[list[float]], float, float, float]] = {}
        for _, symbols in ENCODINGS:
            kind = np.array([0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in symbols])
            same = (kind[:, None] == kind) | ((kind[:, None] == 1) & (kind == 0))
            code = LETTER[list(symbols.encode())]
            table = np.where(same, math.log(SAME_KIND), math.log(1 - SAME_KIND)) + letters[code[:, None], code]
            mean = table.mean()
            # Pairs that follow each other have a symbol in common.
            common = ((table.mean(0) - mean) * (table.mean(1) - mean)).mean()
            self.tables[symbols] = table.tolist(), float(mean), float(table.var()), float(common)

    def unlike(self, codes: list[int], symbols: str) -> float:
        """Probability that an evenly random string is as much like words as this one."""
        table, mean, spread, common = self.tables[symbols]
        steps = len(codes) - 1
        over = sum(table[a][b] for a, b in zip(codes, codes[1:])) - steps * mean
        return _tail(over / math.sqrt(max(1e-9, steps * spread + 2 * (steps - 1) * common)))


def randomness(text: str, words: Words = Words()) -> float:
    """Probability that an evenly random string looks as uneven as this one, by the worst of four tests."""
    text = text.strip("=+/_-")
    symbols = next((order for chars, order in ENCODINGS if chars.fullmatch(text)), None)
    n = len(text)
    if symbols is None or n < 8:
        return 0.0
    size = len(symbols)
    place = {c: i for i, c in enumerate(symbols)} | {"-": 62, "_": 63} if size == 64 else {c: i for i, c in enumerate(symbols)}
    codes = [place[c] for c in text]
    # Uniformity: chi-squared, as a normal deviate.
    chi = sum(k * k for k in Counter(codes).values()) * size / n - n
    free = size - 1
    uniform = _tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))) if chi > 0 else 1.0
    # Runs above and below the middle.
    high = [c >= size / 2 for c in codes]
    up, down = sum(high), n - sum(high)
    if not up or not down:
        return 0.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * up * down / n
    spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    in_runs = 2 * _tail(abs(runs - mean) / spread)
    # Correlation of neighbours.
    middle = sum(codes) / n
    power = sum((c - middle) ** 2 for c in codes)
    shared = sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:]))
    serial = 2 * _tail(abs(shared / power + 1 / n) * math.sqrt(n)) if power else 0.0
    return min(1.0, 4 * min(uniform, in_runs, serial, words.unlike(codes, symbols)))


def length_class(n: int) -> int:
    return sum(n >= least for least in LENGTH_CLASSES) - 1


def _bin(p: float) -> int:
    return min(BINS - 1, int(p * BINS))


def decoy(text: str, start: int, length: int) -> str:
    """As many letters of ordinary text, from before ``start`` or else after it."""
    before = "".join(re.findall(r"[A-Za-z]+", text[max(0, start - 3 * length):start]))[-length:]
    return before if len(before) == length else "".join(re.findall(r"[A-Za-z]+", text[start + length:start + 4 * length]))[:length]


class Found:
    """What one text holds: spans of known formats, and tested strings with their results."""

    def __init__(self, text: str, strings: list[tuple[int, int]], words: Words):
        self.text = text
        self.known: list[tuple[int, int, int]] = []  # start, kind, end
        folded = text.lower()
        if any(name in folded for name in NAMES):
            self.known += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
        self.tested: list[tuple[int, int, float]] = []  # start, end, result
        for start, end in strings:
            string = text[start:end]
            if "AKIA" in string:
                self.known += [(start + m.start(), 1, start + m.end()) for m in ACCESS.finditer(string) if len(m[0]) >= 16]
            if end - start >= 32:
                self.known += [(start + m.start(), 2, start + m.end()) for m in HEX.finditer(string)]
            # A name in front of "=" is not part of the value.
            name = string.rstrip("=").rfind("=") + 1
            value = string[name:]
            if len(value) >= LEAST_LENGTH and (LONG_PART.search(value) or not PLAIN.fullmatch(value)):
                self.tested.append((start + name, end, randomness(value, words)))
        self.known.sort()


def findings(column: pa.Array, words: Words) -> Iterator[Found]:
    """What each text of a column holds. Strings are cut out of all texts at once."""
    texts = Texts(column, OUTSIDE)
    long = np.flatnonzero(texts.ends - texts.starts >= LEAST_LENGTH)
    owner = np.searchsorted(texts.first, long, "right") - 1
    at = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, value in enumerate(column):
        text, mine = value.as_py() or "", long[at[i]:at[i + 1]]
        base = int(texts.offsets[i])
        starts, ends = texts.starts[mine] - base, texts.ends[mine] - base
        if len(mine) and len(text) != texts.offsets[i + 1] - base:  # places in bytes to places in characters
            begins = np.cumsum((texts.data[base:texts.offsets[i + 1]] & 0xC0) != 0x80) - 1
            starts, ends = begins[starts], begins[ends - 1] + 1
        yield Found(text, list(zip(starts.tolist(), ends.tolist())), words)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each letter follows each other one, outside strings that may be keys."""
    counts = np.zeros(27 * 27, np.int64)
    for batch in batches:
        texts = Texts(batch.column("text"), OUTSIDE)
        letters = LETTER[texts.data]
        long = texts.ends - texts.starts >= LEAST_LENGTH
        for start, end in zip(texts.starts[long].tolist(), texts.ends[long].tolist()):
            letters[start:end] = 26
        pairs = letters[:-1] * np.uint16(27) + letters[1:]
        inner = texts.offsets[1:-1]
        pairs[inner[(inner > 0) & (inner < len(letters))] - 1] = 27 * 27 - 1  # from one text to the next
        for at in range(0, len(pairs), CHUNK):
            counts += np.bincount(pairs[at:at + CHUNK], minlength=27 * 27)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(27 * 27), pa.int32()), pa.array(counts)], ["pair", "n"])


def learn_words(documents: DataFrame) -> Words:
    """The letter pairs of the whole corpus. The driver gets one count for each."""
    counts = np.zeros(27 * 27)
    for row in documents.select("text").mapInArrow(_count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row.pair] = row.n
    return Words(counts.reshape(27, 27)[:26, :26])


def _results(words: Words):
    """How many strings and decoys have each result, by length class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[int, int, bool]] = Counter()
        for batch in batches:
            for found in findings(batch.column("text"), words):
                for start, end, result in found.tested:
                    kind = length_class(end - start)
                    counts[kind, _bin(result), False] += 1
                    counts[kind, _bin(randomness(decoy(found.text, start, end - start), words)), True] += 1
        rows = [(*key, n) for key, n in counts.items()]
        columns = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.bool_(), pa.int64()))],
            ["length_class", "bin", "decoy", "n"])
    return run


def cuts(documents: DataFrame, words: Words) -> list[int]:
    """The lowest passing bin of each length class, from the whole corpus.

    The driver gets at most ``BINS`` counts for each length class, strings and decoys apart.
    """
    counts = documents.select("text").mapInArrow(_results(words), "length_class int, bin int, decoy boolean, n long")
    table = np.zeros((2, len(LENGTH_CLASSES), BINS))
    for row in counts.groupBy("length_class", "bin", "decoy").agg(F.sum("n").alias("n")).collect():
        table[int(row.decoy), row.length_class, row.bin] = row.n
    passing = np.cumsum(table[:, :, ::-1], axis=2)[:, :, ::-1]
    out = []
    for strings, decoys in zip(*passing):
        good = [b for b in range(LOWEST_BIN, BINS) if strings[b] and decoys[b] <= FALSE_SHARE * strings[b]]
        out.append(min(good, default=BINS))
    return out


def _listed(found: Found, passing: list[int]) -> list[tuple[int, int, int]]:
    random = [(s, 3, e) for s, e, result in found.tested if _bin(result) >= passing[length_class(e - s)]
              and not any(s < end and start < e for start, _, end in found.known)]
    return sorted(found.known + random)


SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(words: Words, passing: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"start": s, "kind": k, "end": e} for s, k, e in _listed(found, passing)]
                     for found in findings(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])
    return run


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of ``documents`` (doc_id, text).

    A span has its start and end in characters, end exclusive, and its kind as a place in ``KINDS``.
    Spans lie in order of start and kind. Null and empty texts have none.
    """
    words = learn_words(documents)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _spans(words, cuts(documents, words)), f"doc_id long, spans {SPANS}")


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mark``; other columns and null texts stay."""
    words = learn_words(documents)
    passing = cuts(documents, words)
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, texts = batch.column(place), []
            for value, found in zip(column, findings(column, words)):
                parts, at = [], 0
                for start, _, end in _listed(found, passing):
                    if start >= at:
                        parts += [found.text[at:start], mark]
                    at = max(at, end)
                texts.append("".join([*parts, found.text[at:]]) if value.is_valid else None)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, column.type))
    return documents.mapInArrow(run, documents.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document.

    ``base_sha256`` is the digest of the known formats alone, ``spans`` lists all as kind:start:end.
    """
    found = find_secrets(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
