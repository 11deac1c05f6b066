"""Passages that an earlier document already holds, found by recompression.

Each text is a row of symbols, at first its words. A round renames runs of one symbol and then
pairs of neighbours, so the row gets shorter. New names are hashes of what they stand for,
which makes them global: the same words get the same names in every document, except near the
ends of what two documents share. Every window of ``length`` words therefore has an anchor, the
longest symbol whose name depends on nothing outside the window. Equal windows have equal
anchors.

1. Count anchors over all documents. An anchor that no earlier document has rules its windows out.
2. For shared anchors only, the windows themselves are compared by the hash of all their words, and
   each word under a window that also starts in an earlier document is removed.

Windows are judged on the input: removing one copy never saves another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.text_arrays import Texts, mix, run_hashes
from mobiflow.session import checkpoint_root
from mobiflow.sources.tables import read_table

#: Words of the texts that are renamed together; a longer text is renamed alone.
TOGETHER = 200_000
_RUN, _LEFT, _END = (np.uint64(x) for x in (0x51ED270B35A1C3D7, 0xA24BAED4963EE407, 0x3C79AC492BA7B653))


class Symbols:
    """A row of symbols with the words each covers, and the words its name depends on.

    The row begins and ends with a separator, and texts in it are divided by one. What depends on
    a separator depends on something outside the text.
    """

    def __init__(self, words: np.ndarray):
        at = np.arange(len(words))
        self.name, self.start, self.end, self.low, self.high = words, at, at + 1, at, at + 1

    def _merge(self, first: np.ndarray, last: np.ndarray, name: np.ndarray, alone: np.ndarray) -> None:
        """Symbols ``first`` to ``last`` get one name; where ``alone``, both neighbours decided that."""
        end = len(self.name) - 1
        self.low = np.where(alone, self.low[np.maximum(first - 1, 0)], self.low[first])
        self.high = np.where(alone, self.high[np.minimum(last + 1, end)], self.high[last])
        self.start, self.end, self.name = self.start[first], self.end[last], name

    def name_runs(self) -> None:
        """Each maximal run of equal symbols becomes one symbol."""
        same = self.name[1:] == self.name[:-1]
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        last = np.concatenate([first[1:], [len(self.name)]]) - 1
        name, length = self.name[first], last - first + 1
        if same.any():
            name = np.where(length == 1, name, mix(name ^ mix(length.astype(np.uint64) ^ _RUN)))
        self._merge(first, last, name, np.ones(len(first), bool))

    def name_pairs(self) -> None:
        """A left symbol followed by a right one becomes one symbol; the names decide on the side."""
        left = (mix(self.name ^ _LEFT) & np.uint64(1)).astype(bool)
        pair = np.concatenate([left[:-1] & ~left[1:], [False]])
        first = np.flatnonzero(~np.concatenate([[False], pair[:-1]]))
        paired = pair[first]
        last = first + paired
        both = mix(self.name[first] * np.uint64(3) ^ mix(self.name[last] ^ _LEFT))
        self._merge(first, last, np.where(paired, both, self.name[first]), ~paired)


def anchors(words: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each window of ``length`` symbols in a row of words with separators.

    It is the name of the longest symbol that depends on the window alone (of several, the one with
    the largest name). A window without one, or with none over two words, is its own anchor.
    """
    symbols = Symbols(words)
    symbols.name_runs()
    symbols.name_pairs()
    symbols.name_pairs()
    at = np.arange(len(words) - length + 1)
    span = np.minimum(symbols.end - symbols.start, 63).astype(np.uint64)
    rank = (span << np.uint64(58)) | (symbols.name >> np.uint64(6))
    # Contexts begin and end in the order of the symbols, so those inside a window are neighbours.
    begin, stop = np.searchsorted(symbols.low, at), np.searchsorted(symbols.high, at + length, "right")
    best = np.zeros(len(at), np.uint64)
    for step in range(int((stop - begin).max(initial=0))):
        k = begin + step
        np.maximum(best, np.where(k < stop, rank[np.minimum(k, len(rank) - 1)], np.uint64(0)), out=best)
    return np.where(best >> np.uint64(58) > 2, best, run_hashes(words, length))


def _windows(texts: Texts, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All windows of some texts at a time: text, first word in it, anchor, hash of all words."""
    words, sizes = texts.word_hashes(), np.diff(texts.first)
    rows = np.flatnonzero(sizes >= length)
    totals = np.cumsum(sizes[rows])
    at = 0
    while at < len(rows):
        before = totals[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(totals, before + TOGETHER, "right")))
        some = rows[at:stop]
        row = np.full(int(sizes[some].sum()) + len(some) + 1, _END)
        begins = np.cumsum(sizes[some] + 1) - sizes[some]
        for i, begin in zip(some.tolist(), begins.tolist()):
            row[begin:begin + sizes[i]] = words[texts.first[i]:texts.first[i + 1]]
        counts = sizes[some] - length + 1
        start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        place = start + np.repeat(begins, counts)
        yield (np.repeat(some, counts), start, anchors(row, length)[place].view(np.int64),
               run_hashes(row, length)[place].view(np.int64))
        at = stop


def _anchor_rows(length: int):
    """Each text's anchors, once for neighbouring windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for text, _, anchor, _ in _windows(Texts(batch.column("text")), length):
                new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new]), pa.array(ids[text[new]], pa.int64())],
                                                 ["anchor", "doc_id"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of anchor and doc_id: those whose anchor several documents have."""
    last: tuple[int, int, bool] | None = None  # anchor and document of the last row, and whether it went out
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc = batch.column("anchor").to_numpy(), batch.column("doc_id").to_numpy()
        if last:
            anchor, doc = np.concatenate([[last[0]], anchor]), np.concatenate([[last[1]], doc])
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])
        at = np.flatnonzero(new)
        name = anchor[at]
        same = name[1:] == name[:-1]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        out = shared.copy()
        if last and last[2]:
            out[0], shared[0] = False, True
            if len(same) and same[0]:
                shared[1] = True
        last = int(anchor[-1]), int(doc[-1]), bool(shared[-1])
        yield pa.RecordBatch.from_arrays([pa.array(name[out]), pa.array(doc[at][out])], ["anchor", "doc_id"])


def _text_keys(texts: Texts) -> np.ndarray:
    """Tells apart the texts of rows that repeat a doc_id."""
    words = np.concatenate([[np.uint64(0)], np.cumsum(mix(texts.word_hashes() + np.arange(len(texts.starts), dtype=np.uint64)
                                                         - np.repeat(texts.first[:-1], np.diff(texts.first)).astype(np.uint64)))])
    return (words[texts.first[1:]] - words[texts.first[:-1]]).view(np.int64)


def _window_rows(length: int):
    """Neighbouring windows with one shared anchor, as a row: where they start, and their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("anchors").is_valid())
            texts, ids, shared = Texts(batch.column("text")), batch.column("doc_id").to_numpy(), batch.column("anchors")
            keys = _text_keys(texts)
            for text, start, anchor, full in _windows(texts, length):
                edges = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
                known = np.concatenate([np.isin(anchor[a:b], shared[int(text[a])].values.to_numpy())
                                        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())])
                at = np.flatnonzero(known)
                if not len(at):
                    continue
                new = np.flatnonzero(np.concatenate(
                    [[True], (anchor[at[1:]] != anchor[at[:-1]]) | (np.diff(at) != 1) | (text[at[1:]] != text[at[:-1]])]))
                cuts = np.concatenate([new, [len(at)]]).astype(np.int32)
                head = at[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[head]), pa.array(ids[text[head]], pa.int64()), pa.array(keys[text[head]]),
                     pa.array(start[head]), pa.ListArray.from_arrays(pa.array(cuts), pa.array(full[at]))],
                    ["anchor", "doc_id", "text_key", "start", "windows"])
    return run


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of anchor and doc_id: windows whose words a smaller doc_id has too."""
    anchor, owner = None, {}
    for batch in batches:
        keys, ids, starts = (batch.column(c).to_numpy().tolist() for c in ("anchor", "doc_id", "start"))
        lists = batch.column("windows")
        cuts, full = lists.offsets.to_numpy().tolist(), lists.values.to_numpy()
        rows, first, last = [], [], []
        for i, key in enumerate(keys):
            if key != anchor:
                anchor, owner = key, {}
            doc, end = ids[i], -1
            for at, window in enumerate(full[cuts[i]:cuts[i + 1]].tolist(), starts[i]):
                if owner.setdefault(window, doc) < doc:
                    if end == at:
                        last[-1] = at
                    else:
                        rows.append(i)
                        first.append(at)
                        last.append(at)
                    end = at + 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), batch.column("text_key").take(pa.array(rows, pa.int64())),
             pa.array(first, pa.int64()), pa.array(last, pa.int64())], ["doc_id", "text_key", "first", "last"])


def _removal(length: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts(batch.column("text"))
            data, keys = texts.data.tobytes(), _text_keys(texts).tolist()
            found, kept_texts, removed, digests = batch.column("spans"), [], [], []
            for i, (a, b) in enumerate(zip(texts.first[:-1].tolist(), texts.first[1:].tolist())):
                keep = np.ones(b - a, bool)
                if found[i].is_valid and b - a >= length:
                    edge = np.zeros(b - a + 1, np.int64)
                    for span in found[i].as_py():
                        if span["text_key"] == keys[i]:
                            edge[span["first"]] += 1
                            edge[span["last"] + length] -= 1
                    keep = np.cumsum(edge[:-1]) == 0
                at = a + np.flatnonzero(keep)
                kept = b" ".join([data[s:e] for s, e in zip(texts.starts[at].tolist(), texts.ends[at].tolist())])
                removed.append(b - a - len(at))
                digests.append(hashlib.sha256(kept).hexdigest())
                if with_text:
                    kept_texts.append(kept.decode())
            columns = [batch.column("doc_id"), pa.array(np.diff(texts.first), pa.int64()),
                       pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            if with_text:
                columns.append(pa.array(kept_texts, pa.string()))
                names.append("kept_text")
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def remove_repeated_passages(documents: DataFrame, length: int = 50, with_text: bool = True) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its words without those of repeated passages.

    Columns: doc_id, n_words, n_removed, kept_sha256 and, unless ``with_text`` is off, kept_text,
    the kept words joined by one space. A passage is ``length`` consecutive words, unchanged; it
    is repeated where a document with a smaller doc_id has it too. Rows without a doc_id keep
    everything and are compared with nothing. Rows that repeat a doc_id are never earlier than one
    another, and each loses what its own text repeats. A passage many documents share makes one row
    for each of them and anchor, a small part of all rows, and is read in order, not gathered.
    """
    checkpoint_root(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = (docs.where("doc_id is not null").mapInArrow(_anchor_rows(length), "anchor long, doc_id long")
              .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
              .mapInArrow(_shared, "anchor long, doc_id long")
              .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))
    # Both joins with the texts are left joins on doc_id, so Spark shuffles the texts once.
    later = (docs.join(shared, "doc_id", "left").mapInArrow(
        _window_rows(length), "anchor long, doc_id long, text_key long, start long, windows array<long>")
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_later, "doc_id long, text_key long, first long, last long"))
    spans = later.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "first", "last")).alias("spans"))
    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return docs.join(spans, "doc_id", "left").mapInArrow(_removal(length, with_text), columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when windows of 13 words that an earlier one has are removed."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), length=13, with_text=False)
