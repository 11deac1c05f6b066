"""Words of a whole batch of texts as numpy arrays over the UTF-8 bytes.

Words are maximal runs of bytes other than space and \\t\\n\\v\\f\\r. Their 64-bit hashes are
the same on every machine and in every run, so tasks agree on them without exchanging a
dictionary. Work arrays cover at most ``CHUNK`` bytes at a time, so one very long text costs
no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 20
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one (the splitmix64 finalizer)."""
    x = np.asarray(x, np.uint64) + _STEP
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(BASE, CHUNK + 1), _powers(pow(BASE, -1, 1 << 64), CHUNK + 1)
BYTE_CODES = mix(np.arange(256))
#: The same codes with A-Z read as a-z.
FOLDED_CODES = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


class Texts:
    """The texts of one Arrow column: their bytes, and each text's words by start and end.

    ``first[i]:first[i + 1]`` are the words of text i. Nulls are empty texts. ``dividing`` says
    which bytes stand between words.
    """

    def __init__(self, column: pa.Array, dividing: np.ndarray = SPACE):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        inside = ~dividing[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = np.flatnonzero(np.diff(self.offsets))
        before[self.offsets[filled]] = False
        after[self.offsets[filled + 1] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self, codes: np.ndarray = BYTE_CODES, most: int | None = None) -> np.ndarray:
        """One 64-bit hash for each word of the batch, or for its first ``most`` bytes."""
        ends = self.ends if most is None else np.minimum(self.ends, self.starts + most)
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            origin = self.starts[at]
            stop = max(at + 1, np.searchsorted(self.ends, origin + CHUNK, "right"))
            size = int(self.ends[stop - 1] - origin)
            up, down = (_UP, _DOWN) if size <= CHUNK else (
                _powers(BASE, size + 1), _powers(pow(BASE, -1, 1 << 64), size + 1))
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(codes[self.data[origin:origin + size]] * up[:size], out=sums[1:])
            s, e = self.starts[at:stop] - origin, ends[at:stop] - origin
            out[at:stop] = mix((sums[e] - sums[s]) * down[s] ^ mix(e - s))
            at = stop
        return out


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every ``k`` consecutive words: entry i covers words i to i + k - 1."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(_powers(BASE, k + 1)[1:]):
        total += words[j:j + n] * factor
    return mix(total ^ np.uint64(k))


def small_batches(batches: Iterator[pa.RecordBatch], column: str | int = "text", most: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about ``most`` bytes of text in ``column``, or one longer text.

    Spark's batches have a number of rows, so what is kept for each word would take memory without a limit.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        share = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(share[1:] != share[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def groups_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys lie together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
