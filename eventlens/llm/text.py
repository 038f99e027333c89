"""Hashing words and shingles of whole text columns with numpy.

A text column of an Arrow batch is one run of bytes with row offsets, so words
of all rows are found and hashed at once, without a Python string per word.
Words are runs of bytes other than the ASCII white space characters
``[\\x20\\x09-\\x0D]``; A-Z count as a-z. Equal words have equal 64-bit hashes
in every task and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text that one numpy step works on; bounds a task's memory.
STEP_BYTES = 4 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# A random 64-bit value per byte, with upper case mapped to lower case.
_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_UP = _powers(_BASE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets; null reads as empty."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[:1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _hash_long(data: np.ndarray) -> int:
    total = 0
    for k in range(0, len(data), _BLOCK):
        part = _VALUE[data[k:k + _BLOCK]]
        total += int((part * _UP[:len(part)]).sum(dtype=np.uint64)) * pow(_BASE, k, 1 << 64)
    return total & _MASK


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words start."""
    data, rows = column_bytes(column)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = rows[:-1][rows[:-1] < rows[1:]]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    last = inside
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + _BLOCK, "right"))
        if j <= i:
            out[i] = _hash_long(data[at:ends[i]])
            i += 1
            continue
        part = _VALUE[data[at:ends[j - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[:len(part)], dtype=np.uint64, out=sums[1:])
        s = starts[i:j] - at
        out[i:j] = (sums[ends[i:j] - at] - sums[s]) * _DOWN[s]
        i = j
    return mix(out), np.searchsorted(starts, rows)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every item, given where each row's items start."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``size``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words, at = word_hashes(column)
    n = len(at) - 1
    counts = np.diff(at)
    length = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(n), length)
    begin = np.concatenate([[0], np.cumsum(length)])
    pos = at[:-1][row] + np.arange(begin[-1]) - begin[:-1][row]
    total = np.zeros(len(pos), np.uint64)
    stop = at[1:][row]
    for k in range(size):
        here = pos + k
        ok = here < stop
        nxt = mix(total * np.uint64(_BASE) + words[np.where(ok, here, 0)] + np.uint64(k + 1)) if len(words) else total
        total = np.where(ok, nxt, total)
    for i in range(n):
        total[begin[i]:begin[i + 1]].sort()
    keep = np.ones(len(total), bool)
    keep[1:] = (total[1:] != total[:-1]) | (row[1:] != row[:-1])
    return total[keep], np.searchsorted(row[keep], np.arange(n + 1))


def steps(batches: Iterator[pa.RecordBatch], text: str, size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, rows = column_bytes(batch.column(text))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(rows, rows[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def map_text(df: DataFrame, text: str, function: Callable[[pa.RecordBatch], pa.RecordBatch],
             schema: str, size: int = STEP_BYTES) -> DataFrame:
    """Apply ``function`` to pieces of Arrow batches of ``df`` with about ``size`` bytes of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches, text, size):
            yield function(part)
        # The worker waits for its next task and should not hold this one's memory until then.
        pa.default_memory_pool().release_unused()
    return df.mapInArrow(run, schema)


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with columns added, or replaced where the name exists."""
    columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)} | new
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
