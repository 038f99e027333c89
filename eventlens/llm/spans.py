"""Words of whole text columns as spans of one byte array: hashed, compared and interned.

A span is a start and a length in an array of bytes. Work on all spans of a batch
is done by numpy, without a Python string per word. Spans of ``LONG`` bytes
and more are rare in text and handled one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from eventlens.llm.text import column_bytes

LONG = 32
# Zero bytes behind the last word, so that eight bytes can be read from anywhere.
_PADDING = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(column: pa.Array, letters: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text column, A-Z in lower case and one space after each.

    ``letters`` marks the bytes that belong to words; white space must not. Returns
    the bytes, every word's start and end in them, and where each row's words begin.
    Null texts have no words.
    """
    data, rows = column_bytes(column)
    data = np.insert(_LOWER[data], rows[1:], 32)  # the words of two rows never touch
    inside = letters(data)
    after = ~inside
    after[1:] &= inside[:-1]
    after[:1] = False
    kept = inside | after
    text = np.where(inside, data, 32)[kept]
    ends = np.flatnonzero(text == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    offsets = np.searchsorted(np.flatnonzero(after), rows + np.arange(len(rows)))
    return np.concatenate([text, np.zeros(_PADDING, text.dtype)]).astype(np.uint8), starts, ends, offsets


def _read(data: np.ndarray, width: int) -> np.ndarray:
    """The little-endian integer of ``width`` bytes at every place."""
    return np.ndarray((len(data) - width + 1,), f"<u{width}", data, strides=(1,))


_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XXH64 with seed 0 of every span."""
    eights, fours = _read(data, 8), _read(data, 4)
    total = _P5 + lengths.astype(np.uint64)
    at, left = starts.copy(), lengths.copy()
    left[lengths >= LONG] = 0
    some = np.flatnonzero(left >= 8)
    while len(some):
        total[some] = _turn(total[some] ^ (_turn(eights[at[some]] * _P2, 31) * _P1), 27) * _P1 + _P4
        at[some] += 8
        left[some] -= 8
        some = some[left[some] >= 8]
    some = np.flatnonzero(left >= 4)
    total[some] = _turn(total[some] ^ (fours[at[some]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[some] += 4
    left[some] -= 4
    some = np.flatnonzero(left)
    while len(some):
        total[some] = _turn(total[some] ^ (data[at[some]].astype(np.uint64) * _P5), 11) * _P1
        at[some] += 1
        left[some] -= 1
        some = some[left[some] > 0]
    total = (total ^ (total >> np.uint64(33))) * _P2
    total = (total ^ (total >> np.uint64(29))) * _P3
    total ^= total >> np.uint64(32)
    for i in np.flatnonzero(lengths >= LONG):
        total[i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + lengths[i]])
    return total


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """The CRC-32 of every span, going on from the CRC-32 ``before`` of what precedes it."""
    before = np.broadcast_to(np.asarray(before, np.uint32), len(starts))
    total = ~before
    some, k = np.flatnonzero((lengths > 0) & (lengths < LONG)), 0
    while len(some):
        now = total[some]
        total[some] = _CRC[(now ^ data[starts[some] + k]) & 255] ^ (now >> 8)
        k += 1
        some = some[lengths[some] > k]
    total = ~total
    for i in np.flatnonzero(lengths >= LONG):
        total[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]], int(before[i]))
    return total


# Masks of the first bytes of a little-endian integer.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def same(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans at ``a`` and ``b`` of equal lengths hold the same bytes."""
    eights = _read(data, 8)
    equal = np.ones(len(a), bool)
    some, k = np.flatnonzero((lengths > 0) & (lengths < LONG)), 0
    while len(some):
        differ = ((eights[a[some] + k] ^ eights[b[some] + k]) & _FIRST[np.minimum(lengths[some] - k, 8)]) != 0
        equal[some[differ]] = False
        k += 8
        some = some[~differ]
        some = some[lengths[some] > k]
    for i in np.flatnonzero(lengths >= LONG):
        equal[i] = np.array_equal(data[a[i]:a[i] + lengths[i]], data[b[i]:b[i] + lengths[i]])
    return equal


def intern(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
           keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Put all spans into an open-addressed table: equal spans share a slot, others never do.

    Returns every span's slot, and for every slot the number of the span that it
    holds or -1. ``keys`` are the spans' hashes, XXH64 by default; where they
    collide the bytes decide, and the later span moves on to the next slot.
    """
    size = 1 << max(4, (2 * len(starts)).bit_length())
    keys = xxhash64(data, starts, lengths) if keys is None else keys
    table = np.full(size, -1, np.int64)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    homeless = np.arange(len(starts))
    while len(homeless):
        at = slots[homeless]
        free = table[at] < 0
        table[at[free]] = homeless[free]
        holder = table[at]
        found = (keys[holder] == keys[homeless]) & (lengths[holder] == lengths[homeless])
        verify = np.flatnonzero(found & (holder != homeless))
        found[verify] = same(data, starts[holder[verify]], starts[homeless[verify]], lengths[homeless[verify]])
        homeless = homeless[~found]
        slots[homeless] = (slots[homeless] + 1) & (size - 1)
    return slots, table
