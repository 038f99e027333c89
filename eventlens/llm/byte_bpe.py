"""Byte-level BPE: whole texts to token ids and back.

Merges are applied in order of rank. Instead of searching all pairs for the
lowest rank after each merge, a queue keeps the places of pairs in one bucket
per rank, and a hierarchy of bitmaps finds the first bucket in use. A merge
only adds the two pairs that it makes; entries for pairs that are gone are
skipped when met. The time for a piece without any split point therefore grows
almost in proportion to its length.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import map_text, with_columns

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BIT = [1 << k for k in range(256)]
_CACHED_WORDS = 400_000
_CACHED_LENGTH = 64
_PART_CHARS = 1 << 20


class RankQueue:
    """Places waiting under a rank; gives the lowest rank, then the first place.

    ``used`` has a bit for each bucket with entries, in words of 256 bits, and
    ``top`` a bit for each word that is not zero.
    """

    __slots__ = ("buckets", "used", "top")

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.used = [0] * (ranks // 256 + 1)
        self.top = 0

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, place)
            return
        bucket.append(place)
        word = rank >> 8
        self.used[word] |= _BIT[rank & 255]
        self.top |= 1 << word

    def pop(self) -> tuple[int, int]:
        """Take the first entry; the queue must not be empty."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.used[word]
        low = bits & -bits
        rank = (word << 8) + low.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        self.used[word] = bits ^ low
        if bits == low:
            self.top ^= 1 << word
        return rank, bucket.pop()


class ByteBpe:
    """Encodes and decodes with the merge ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in
                      (line.split() for line in ranks_file.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.queue = RankQueue(max(self.tokens, default=0) + 1)
        # Words and pieces seen lately, and before that; what is in neither is merged anew.
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        rank_of, queue, n = self.ranks.get, self.queue, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        # The rank of the pair that starts at each place; -1 where there is none.
        waiting = [rank_of(piece[i:i + 2], -1) for i in range(n - 1)] + [-1, -1]
        for i, rank in enumerate(waiting):
            if rank >= 0:
                queue.push(rank, i)
        while queue.top:
            rank, i = queue.pop()
            if waiting[i] != rank:
                continue
            gone = after[i]
            end = after[gone]
            waiting[gone] = -1
            after[i], before[end] = end, i
            rank = waiting[i] = rank_of(piece[i:after[end]], -1) if end < n else -1
            if rank >= 0:
                queue.push(rank, i)
            left = before[i]
            if left >= 0:
                rank = waiting[left] = rank_of(piece[left:end], -1)
                if rank >= 0:
                    queue.push(rank, left)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return out

    def _packed(self, piece: str) -> bytes:
        """The packed ids of one piece of the split."""
        ids = self.cache.get(piece) or self.older.get(piece)
        if ids is None:
            merged = self.merge(piece.encode("utf-8", "surrogatepass"))
            ids = struct.pack(f"<{len(merged)}I", *merged)
        self._keep(piece, ids)
        return ids

    def _keep(self, key: str, ids: bytes) -> None:
        # What ends in white space may continue in the next word, so it is never taken for one.
        if len(key) <= _CACHED_LENGTH and not key[-1].isspace():
            self.cache[key] = ids

    def _learn(self, words: set[str]) -> bool:
        """Encode new words; False if one of them cannot be encoded apart from the next."""
        for word in words:
            ids = self.older.get(word)
            if ids is None:
                if word[-1:].isspace():
                    return False
                ids = b"".join(map(self._packed, self.pattern.findall(word)))
            self.cache[word] = ids
        return True

    def _parts(self, text: str) -> Iterator[str]:
        """Cut a long text before white space that follows other text; no piece spans such a place."""
        start = 0
        while len(text) - start > _PART_CHARS:
            cut = regex.compile(r"(?<=\S)\s").search(text, start + _PART_CHARS)
            if cut is None:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self._parts(text):
            # Text before white space is encoded apart from what follows, so words can be looked up whole.
            words = part.replace(" ", "\x1f ").replace("\n", "\x1f\n").split("\x1f")
            new = set(words).difference(self.cache)
            if new and len(self.cache) + len(new) > _CACHED_WORDS:
                self.older, self.cache = self.cache, {}
                new = set(words)
            if "\x1f" not in part and self._learn(new):
                out += map(self.cache.__getitem__, words)
            else:
                out += map(self._packed, self.pattern.findall(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _coder(ranks_file: bytes, pattern: str) -> ByteBpe:
    """A worker's coder, kept from task to task with the words it has seen."""
    return ByteBpe(ranks_file, pattern)


def _shared(df: DataFrame, ranks_path: str, pattern: str):
    """Sends the vocabulary file to the tasks and gives each its worker's coder."""
    with open(ranks_path, "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())
    return lambda: _coder(content.value, pattern)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(df: DataFrame, text: str = "text", ids: str = "ids", ranks_path: str | None = None,
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add column ``ids``: each whole text's tokens, four little-endian bytes an id.

    Null and empty texts get an empty value. There are no special tokens; their
    names in a text are ordinary text. A column already called ``ids`` is replaced.
    """
    coder = _shared(df, ranks_path or default_ranks(), pattern)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = coder()
        return with_columns(batch, {ids: pa.array([bpe.encode(x or "") for x in batch.column(text).to_pylist()], pa.binary())})
    rows = df.drop(ids)
    return map_text(rows, text, encode, rows.withColumn(ids, F.lit(b"")).schema)


def decode_texts(df: DataFrame, ids: str = "ids", decoded: str = "decoded",
                 ranks_path: str | None = None) -> DataFrame:
    """Add column ``decoded``: the bytes that the token ids stand for; null gives no bytes.

    A column already called ``decoded`` is replaced.
    """
    coder = _shared(df, ranks_path or default_ranks(), SPLIT_PATTERN)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = coder()
        return with_columns(batch, {decoded: pa.array([bpe.decode(x or b"") for x in batch.column(ids).to_pylist()], pa.binary())})
    rows = df.drop(decoded)
    return map_text(rows, ids, decode, rows.withColumn(decoded, F.lit(b"")).schema)
