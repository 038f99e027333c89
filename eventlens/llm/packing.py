"""Pack token sequences of different lengths into as few full ones as possible.

Only lengths matter for where a piece fits, so the packing is worked out on the
number of pieces of each length, a table that never has more rows than a
sequence has tokens. Each sequence is built around the longest piece left: a
branch-and-bound search goes through the undominated ways to fill the rest,
starts from the best-fit filling and stops at the first without waste. A
filling is used as often as its pieces last. Spark then gives every piece its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.storage import materialize
from eventlens.llm.text import map_text

_CACHED_WORDS = 400_000
# Text encoded in one step. What encoding needs besides the ids grows with it.
_STEP_BYTES = 1 << 20
_PUNCTUATION = string.punctuation.encode()
SEARCH_STEPS = 2000


def fill(room: int, left: dict[int, int], lengths: list[int], steps: int = SEARCH_STEPS) -> list[int]:
    """Lengths of pieces that leave the least of ``room`` unused.

    ``lengths`` are those with pieces left, longest first. A filling to which a
    further piece could be added is never returned. The search starts with the
    best-fit filling and ends after ``steps`` steps with the best found.
    """
    best: list[int] = []
    waste, spent = room, 0
    # Tokens in all pieces from each length down bound what a branch can still fill.
    rest = [0] * (len(lengths) + 1)
    for k in range(len(lengths) - 1, -1, -1):
        rest[k] = rest[k + 1] + lengths[k] * left[lengths[k]]
    stack: list[tuple[int, int, list[int]]] = [(room, 0, [])]
    while stack and waste and spent < steps:
        spent += 1
        space, k, chosen = stack.pop()
        if space < waste:
            best, waste = chosen, space
        while k < len(lengths) and lengths[k] > space:
            k = _first_fitting(lengths, space, k)
        if k == len(lengths) or space - rest[k] >= waste:
            continue
        length = lengths[k]
        most = min(space // length, left[length])
        # Pushed last, so tried first: as many of the longest fitting piece as possible.
        stack.extend((space - n * length, k + 1, chosen + [length] * n) for n in range(most + 1))
    return best


def _first_fitting(lengths: list[int], space: int, k: int) -> int:
    low, high = k, len(lengths)
    while low < high:
        middle = (low + high) // 2
        if lengths[middle] > space:
            low = middle + 1
        else:
            high = middle
    return low


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fillings and how often each is used, covering every piece in ``counts``."""
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left, reverse=True)
    plan = []
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        filling = [longest, *fill(capacity - longest, left, lengths)]
        left[longest] += 1
        times = min(left[length] // filling.count(length) for length in set(filling))
        for length in filling:
            left[length] -= times
        lengths = [length for length in lengths if left[length]]
        plan.append((filling, times))
    return plan


def pack(pieces: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, with no gaps in a sequence.

    A piece whose length is null, below 1 or above ``capacity`` fits nowhere and
    gets null in both. Repeated rows are pieces of their own. Columns already
    called ``sequence_id`` or ``offset`` are replaced.
    """
    rows = pieces.drop("sequence_id", "offset")
    columns = rows.columns
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    fits = F.col(length).between(1, capacity)
    # A piece's rank among those of its length: the pieces in earlier blocks, then its place in its own.
    block = F.shiftright("_row", 13)
    keyed = rows.withColumns({"_length": F.when(fits, F.col(length)).cast("int"), "_block": block})
    sizes = keyed.where(fits).groupBy("_length", "_block").agg(F.count("*").alias("_n"))
    earlier = sizes.select("_length", "_block", (F.sum("_n").over(
        Window.partitionBy("_length").orderBy("_block")) - F.col("_n")).alias("_earlier"))
    counts = {r["_length"]: r["n"] for r in sizes.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    place = F.row_number().over(Window.partitionBy("_length", "_block").orderBy("_row")) - 1
    ranked = (keyed.withColumn("_place", place).join(earlier, ["_length", "_block"], "left")
              .withColumn("_rank", F.col("_earlier") + F.col("_place")).drop("_block", "_earlier", "_place", "_row"))
    shared = rows.sparkSession.sparkContext.broadcast(_slots(plan_fillings(counts, capacity)))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, sequence, offset = shared.value
        for batch in batches:
            rank = batch.column("_rank").fill_null(-1).to_numpy(zero_copy_only=False)
            own = batch.column("_length").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.searchsorted(starts, (own << 44) + rank, "right") - 1
            none = rank < 0
            if len(starts):
                ids, offsets = sequence[at] + rank - (starts[at] & ((1 << 44) - 1)), offset[at]
            else:
                ids = offsets = np.zeros(len(rank), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(ids, pa.int64(), mask=none), pa.array(offsets, pa.int64(), mask=none)],
                names=[*columns, "sequence_id", "offset"])
    schema = rows.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(put, schema)


def _slots(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of equally long pieces go: sorted (length, first rank), first sequence, offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            first = used.get(length, 0)
            rows.append(((length << 44) + first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that drops white space and case.

    For such a tokenizer a text's ids are those of its words one after another,
    so each frequent word is encoded once for each worker. The last ``cached_words``
    different words are remembered, and as many before them.
    """

    def __init__(self, definition: str, cached_words: int = _CACHED_WORDS) -> None:
        self.cached_words = cached_words
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Words seen lately, and before that.
        self.cache: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.cache) > self.cached_words:
            self.older, self.cache = self.cache, {}
        split = [text.encode("utf-8", "replace").lower().replace(b"\n", b" ").split(b" ") for text in texts]
        coded = [list(map(self.cache.get, words)) for words in split]
        gaps = [[k for k, ids in enumerate(own) if ids is None] for own in coded]
        self._learn({words[k] for words, own in zip(split, gaps, strict=True) for k in own})
        for words, ids, own in zip(split, coded, gaps, strict=True):
            for k in own:
                ids[k] = self.cache[words[k]]
        return [b"".join(ids) for ids in coded]

    def _learn(self, words: set[bytes]) -> None:
        ended, plain, other = [], set(), set()
        for word in words:
            ids = self.older.get(word)
            if ids is not None:
                self.cache[word] = ids
                continue
            # Punctuation that ends a word of letters is always encoded apart from it.
            bare = word.rstrip(_PUNCTUATION)
            if not bare.decode().lower().isalpha():  # lower case can add marks
                other.add(word)
                continue
            if len(bare) < len(word):
                end = word[len(bare):]
                ended.append((word, bare, end))
                if end not in self.cache:
                    other.add(end)
            if bare not in self.cache:
                plain.add(bare)
        self._encode_letters(list(plain))
        self._encode_each(list(other))
        for word, bare, end in ended:
            self.cache[word] = self.cache[bare] + self.cache[end]

    def _encode_letters(self, words: list[bytes]) -> None:
        """Encode words of letters alone in one call and cut the result at each word."""
        [found] = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        stops = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(stops) != len(words):
            self._encode_each(words)
            return
        packed, start = ids.tobytes(), 0
        for word, stop in zip(words, stops.tolist(), strict=True):
            self.cache[word] = packed[start:stop]
            start = stop

    def _encode_each(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            self.cache[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)


@lru_cache(maxsize=1)
def _tokenizer(definition: str, cached_words: int) -> WordTokenizer:
    """A worker's tokenizer, kept from task to task with the words it has seen."""
    return WordTokenizer(definition, cached_words)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048,
                 end_id: int = 0, tokenizer_path: str | None = None, cached_words: int = _CACHED_WORDS) -> DataFrame:
    """The token ids of every text, cut only where a text is longer than a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length``
    and ``ids`` (four little-endian bytes an id). Each text ends with ``end_id``;
    a null or empty text is that id alone. All pieces of a text but the last have
    ``capacity`` tokens. Other columns are ignored, repeated rows kept. Each worker
    remembers the ids of up to twice ``cached_words`` words; fewer take less memory and more time.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, size = end_id.to_bytes(4, "little"), 4 * capacity

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = _tokenizer(definition.value, cached_words)
        row, start, ids = [], [], []
        for i, coded in enumerate(tokenizer.encode([value or "" for value in batch.column(1).to_pylist()])):
            whole = coded + end
            for at in range(0, len(whole), size):
                row.append(i)
                start.append(at // 4)
                ids.append(whole[at:at + size])
        start = np.array(start, np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row, pa.int64())), pa.array((start // capacity).astype(np.int32)), pa.array(start),
             pa.array(np.array([len(x) // 4 for x in ids], np.int64)), pa.array(ids, pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids"])
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_text(rows, "text", encode, "doc_id long, piece int, start long, length long, ids binary", _STEP_BYTES)
