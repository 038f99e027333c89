"""Score texts with a bigram model whose counts live in a Bloom filter.

The filter stores a key's count on a logarithmic scale: a bigram counted at
least 1, 2, 3, 4, 6, 8, 12 ... times is entered once for each of these levels.
Asking for level after level until one is missing gives the count, a little
rounded down. Counts are turned into smoothed probabilities that fall back to a
word's own frequency.

What the executors receive is bounded. Words that make up more than one part in
2**22 of the corpus are sent with their exact counts; there are fewer than 2**22
of them. The filter, which also has the counts of all other words, grows with the
corpus. So it is cut by hash into parts of at most ``ROUND_BYTES``, each a file that
Spark copies to the executors. A task looks its keys up in one round for each part and
maps only that part into memory, so texts are read once and never written again.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import materialize
from eventlens.llm.text import map_text, mix, row_of, with_columns, word_hashes

ROUND_BYTES = 256 << 20
FREQUENT_PARTS = 1 << 22
SEGMENT_KEYS = 1 << 20
BITS_PER_KEY = 8
ADDED = 0.1
# How strongly a context falls back to word frequencies: FALLBACK * count ** FALLBACK_POWER.
FALLBACK = 1.0
FALLBACK_POWER = 0.8
# Counts at which a key is entered once more.
LEVELS = np.array(sorted({1, *(2 ** k for k in range(1, 50)), *(3 * 2 ** k for k in range(49))}), np.int64)
_END = np.uint64(0x5851F42D4C957F2D)
_CONTEXT = np.uint64(0x2545F4914F6CDD1D)
_HALF = np.uint64(32)


def _scaled(keys: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Map hashes evenly to 0 .. size-1."""
    return ((keys >> _HALF) * np.asarray(size).astype(np.uint64) >> _HALF).astype(np.int64)


def _probe(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash that picks the filter word, and the four bits asked for in it."""
    entry = mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1))
    bits = np.zeros(len(keys), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << (entry >> np.uint64(6 * k) & np.uint64(63))
    return entry, bits


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter words for distinct ``keys`` with their counts."""
    levels = np.searchsorted(LEVELS, counts, "right")
    size = max(1, int(levels.sum()) * BITS_PER_KEY // 64)
    out = np.zeros(size, np.uint64)
    for level in range(int(levels.max(initial=0))):
        keys, levels = keys[levels > level], levels[levels > level]
        entry, bits = _probe(keys, level)
        at = _scaled(entry, size)
        order = np.argsort(at)
        first = np.flatnonzero(np.diff(at[order], prepend=-1))
        out[at[order][first]] |= np.bitwise_or.reduceat(bits[order], first)
    return out


@dataclass(frozen=True)
class CountFilter:
    """The segments of one round, one after another."""

    words: np.ndarray
    starts: np.ndarray

    def level(self, keys: np.ndarray) -> np.ndarray:
        """How many levels each key has reached; 0 for keys never counted."""
        out = np.zeros(len(keys), np.int64)
        if not len(self.words):
            return out
        segment = _scaled(keys, len(self.starts) - 1)
        start, size = self.starts[segment], np.diff(self.starts)[segment]
        left = np.flatnonzero(size)
        for level in range(len(LEVELS)):
            entry, bits = _probe(keys[left], level)
            hit = self.words[start[left] + _scaled(entry, size[left])] & bits == bits
            left = left[hit]
            if not len(left):
                break
            out[left] = level + 1
        return out


@dataclass(frozen=True)
class FilterFiles:
    """The whole filter on an executor's disk: the file of each round, and where its segments start."""

    names: list[str]
    starts: list[np.ndarray]

    def level(self, keys: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """How many levels each key has reached in the part that its round names."""
        out = np.zeros(len(keys), np.int64)
        for turn, (name, starts) in enumerate(zip(self.names, self.starts, strict=True)):
            own = np.flatnonzero(rounds == turn)
            if len(own) and starts[-1]:
                words = np.asarray(np.memmap(SparkFiles.get(name), np.uint64, "r"))
                out[own] = CountFilter(words, starts).level(keys[own])
        return out


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text starts."""
    words, at = word_hashes(column)
    return np.insert(words, at[1:], _END), at + np.arange(len(at))


def _contexts(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The token before each token; an end stands before the first."""
    before = np.roll(tokens, 1)
    before[at[:-1]] = _END
    return before


def _bigrams(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)


@dataclass(frozen=True)
class Vocabulary:
    """Corpus totals, and exact counts of the frequent words."""

    tokens: int
    types: int
    words: np.ndarray
    counts: np.ndarray
    rare: int  # what the counts of all other words add up to when each is rounded down to a level

    def count(self, words: np.ndarray) -> np.ndarray:
        """Exact counts of frequent words, 0 for all others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        near = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[near] == words, self.counts[near], 0)

    def probability(self, counts: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Word probabilities that add up to 1; words that are not frequent share the rest by their ``levels``."""
        total = self.tokens + ADDED * (self.types + 1)
        rest = 1 - (self.counts.sum() + ADDED * len(self.counts)) / total
        share = (np.where(levels > 0, LEVELS[levels - 1], 0) + ADDED) / (self.rare + ADDED * (self.types + 1 - len(self.words)))
        return np.where(counts > 0, (counts + ADDED) / total, rest * share)


@dataclass(frozen=True)
class NgramModel:
    counts: DataFrame       # word, n: exact counts of all words
    vocabulary: Vocabulary
    segments: DataFrame     # round, segment, words: the filter
    rounds: int
    segments_per_round: int


def _round_of(before: np.ndarray, frequent: np.ndarray, bigrams: np.ndarray, rounds: int) -> np.ndarray:
    """All bigrams of a rare context go to one round with its count; those of a frequent one spread out."""
    return mix(np.where(frequent, bigrams, before)) % np.uint64(rounds)


def train_ngrams(docs: DataFrame, text: str = "text", round_bytes: int = ROUND_BYTES,
                 frequent_parts: int = FREQUENT_PARTS) -> NgramModel:
    """Count words and bigrams of all whole texts of ``docs``; null counts as empty."""
    texts = docs.select(F.col(text).alias("text"))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, n = np.unique(_tokens(batch.column(0))[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])
    counts = materialize(map_text(texts, "text", count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_frequent = F.col("n") * frequent_parts > total  # so fewer than frequent_parts
    found = counts.where(is_frequent).toPandas()
    words = found.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    power = F.expr("shiftleft(1L, length(bin(n)) - 1)")
    half = F.shiftright(power, 1)
    rare = counts.where(~is_frequent).agg(F.sum(power + F.when(F.col("n") >= power + half, half).otherwise(0))).first()[0] or 0
    vocabulary = Vocabulary(total, types, words[order], found.n.to_numpy(np.int64)[order], rare)
    # A key has no more levels than occurrences, and each token is a bigram's end and a context.
    rounds = max(1, -(-2 * total * BITS_PER_KEY // (8 * round_bytes)))
    segments = max(1, -(-total // (SEGMENT_KEYS * rounds)))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def packed(keys: np.ndarray, n: np.ndarray, turn: np.ndarray) -> pa.RecordBatch:
        place = turn.astype(np.int64) * segments + _scaled(keys, segments)
        order = np.argsort(place, kind="stable")
        keys, n, place = keys[order], n[order].astype(np.int32), place[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        stop = [*first[1:], len(place)]
        return pa.RecordBatch.from_arrays(
            [pa.array(place[first]), *(pa.array([x[i:j].tobytes() for i, j in zip(first, stop, strict=True)], pa.binary())
                                       for x in (keys, n))], names=["place", "keys", "counts"])

    def pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, at = _tokens(batch.column(0))
        before = _contexts(tokens, at)
        keys, first, n = np.unique(_bigrams(before, tokens), return_index=True, return_counts=True)
        before = before[first]
        return packed(keys, n, _round_of(before, shared.value.count(before) > 0, keys, rounds))

    def contexts(batches):
        for batch in batches:
            words = batch.column(0).to_numpy().view(np.uint64)
            yield packed(mix(words ^ _CONTEXT), batch.column(1).to_numpy(), _round_of(words, np.zeros(len(words), bool), words, rounds))

    def build(group: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(group.column("keys").to_pylist()), np.uint64)
        n = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.int32)
        order = np.argsort(keys)
        first = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]]))
        words = build_segment(keys[order][first], np.add.reduceat(n[order].astype(np.int64), first))
        return pa.table({"place": group.column("place").slice(0, 1), "words": pa.array([words.tobytes()], pa.binary())})
    schema = "place long, keys binary, counts binary"
    entries = map_text(texts, "text", pairs, schema).union(counts.where(~is_frequent).mapInArrow(contexts, schema))
    built = materialize(entries.groupBy("place").applyInArrow(build, "place long, words binary"), "count-filter")
    return NgramModel(counts, vocabulary, built, rounds, segments)


def _load(model: NgramModel, turn: int) -> CountFilter:
    """One round's part of the filter, at most ``ROUND_BYTES``."""
    low = turn * model.segments_per_round
    rows = model.segments.where(F.col("place").between(low, low + model.segments_per_round - 1)).toPandas()
    parts = dict(zip(rows.place, rows.words, strict=True))
    ordered = [np.frombuffer(parts.get(low + k, b""), np.uint64) for k in range(model.segments_per_round)]
    return CountFilter(np.concatenate(ordered), np.concatenate([[0], np.cumsum([len(x) for x in ordered])]))


def _distribute(model: NgramModel) -> FilterFiles:
    """Give every executor a copy of the filter; one part at a time passes through memory."""
    context, folder = model.segments.sparkSession.sparkContext, tempfile.mkdtemp(prefix="eventlens-filter-")
    files = FilterFiles([], [])
    for turn in range(model.rounds):
        part, name = _load(model, turn), f"count-filter-{uuid.uuid4().hex}"
        part.words.tofile(f"{folder}/{name}")
        context.addFile(f"{folder}/{name}")
        files.names.append(name)
        files.starts.append(part.starts)
    return files


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """Add ``score``, the log10 probability of each whole text and its end.

    A null or empty text is an end alone. A column already called ``score`` is replaced.
    """
    out = docs.drop("score").withColumn("score", F.lit(0.0))
    vocabulary = docs.sparkSession.sparkContext.broadcast(model.vocabulary)
    return map_text(out, text, _scorer(vocabulary, _distribute(model), model.rounds, text), out.schema)


def _scorer(vocabulary, counted: FilterFiles, rounds: int, text: str):
    upper = np.append(LEVELS[1:], LEVELS[-1] * 2) - 1

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = vocabulary.value
        tokens, at = _tokens(batch.column(text))
        words, which = np.unique(tokens, return_inverse=True)
        count = known.count(words)
        # A rare context's count is rounded up, so that its bigrams never add up to more.
        rare = np.flatnonzero(count == 0)
        levels = np.zeros(len(words), np.int64)
        levels[rare] = counted.level(mix(words[rare] ^ _CONTEXT), _round_of(words[rare], np.zeros(len(rare), bool), words[rare], rounds))
        in_context = np.where(levels > 0, upper[levels - 1], count)
        before = np.roll(which, 1)
        before[at[:-1]] = np.searchsorted(words, _END)
        keys = _bigrams(words[before], tokens)
        level = counted.level(keys, _round_of(words[before], count[before] > 0, keys, rounds))
        pair = np.where(level > 0, LEVELS[level - 1], 0)
        context = np.maximum(in_context[before], pair).astype(float)
        weight = np.maximum(FALLBACK * context ** FALLBACK_POWER, 1.0)
        p = (pair + weight * known.probability(count, levels)[which]) / (context + weight)
        return with_columns(batch, {"score": pa.array(np.bincount(row_of(at), np.log10(p), minlength=batch.num_rows))})
    return score


def word_scores(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``base_score`` from exact counts of single words.

    ``base_score`` adds up log10((c + 0.1) / (N + 0.1 * (V + 1))) over a text's
    tokens, where c is the token's count. Frequent words are looked up in place;
    only the others are joined with the table of all counts. ``text`` itself is
    dropped, and columns already called like the new ones are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(model.vocabulary)
    rows = docs.drop("n_tokens", "n_known", "base_score").withColumn("_row", F.monotonically_increasing_id())
    names = [c for c in rows.columns if c != text]
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "_words": "array<long>", "_times": "array<long>"}
    schema = rows.select(*names, *(F.lit(None).cast(kind).alias(c) for c, kind in added.items())).schema

    def look(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, at = _tokens(batch.column(text))
        row = row_of(at)
        count = vocabulary.value.count(tokens)
        frequent = count > 0
        rare, rare_row = tokens[~frequent].view(np.int64), row[~frequent]
        order = np.lexsort((rare, rare_row))
        rare, rare_row = rare[order], rare_row[order]
        first = np.flatnonzero((np.diff(rare, prepend=0) != 0) | (np.diff(rare_row, prepend=-1) != 0))
        times = np.diff(np.append(first, len(rare)))
        begin = pa.array(np.searchsorted(rare_row[first], np.arange(batch.num_rows + 1)).astype(np.int32))
        new = {"n_tokens": pa.array(np.diff(at)),
               "n_known": pa.array(np.bincount(row[frequent], minlength=batch.num_rows)),
               "base_score": pa.array(np.bincount(row[frequent], np.log10(count[frequent] + ADDED), minlength=batch.num_rows)),
               "_words": pa.ListArray.from_arrays(begin, pa.array(rare[first])),
               "_times": pa.ListArray.from_arrays(begin, pa.array(times))}
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *new.values()], names=[*names, *new])
    looked = materialize(map_text(rows, text, look, schema), "frequent-words")
    found = F.col("n").isNotNull()
    rest = (looked.select("_row", F.explode(F.arrays_zip("_words", "_times")).alias("w"))
            .select("_row", F.col("w._words").alias("word"), F.col("w._times").alias("times"))
            .join(model.counts, "word", "left").groupBy("_row")
            .agg(F.sum(F.when(found, F.col("times")).otherwise(0)).alias("_known"),
                 F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("_sum")))
    total = float(np.log10(model.vocabulary.tokens + ADDED * (model.vocabulary.types + 1)))
    return looked.drop("_words", "_times").join(rest, "_row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
        "base_score": F.col("base_score") + F.coalesce("_sum", F.lit(0.0)) - F.col("n_tokens") * total,
    }).drop("_row", "_known", "_sum")
