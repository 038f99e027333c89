"""Group rare spellings with the frequent word that they are one letter away from.

Comparing all words with each other is out of the question, so words meet on pairs
of neighbouring letters (grams), rarest first. One inserted, deleted or replaced
letter touches at most two neighbouring grams, hence one at most of two that
don't overlap. A word's *prefix* is its three rarest grams, and its *pivots*
are two of them that don't overlap. For two words one letter apart, a pivot of
the one whose prefix ends earlier is then a gram of the other's prefix, at the
same place from the start or from the end.

The letter that differs lies on one side of that gram, and cutting this side in
the middle leaves one half untouched. So the words share the gram, all of its other
side and half of this one; they are joined on that text, and a
candidate pair is verified once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.spans import intern, words
from eventlens.llm.storage import materialize
from eventlens.llm.text import steps

# Grams in a prefix: the two that one edit can touch, and one more.
_PREFIX = 3

_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# First byte in UTF-8 of the letters from U+00C0 to U+00FF.
_ACCENTED = 0xC3


def letters(data: np.ndarray) -> np.ndarray:
    accented = data == _ACCENTED
    found = _ASCII_LETTERS[data] | accented
    found[1:] |= accented[:-1]
    return found


def count_words(df: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``word`` and ``n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches, text):
            data, starts, ends, _ = words(part.column(text), letters)
            slots, table = intern(data, starts, ends - starts)
            first = table[table >= 0]
            n = np.bincount(slots, minlength=len(table))[table >= 0]
            found = [data[starts[i]:ends[i]].tobytes() for i in first]
            yield pa.record_batch({"word": pa.array(found, pa.binary()).cast(pa.string()), "n": n})
    return df.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(side: int, own: int) -> Iterator[tuple[int, int]]:
    """For a side of ``side`` letters in the shorter of two words and ``own`` in this one: the parts, of which one is untouched."""
    half = (side + 1) // 2
    yield 0, half
    if side:
        yield own - (side - half), own


def _meeting_texts(word: str, at: int) -> Iterator[str]:
    """What a word shares with a partner that has its gram at ``at`` and differs beside it by one edit."""
    left, right = word[:at], word[at + 2:]
    for shorter in (len(word), len(word) - 1):  # the length of the shorter of both words
        if (side := shorter - at - 2) >= 0:
            for k, (i, j) in enumerate(_halves(side, len(right))):
                yield f"{shorter}>{at}>{k}{word[:at + 2]}>{right[i:j]}"
        if (side := shorter - len(word) + at) >= 0:
            for k, (i, j) in enumerate(_halves(side, len(left))):
                yield f"{shorter}<{len(right)}<{k}{left[i:j]}<{word[at:]}"


def choose_grams(word: str, rarity: dict[str, tuple[int, str]]) -> tuple[list[int], tuple[int, int]]:
    """Places of a word's prefix grams and of its pivots.

    All grams as rare as the third rarest belong to the prefix, so that a
    repeated gram is never cut off. Pivots are the two grams of the prefix that
    do not overlap and are rarest together, found by going through the prefix with the best
    single gram so far.
    """
    order = [rarity[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(order)[_PREFIX - 1]
    prefix = [i for i, gram in enumerate(order) if gram <= last]
    single = pair = None
    waiting: list[int] = []
    for i in prefix:
        while waiting and waiting[0] <= i - 2:
            k = waiting.pop(0)
            if single is None or order[k] < order[single]:
                single = k
        if single is not None:
            total = order[single][0] + order[i][0]
            if pair is None or total < pair[0]:
                pair = total, single, i
        waiting.append(i)
    return prefix, pair[1:]


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, each both ways.

    Takes distinct words of four letters and more with their counts; returns ``word``,
    ``near`` and ``near_n``, the count of the near word. Gram counts are collected: there are at most as many as
    pairs of letters in the words' alphabet.
    """
    grams = counts.select(F.explode(F.expr("transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    rarity = {gram: (n, gram) for gram, n in grams.groupBy("gram").count().collect()}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, bool, int]] = []
            for k, word in enumerate(batch.column("word").to_pylist()):
                prefix, pivots = choose_grams(word, rarity)
                rows += [(text, i in pivots, k) for i in prefix for text in _meeting_texts(word, i)]
            texts, pivot, source = zip(*rows) if rows else ((), (), ())
            source = pa.array(source, pa.int64())
            yield pa.record_batch({"shared": pa.array(texts, pa.string()), "pivot": pa.array(pivot, pa.bool_()),
                                   "word": batch.column("word").take(source), "n": batch.column("n").take(source)})
    met = materialize(counts.select("word", "n").mapInArrow(meet, "shared string, pivot boolean, word string, n long")
                      .withColumn("shared", F.xxhash64("shared")), "grams")
    pivots = met.where("pivot").select("shared", F.col("word").alias("a"), F.col("n").alias("a_n"))
    others = met.select("shared", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = pivots.join(others, "shared").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))
                                          ))).select("col.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one, doubling the distance in each round."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached = materialize(reached, "roots")
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.join(onward, "root", "left")
        if joined.where("next is not null").isEmpty():
            return reached
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(counts: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The established form of every word that is long and frequent enough.

    ``counts`` has distinct words and their counts, as ``word`` and ``n``. A word's ``form`` is
    its most frequent near word (ties: the smaller), if that occurs ``times`` as often or more, else null;
    ``root`` is the last word reached by following forms. Also returned: ``n``, the number of near words
    ``n_near`` and the form's count ``form_n``. Null words and words of fewer than four letters are left out.
    """
    if least_length < _PREFIX + 1:
        raise ValueError(f"words need {_PREFIX + 1} letters or more")
    kept = materialize(counts.select("word", "n").where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    best = near_words(kept).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    formed = materialize(kept.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
