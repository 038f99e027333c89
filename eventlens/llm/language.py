"""Identify languages by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams (one to three letters, a word's edge
counting as a letter) of a language in order of frequency. A document has such
a list of its own; its language is the one whose profile places the document's
n-grams least out of place. N-grams are counted in hashed slots, which keeps
every counter the same size whatever alphabets occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.text import map_text, steps, with_columns

SLOT_BITS = 15
PROFILE_SIZE = 300
UNDETERMINED = "und"
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's n-grams by slot; None for a text without letters."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[code]
    if not letter.any():
        return None
    code = np.concatenate([[0], np.where(letter, code, 0), [0]]).astype(np.uint32)
    code = code[np.concatenate([[True], (code[1:] != 0) | (code[:-1] != 0)])]  # one edge between words
    shift = np.uint32(32 - SLOT_BITS)
    one, two, three = (code * np.uint32(f) for f in _FACTORS)
    grams = [one[code != 0], one[:-1] + two[1:], one[:-2] + two[1:-1] + three[2:]]
    slots = [(g ^ (g >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> shift for g in grams]
    return np.bincount(np.concatenate(slots), minlength=1 << SLOT_BITS)


def most_frequent(counts: np.ndarray, size: int) -> np.ndarray:
    """The slots with the highest counts in order; the lower slot first on ties."""
    slots = np.flatnonzero(counts)
    order = (counts[slots] << SLOT_BITS) - slots
    if len(slots) > size:
        top = np.argpartition(-order, size)[:size]
        slots, order = slots[top], order[top]
    return slots[np.argsort(-order)]


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                      size: int = PROFILE_SIZE) -> DataFrame:
    """Each language's most frequent n-grams over all its texts: ``lang``, ``slot``, ``place``.

    Rows without a language or a text are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in steps(batches, "text"):
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = ngram_counts(value)
                if counts is not None:
                    totals[name] = totals[name] + counts if name in totals else counts
            if len(totals) > 64:
                yield from flush(totals)
        yield from flush(totals)

    def flush(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for name, counts in totals.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(slots), pa.string()), pa.array(slots.astype(np.int32)), pa.array(counts[slots])],
                names=["lang", "slot", "n"])
        totals.clear()

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    total = rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "slot")) - 1
    return total.withColumn("place", place).where(F.col("place") < size).select("lang", "slot", "place")


def identify_languages(docs: DataFrame, profiles: DataFrame, text: str = "text",
                       size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    ``score`` is 1 when all n-grams are in place and 0 when none is in the
    profile. Texts that are null or have no letter get ``und`` and 0, as does
    every text when there are no profiles. Equal distances go to the language
    first in alphabetical order. Columns already called so are replaced.

    The profiles (``size`` short rows for each language) are sent to all tasks.
    """
    found = profiles.collect()
    names = sorted({r.lang for r in found})
    places = np.full((len(names), 1 << SLOT_BITS), size, np.int64)
    for r in found:
        places[names.index(r.lang), r.slot] = r.place
    shared = docs.sparkSession.sparkContext.broadcast((names, places))

    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, places = shared.value
        langs, scores = [], []
        for value in batch.column(text).to_pylist():
            counts = ngram_counts(value) if names else None
            if counts is None:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            own = most_frequent(counts, size)
            known = places[:, own]
            off = np.where(known < size, np.abs(known - np.arange(len(own))), size).sum(axis=1)
            best = int(off.argmin())
            langs.append(names[best])
            scores.append(1.0 - float(off[best]) / (size * len(own)))
        return with_columns(batch, {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())})

    rows = docs.drop("lang_pred", "score")
    schema = rows.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return map_text(rows, text, identify, schema)
