"""Draw the documents of a corpus that resemble a small target set.

A text's features are its words and pairs of neighbouring words, each counted as
often as it occurs and hashed into one of a fixed number of buckets. How much
more common a bucket is in the target than in the corpus is its gain; a
document weighs the mean gain of its features. Random noise added to the weights
turns taking the best into drawing without replacement in proportion to
likeness (the Gumbel top-k rule), and is fixed by document id and seed.

Within a batch, features are interned in an open-addressed table, so every
distinct one is hashed into its bucket once. Tasks exchange only bucket counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.spans import crc32, intern, words
from eventlens.llm.storage import materialize
from eventlens.llm.text import map_text, row_of, steps
from eventlens.operators.scan import running_aggregate

BUCKETS = 10_000
SEED = 7
# Feature occurrences interned at once; bounds a task's memory for texts of any length.
# Tables of this size stay in the processor's cache.
_BLOCK = 1 << 16

# Words are ASCII letters and digits and everything beyond ASCII.
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _features(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of features: their rows and slots, and each slot's bucket and count."""
    data, starts, ends, offsets = words(column, _LETTERS.__getitem__)
    row = row_of(offsets)
    pair = np.flatnonzero(row[1:] == row[:-1])
    row = np.concatenate([row, row[pair]])
    lengths = np.concatenate([ends - starts, ends[pair + 1] - starts[pair]])
    starts = np.concatenate([starts, starts[pair]])
    for k in range(0, len(starts), _BLOCK):
        block = slice(k, k + _BLOCK)
        slots, table = intern(data, starts[block], lengths[block])
        used = np.flatnonzero(table >= 0)
        bucket = np.zeros(len(table), np.int64)
        bucket[used] = crc32(data, starts[block][table[used]], lengths[block][table[used]]) % buckets
        yield row[block], slots, bucket, np.bincount(slots, minlength=len(table))


def bucket_counts(df: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in steps(batches, text):
            for _, _, bucket, n in _features(part.column(text), buckets):
                total += np.bincount(bucket, n, buckets).astype(np.int64)
        yield pa.record_batch({"bucket": np.arange(buckets), "n": total})
    total = np.zeros(buckets, np.int64)
    for bucket, n in df.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``n_words``, ``n_features`` and ``weight``, the floored mean gain (0 without features)."""
    def weights(batch: pa.RecordBatch) -> pa.RecordBatch:
        total = np.zeros(batch.num_rows)
        n = np.zeros(batch.num_rows, np.int64)
        for row, slots, bucket, _ in _features(batch.column(text), len(gains)):
            total += np.bincount(row, gains[bucket][slots], batch.num_rows)
            n += np.bincount(row, minlength=batch.num_rows)
        return pa.RecordBatch.from_arrays(
            [batch.column(doc_id), pa.array((n + 1) // 2), pa.array(n), pa.array(total.astype(np.int64) // np.maximum(n, 1))],
            names=[doc_id, "n_words", "n_features", "weight"])
    kind = docs.schema[doc_id].dataType.simpleString()
    return map_text(docs.select(doc_id, text), text, weights, f"`{doc_id}` {kind}, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int = 25, least_words: int = 20, seed: int = SEED, doc_id: str = "doc_id") -> DataFrame:
    """Add ``score`` and ``rank``: the documents drawn, best first from 1; null for the others.

    Of the documents with ``least_words`` words or more, the given percentage is drawn,
    rounded down; ties go to the smaller id. Equal scores are ranked in a task of their own and noise
    spreads the scores of equal texts, so no task gets a large share of the rows.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    share = (noise.cast("double") + 0.5) / 4294967296.0
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "weights")
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    ordered = scored.withColumn("_order", -F.col("score"))
    ranked = running_aggregate(ordered, [], ["_order", doc_id], fit.cast("long"), "rank", chunk=F.col("_order"))
    return ranked.drop("_order").withColumn("rank", F.when(fit & (F.col("rank") <= drawn), F.col("rank")))


def sample_like(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = SEED,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw a percentage of ``docs`` by likeness to the texts of ``target``.

    One row per document: its id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``
    (null if not drawn). Null and empty texts have no features, weigh 0 and are
    never drawn; an empty target makes all features equally welcome. Other
    columns of ``docs`` play no part.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    return draw(weigh(docs, gains, doc_id, text), percent, least_words, seed, doc_id)
