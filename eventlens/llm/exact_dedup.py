"""Find documents with identical texts by composable polynomial fingerprints.

A text is cut into chunks, and each chunk is hashed as a polynomial of its
bytes, all chunks at once. The hash of the whole is the sum of the chunk
hashes, each shifted by the length before it, so a huge text costs no more per
byte than a short one. Texts with equal fingerprints are then compared chunk by
chunk, so a collision never makes two different texts equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import materialize
from eventlens.llm.text import column_bytes, map_text, row_of

CHUNK_BYTES = 4096
COMPARE_BYTES = 1 << 16


@dataclass(frozen=True)
class Polynomial:
    """Hashes bytes as values of a polynomial at ``base`` modulo a prime below 2**31."""

    base: int
    prime: int

    def powers(self, step: int, count: int) -> np.ndarray:
        """``base ** (step * k)`` modulo the prime, for k below ``count``."""
        factor, out = pow(self.base, step, self.prime), [1]
        while len(out) < count:
            out.append(out[-1] * factor % self.prime)
        return np.array(out, np.uint64)

    def chunk_hashes(self, data: np.ndarray, place: np.ndarray, starts: np.ndarray) -> np.ndarray:
        terms = self.powers(1, CHUNK_BYTES)[place] * (data.astype(np.uint64) + np.uint64(1))
        return np.add.reduceat(terms, starts) % np.uint64(self.prime) if len(starts) else np.zeros(0, np.uint64)

    def joined(self, chunks: np.ndarray, number: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """The hash of each row's text from the hashes of its numbered chunks."""
        shifted = chunks * self.powers(CHUNK_BYTES, int(number.max(initial=0)) + 1)[number] % np.uint64(self.prime)
        out = np.zeros(rows, np.uint64)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        if len(first):
            out[row[first]] = np.add.reduceat(shifted, first) % np.uint64(self.prime)
        return out


POLYNOMIALS = (Polynomial(1_000_003, 2_147_483_647), Polynomial(998_244_353, 2_147_483_629))


def fingerprints(column: pa.Array, polynomials: tuple[Polynomial, ...] = POLYNOMIALS) -> tuple[np.ndarray, np.ndarray]:
    """One fingerprint and the length in bytes for each text of ``column``."""
    data, offsets = column_bytes(column)
    length = np.diff(offsets)
    per_row = -(-length // CHUNK_BYTES)
    begin = np.concatenate([[0], np.cumsum(per_row)])
    row = row_of(begin)
    number = np.arange(begin[-1]) - begin[:-1][row]
    starts = offsets[:-1][row] + number * CHUNK_BYTES
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    out = np.zeros(len(length), np.uint64)
    for polynomial in polynomials:
        own = polynomial.joined(polynomial.chunk_hashes(data, place, starts), number, row, len(length))
        out = (out << np.uint64(31)) | own
    return out.view(np.int64), length


def _pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut texts into numbered pieces for comparison."""
    group, number, piece = [], [], []
    for g, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
        for k in range(0, len(text or b""), COMPARE_BYTES):
            group.append(g)
            number.append(k)
            piece.append(text[k:k + COMPARE_BYTES])
    return pa.RecordBatch.from_arrays(
        [pa.array(group, pa.int64()), pa.array(number, pa.int64()), pa.array(piece, pa.binary())],
        names=["label", "number", "piece"])


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     polynomials: tuple[Polynomial, ...] = POLYNOMIALS) -> DataFrame:
    """For every document, the document that stays of all with the same text.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` for each row of ``docs``; other columns are
    ignored. Null counts as the empty text. A row delivered twice counts twice
    in ``group_size``, and both copies get the same result. A null id is never
    the largest unless all ids of the group are null; then all its rows stay.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def prints(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, length = fingerprints(batch.column(1), polynomials)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(value), pa.array(length), batch.column(2)],
                                          names=["doc_id", "print", "bytes", "text_sha256"])
    printed = materialize(
        map_text(rows.withColumn("text_sha256", F.sha2(F.encode("text", "UTF-8"), 256)), "text", prints,
                 "doc_id long, print long, bytes long, text_sha256 string"), "fingerprints")
    key = ["print", "bytes"]
    groups = printed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    label = F.xxhash64(*key).alias("label")
    repeated = printed.join(groups, key).select("doc_id", label).distinct()
    pieces = map_text(rows.join(repeated, "doc_id").select("label", "text"), "text", _pieces,
                      "label long, number long, piece binary")
    collided = materialize(
        pieces.groupBy("label", "number").agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
        .where("low != high").select("label").distinct(), "collisions")
    # Only texts whose fingerprints collide are told apart by their digest too.
    exact = (printed.withColumn("label", label).join(collided.withColumn("hit", F.lit(True)), "label", "left")
             .withColumn("digest", F.when(F.col("hit"), F.col("text_sha256")).otherwise("")))
    key = [*key, "digest"]
    # Written out so that the join deals both sides anew and can split a group of very many copies.
    keepers = materialize(exact.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "keepers")
    return exact.join(keepers, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
