"""Remove lines that many documents share, keeping each in one document.

A line's key is the line without white space at its ends and with A-Z lower
cased. Keys held by enough documents go into sharded minimal perfect hashes
that index two plain arrays, a 64-bit fingerprint and the document that keeps
the line. Documents look their lines up in these arrays; no table of lines is
joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.perfect_hash import PerfectHash
from eventlens.llm.storage import materialize
from eventlens.llm.text import map_text, with_columns

_BLANK = b" \t\n\x0b\x0c\r"
_NOBODY = -(1 << 63)
SHARD_KEYS = 1 << 18
# One round's arrays hold at most this many keys (about 17 bytes each).
ROUND_KEYS = 1 << 22


def _key(line: bytes, min_chars: int) -> int | None:
    """Hash of the line's key, or None where the key is too short."""
    if len(line) < min_chars:
        return None
    key = line.strip(_BLANK).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_64_intdigest(key)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def shared_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int, min_docs: int) -> DataFrame:
    """Keys found in at least ``min_docs`` rows: ``key`` and ``keeper``, the largest id."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: dict[int, list[int]] = {}
        ids = batch.column(0).to_pylist()
        for i, value in zip(ids, batch.column(1).to_pylist(), strict=True):
            i = _NOBODY if i is None else i
            for key in {_key(line, min_chars) for line in _lines(value)} - {None}:
                seen = found.setdefault(key, [0, i])
                seen[0] += 1
                seen[1] = max(seen[1], i)
        counts = np.array(list(found.values()), np.int64).reshape(-1, 2)
        keys = np.fromiter(found, np.uint64, len(found)).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(counts[:, 0]), pa.array(counts[:, 1])], names=["key", "docs", "keeper"])
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return (map_text(rows, "text", count, "key long, docs long, keeper long")
            .groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))
            .where(F.col("docs") >= min_docs).select("key", "keeper"))


def _shards(keys: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its perfect hash and the arrays that it indexes."""
    def build(table: pa.Table) -> pa.Table:
        own = table.column("key").to_numpy().view(np.uint64)
        hashed = PerfectHash.build(own)
        order = np.argsort(hashed.index(own))
        return pa.table({
            "shard": table.column("shard").slice(0, 1), "sizes": pa.array([list(hashed.sizes)], pa.list_(pa.int64())),
            "words": [hashed.words.tobytes()], "before": [hashed.before.tobytes()],
            "fingerprints": [own[order].tobytes()],
            "keepers": [table.column("keeper").to_numpy()[order].tobytes()]})
    return (keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
            .groupBy("shard").applyInArrow(build, "shard long, sizes array<long>, words binary, before binary, "
                                                  "fingerprints binary, keepers binary"))


class _Keepers:
    """Looks up which document keeps a line, over the shards of one round."""

    def __init__(self, rows: list) -> None:
        self.shards = [(PerfectHash(tuple(r.sizes), np.frombuffer(r.words, np.uint64), np.frombuffer(r.before, np.uint32)),
                        np.frombuffer(r.fingerprints, np.uint64), np.frombuffer(r.keepers, np.int64)) for r in rows]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is shared, and its keeper where it is."""
        shared, keeper = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        for hashed, fingerprints, keepers in self.shards:
            at = hashed.index(keys)
            hit = (at >= 0) & (fingerprints[at] == keys)
            shared |= hit
            keeper[hit] = keepers[at[hit]]
        return shared, keeper


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines shared by ``min_docs`` documents from all but one of them.

    Returns every row and column of ``docs`` with the shortened ``text`` plus
    ``n_lines`` (before dropping) and ``n_dropped``; columns already called so
    are replaced. A shared line stays in the document with the largest id that
    holds it, at every place there. Null and empty texts count as one empty
    line and come back as empty texts. A repeated row counts as one more
    document; a null id is smaller than any other. An empty table gives an
    empty result.

    Arrays for ``ROUND_KEYS`` keys are sent to the executors at a time. With
    more keys, the documents pass through several rounds, each written out
    before the next.
    """
    keys = materialize(shared_lines(docs, doc_id, text, min_chars, min_docs), "shared-lines")
    total = keys.count()
    shards = max(1, -(-total // SHARD_KEYS))
    rounds = max(1, -(-total // ROUND_KEYS))
    built = materialize(_shards(keys, shards), "line-arrays")
    schema = docs.drop("n_lines", "n_dropped").withColumns(
        {text: F.lit("").cast("string"), "n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    out = docs.drop("n_lines", "n_dropped")
    for turn in range(rounds):
        rows = built.where(F.col("shard") % rounds == turn).collect()
        keepers = docs.sparkSession.sparkContext.broadcast(rows)
        out = map_text(out, text, _dropper(keepers, doc_id, text, min_chars), schema)
        if turn < rounds - 1:
            out = materialize(out, "lines-dropped")
    return out


def _dropper(keepers, doc_id: str, text: str, min_chars: int):
    state: list[_Keepers] = []

    def drop(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not state:
            state.append(_Keepers(keepers.value))
        documents = [_lines(value) for value in batch.column(text).to_pylist()]
        ids = batch.column(doc_id).cast(pa.int64()).to_pylist()
        found = [(d, k, key) for d, lines in enumerate(documents) for k, line in enumerate(lines)
                 if (key := _key(line, min_chars)) is not None]
        shared, keeper = state[0].find(np.array([x[2] for x in found], np.uint64))
        before = [len(lines) for lines in documents]
        gone: dict[int, set[int]] = {}
        for at in np.flatnonzero(shared):
            d, k, _ = found[at]
            if keeper[at] != (_NOBODY if ids[d] is None else ids[d]):
                gone.setdefault(d, set()).add(k)
        for d, drop_at in gone.items():
            documents[d] = [line for k, line in enumerate(documents[d]) if k not in drop_at]
        dropped = [len(gone.get(d, ())) for d in range(len(documents))]
        if "n_lines" in batch.schema.names:  # an earlier round has counted them
            before = batch.column("n_lines").to_pylist()
            dropped = [a + b for a, b in zip(dropped, batch.column("n_dropped").to_pylist(), strict=True)]
        return with_columns(batch, {
            text: pa.array([b"\n".join(lines).decode("utf-8", "surrogatepass") for lines in documents], pa.string()),
            "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})
    return drop
