"""Link documents whose word shingles overlap, by a prefix-filtered similarity join.

Two sets can only be similar enough if they share one of the rarest shingles of
each (their prefixes). So documents are joined on prefix shingles alone. Pairs
whose sizes, or whose places of the shared shingle, rule out the similarity are
dropped, and so are pairs whose other shingles are spread too differently over
the range of hashes. The rest are verified once on the whole sets.

Documents with equal sets stand for each other, so copies are never paired.
Within a group of near copies most links follow from links to one member:
candidates are first tried against one document for each shingle, and only
documents that are still in different groups are compared further. No link
between groups is lost by this, only links inside a group already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.storage import materialize
from eventlens.llm.text import map_text, mix, row_of, shingle_sets

WORDS = 5
PERCENT = 75
# Sets that hold a shingle before it counts as common.
COMMON = 3
# How common shingles are is looked up in a table of two to this power of slots, two bytes
# each, which is sent to all tasks; at most this many shingles are entered.
SLOT_BITS = 24
LISTED = 1 << 22
# The postings of a shingle that this many sets hold are dealt over tasks.
HOT = 1 << 14
# Shingles that one task counts or looks through at once, and the bytes of text for each.
BUCKET_ENTRIES = 1 << 18
SHINGLE_BYTES = 6
# Slots that tell which documents take part in a comparison; sent to all tasks.
SLOTS = 4_194_301
# Sets are told apart early by how many shingles they have in each range of hashes.
# The number of ranges is a power of two that leaves about this many in one.
RANGE_SHINGLES = 3


def _prints(shingles: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two fingerprints of each row's set: sums of hashes, in which order plays no part."""
    out = []
    for salt in (1, 2):
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(salt)), dtype=np.uint64)])
        out.append(mix(running[at[1:]] - running[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64))
    return out[0], out[1]


def _shapes(shingles: np.ndarray, at: np.ndarray) -> list[bytes]:
    """How many of each row's shingles fall into each range of hashes, a byte a range.

    Hashes are spread evenly, so a range never comes near 256 of them.
    """
    bits = np.maximum(np.round(np.log2(np.maximum(np.diff(at), 1) / RANGE_SHINGLES)), 4).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(1 << bits)])
    row = row_of(at)
    place = begin[row] + (shingles >> (64 - bits[row]).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(place, minlength=begin[-1]).astype(np.uint8)
    return [counts[i:j].tobytes() for i, j in zip(begin[:-1], begin[1:], strict=True)]


def least_difference(one: bytes, two: bytes) -> int:
    """The number of shingles that two sets of these shapes at least do not share."""
    a, b = np.frombuffer(one, np.uint8).astype(np.int64), np.frombuffer(two, np.uint8).astype(np.int64)
    ranges = min(len(a), len(b))
    return int(np.abs(a.reshape(ranges, -1).sum(axis=1) - b.reshape(ranges, -1).sum(axis=1)).sum())


def _packed(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with the bytes of all its values."""
    order = np.argsort(bucket, kind="stable")
    found, start = np.unique(bucket[order], return_index=True)
    stop = [*start[1:], len(order)]
    values = [[x[i:j].tobytes() for i, j in zip(start, stop, strict=True)] for x in (c[order] for c in columns.values())]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), *(pa.array(v, pa.binary()) for v in values)], names=["bucket", *columns])


def _unpacked(group: pa.Table, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(group.column(name).to_pylist()), kind) for name, kind in kinds.items()]


def _first_of_equal(own: np.ndarray) -> np.ndarray:
    """Which sets come first among equal ones of a batch; the others count for nothing."""
    first = np.zeros(len(own), bool)
    first[np.unique(own, return_index=True)[1]] = True
    return first


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """The size, fingerprints and shape of each document's set."""
    def summarise(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, at = shingle_sets(batch.column(1), words)
        first, second = _prints(shingles, at)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(at)), pa.array(first), pa.array(second), pa.array(_shapes(shingles, at), pa.binary())],
            names=["doc_id", "size", "set", "check", "shape"])
    return map_text(docs, "text", summarise, "doc_id long, size long, set long, check long, shape binary")


def _level(times: np.ndarray) -> np.ndarray:
    """Counts as 16-bit numbers in the same order: exact up to 2048, then to a thousandth."""
    return (times * 2.0 ** -14).astype(np.float16).view(np.uint16)


def _levels(docs: DataFrame, words: int) -> np.ndarray:
    """How common shingles are: for each slot, the level of the most common shingle whose hash begins with its number.

    All shingles are counted, each by its own part of their hashes. Most are in one set or two; only common
    ones are entered. If there are too many, the least common are left out, which makes prefixes less rare but loses no link.
    A rare shingle that shares its slot with a common one just moves back in the order of every set.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (text_bytes // SHINGLE_BYTES // BUCKET_ENTRIES).bit_length()

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, at = shingle_sets(batch.column(0), words)
        kept = _first_of_equal(_prints(shingles, at)[0])[row_of(at)]
        values, times = np.unique(shingles[kept] >> np.uint64(32 - bits), return_counts=True)
        return _packed((values >> np.uint64(32)).astype(np.int64), value=values.astype(np.uint32), times=times.astype(np.int32))

    def add_up(group: pa.Table) -> pa.Table:
        value, times = _unpacked(group, value=np.uint32, times=np.int32)
        order = np.argsort(value)
        value = value[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        total = np.add.reduceat(times[order], first, dtype=np.int64)
        common = total >= COMMON
        slot = (group.column("bucket")[0].as_py() << 32 | value[first[common]]) >> (32 + bits - SLOT_BITS)
        return pa.table({"slot": slot.astype(np.int32), "times": total[common]})

    counted = map_text(docs.select("text"), "text", count, "bucket long, value binary, times binary")
    common = materialize(counted.groupBy("bucket").applyInArrow(add_up, "slot int, times long"), "common-shingles")
    entries = common.groupBy(F.floor(F.log2("times")).alias("power")).agg(F.count("*").alias("n")).collect()
    least = next(k for k in range(65) if sum(r.n for r in entries if r.power >= k) <= LISTED)
    listed = common.where(F.col("times") >= 2 ** least).toArrow()
    levels = np.zeros(1 << SLOT_BITS, np.uint16)
    np.maximum.at(levels, listed.column("slot").to_numpy(), _level(listed.column("times").to_numpy()))
    return levels


def _prefixes(docs: DataFrame, levels: np.ndarray, total: int, words: int, percent: int) -> DataFrame:
    """Prefix shingles that more than one set may hold: ``shingle``, ``set``, ``size``, ``place``.

    Most prefix shingles occur once and can link nothing. They are sent by hash,
    packed, to buckets of bounded size in which only repeated ones survive.
    Very common shingles need no such look and are dealt out evenly instead, so no
    bucket gets all occurrences of one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    buckets = max(1, total // 4 // BUCKET_ENTRIES)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, at = shingle_sets(batch.column(0), words)
        own, _ = _prints(shingles, at)
        size, row = np.diff(at), row_of(at)
        level = shared.value[(shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
        # Rarest first: a document's shingles by how common they are, then by hash.
        order = np.lexsort((level, row))
        shingles, level = shingles[order], level[order]
        place = np.arange(len(row)) - at[:-1][row]
        keep = _first_of_equal(own)[row] & (place < (size - -(-size * percent // 100) + 1)[row])
        shingles, level, place, row = shingles[keep], level[keep], place[keep], row[keep]
        hot = level >= _level(np.array(HOT))
        spread = mix(np.where(hot, own[row].view(np.uint64), shingles)) % np.uint64(buckets)
        return _packed(spread.astype(np.int64) + np.where(hot, buckets, 0), shingle=shingles, set=own[row],
                       size=size[row].astype(np.int32), place=place.astype(np.int32))

    def repeated(group: pa.Table) -> pa.Table:
        shingle, own, size, place = _unpacked(group, shingle=np.int64, set=np.int64, size=np.int32, place=np.int32)
        if group.column("bucket")[0].as_py() < buckets:
            order = np.argsort(shingle)
            same = shingle[order[1:]] == shingle[order[:-1]]
            order = order[np.append(same, False) | np.insert(same, 0, False)]
            shingle, own, size, place = shingle[order], own[order], size[order], place[order]
        return pa.table({"shingle": shingle, "set": own, "size": size.astype(np.int64), "place": place.astype(np.int64)})

    packed = map_text(docs.select("text"), "text", cut, "bucket long, shingle binary, set binary, size binary, place binary")
    return packed.groupBy("bucket").applyInArrow(repeated, "shingle long, set long, size long, place long")


def _may_match(x: str, y: str, percent: int) -> Column:
    """Whether sizes and the places of a shared shingle leave the similarity possible."""
    size_x, size_y = F.col(f"{x}.size"), F.col(f"{y}.size")
    overlap = F.least(size_x - F.col(f"{x}.place"), size_y - F.col(f"{y}.place"))
    return ((F.least(size_x, size_y) * 100 >= F.greatest(size_x, size_y) * percent)
            & (overlap * (100 + percent) >= (size_x + size_y) * percent))


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``percent`` or more."""
    needed = -(-(len(one) + len(two)) * percent // (100 + percent))
    both = np.concatenate([one, two])
    both.sort()
    return int((both[1:] == both[:-1]).sum()) >= needed


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of sets that are similar, as links ``a``, ``b`` between their documents."""
    def compare_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("sizes").to_numpy()
            most = sizes - 2 * -(-sizes * percent // (100 + percent))
            least = [least_difference(p, q) for p, q in zip(*(batch.column(c).to_pylist() for c in ("shape_x", "shape_y")), strict=True)]
            yield batch.select(["x", "y"]).filter(pa.array(np.array(least, np.int64) <= most))
    known = [classes.select(F.col("set").alias(c), F.col("shape").alias(f"shape_{c}"), F.col("size").alias(f"size_{c}")) for c in "xy"]
    shaped = pairs.distinct().join(known[0], "x").join(known[1], "y").withColumn("sizes", F.col("size_x") + F.col("size_y"))
    pairs = materialize(shaped.select("x", "y", "shape_x", "shape_y", "sizes").mapInArrow(compare_shapes, "x long, y long"), "candidates")
    needed = materialize(pairs.select(F.explode(F.array("x", "y")).alias("set")).distinct().join(classes.select("set", "first_id"), "set")
                         .select("set", F.col("first_id").alias("doc_id")), "candidate-documents")
    # A small table of slots spares most other documents the work; the join below is exact.
    slots = np.zeros(SLOTS, bool)
    slots[needed.select(F.pmod("doc_id", F.lit(SLOTS)).alias("slot")).distinct().toPandas().slot.to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(shared.value[batch.column("doc_id").to_numpy() % SLOTS]))
        shingles, at = shingle_sets(batch.column("text"), words)
        packed = [shingles[i:j].tobytes() for i, j in zip(at[:-1], at[1:], strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(_prints(shingles, at)[0]), pa.array(packed, pa.binary())],
            names=["doc_id", "set", "shingles"])
    held = materialize(map_text(docs, "text", sets, "doc_id long, set long, shingles binary")
                       .join(needed, ["doc_id", "set"]), "shingle-sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (batch.column(c).to_pylist() for c in ("one", "two"))
            yield batch.select(["a", "b"]).filter(pa.array(
                [similar(np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64), percent) for p, q in zip(one, two, strict=True)],
                pa.bool_()))
    side = lambda name, doc, own: held.select(F.col("set").alias(name), F.col("doc_id").alias(doc), F.col("shingles").alias(own))
    joined = pairs.join(side("x", "a", "one"), "x").join(side("y", "b", "two"), "y").select("a", "b", "one", "two")
    return materialize(joined.mapInArrow(verify, "a long, b long"), "similar")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Group documents connected by word-shingle similarities of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id that
    links reach) for each row of ``docs``; other columns are ignored. A text
    with fewer than ``words`` words has its whole sequence as its one shingle. A
    null text, or one without words, has none and is linked with nothing, as is
    a row whose id is null (its component is null). Rows that repeat an id
    belong to one document.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sized = materialize(_summaries(rows, words), "shingle-summaries")
    total = sized.agg(F.sum("size")).first()[0] or 0
    linkable = rows.where("doc_id is not null")
    postings = materialize(_prefixes(linkable, _levels(linkable, words), total, words, percent).distinct(), "prefixes")
    classes = materialize(sized.where("size > 0 and doc_id is not null").groupBy("set", "check")
                          .agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("shape").alias("shape")), "equal-sets")

    # First try every set against one other for each shingle that they share.
    heads = postings.groupBy("shingle").agg(F.min(F.struct("place", "set", "size")).alias("head"))
    tried = (postings.alias("p").join(heads.select("shingle", "head.*").alias("h"), "shingle")
             .where((F.col("p.set") != F.col("h.set")) & _may_match("p", "h", percent))
             .select(F.least("p.set", "h.set").alias("x"), F.greatest("p.set", "h.set").alias("y")))
    links = _verified(tried, linkable, classes, words, percent)
    groups = connected_components(links)

    # Then compare what is still apart. For each shingle, sets outside the
    # largest group that holds it meet all others; inside a group nothing is left to find.
    placed = (classes.join(groups, classes.first_id == groups.id, "left")
              .select("set", F.coalesce("component", "first_id").alias("group")))
    grouped = materialize(postings.join(placed, "set"), "grouped-prefixes")
    largest = (grouped.groupBy("shingle", "group").agg(F.count("*").alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", F.col("top.group").alias("largest")))
    apart = grouped.join(largest, "shingle")
    rest = (apart.where("group != largest").alias("p").join(apart.alias("q"), "shingle")
            .where((F.col("p.group") != F.col("q.group")) & _may_match("p", "q", percent))
            .select(F.least("p.set", "q.set").alias("x"), F.greatest("p.set", "q.set").alias("y")))
    more = _verified(rest, linkable, classes, words, percent)
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    found = (classes.join(groups, classes.first_id == groups.id, "left")
             .select("set", "check", F.coalesce("component", "first_id").alias("component")))
    return (sized.drop("shape").join(found, ["set", "check"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))
