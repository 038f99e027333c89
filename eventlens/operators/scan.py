"""Ordered scans per key that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one
task. When one user, ad or account holds a large share of the data that task
becomes the job. The operators here split each key's timeline into
*chunks* (for example one hour of event time, or a range of arrival
offsets), run the window per ``(key, chunk)``, and stitch chunks together
with a small per-chunk summary:

* ``running_aggregate``: running sum or max. Per-chunk totals (a partial
  aggregate, one row per key and chunk) give each chunk an offset through a
  window over chunks, joined back.
* ``with_previous``: the fields of the ``k`` preceding rows. Each chunk's last
  ``k`` rows form a tail (``k`` rows per chunk); a row near the start of a
  chunk reads its predecessors from the tails of the chunks before it.

Both summaries have one row per key and chunk. They are small next to the data
where a key has many rows in a chunk, and adaptive execution broadcasts them
when their measured size allows. With ``chunk=None`` the operators use a plain
window, which costs a single shuffle. ``split_by_size`` tells the keys that fit
in one task from those that need chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}
# Most rows of one key that a task takes whole; a quarter of what a task holds.
KEY_ROWS = 1 << 18


def split_by_size(df: DataFrame, key: str, rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of the keys that have at most ``KEY_ROWS`` rows, and rows of all larger keys.

    A larger key comes at most once in ``KEY_ROWS`` rows, so the list of them stays small.
    When there is none, adaptive execution leaves out what is done with the second part.
    ``rows`` is the number of all rows, if known; no key of a small table needs to be looked for.
    """
    if rows is not None and rows <= KEY_ROWS:
        return df, df.limit(0)
    larger = F.broadcast(df.groupBy(key).count().where(F.col("count") > KEY_ROWS).select(key))
    return df.join(larger, key, "left_anti"), df.join(larger, key, "left_semi")


def _combine(how: str, offset: Column, local: Column) -> Column:
    if how == "sum":
        return F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "max":
        return F.greatest(offset, local)
    return F.least(offset, local)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str],
                      value: Column, out: str, how: str = "sum",
                      inclusive: bool = True,
                      chunk: Column | None = None,
                      totals_of: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = running ``how`` of ``value`` per key in ``order``.

    ``inclusive=False`` aggregates only the rows strictly before the current
    one (NULL, or 0 for sums, when there are none). ``chunk`` must be
    non-decreasing along ``order`` within a key (for example a time bucket
    when ordering by time). ``totals_of`` optionally gives the rows to total
    per chunk, where these are cheaper to read than ``df`` is to compute twice.
    """
    agg = _AGGS[how]
    end = 0 if inclusive else -1
    df = df.withColumn("_v", value)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        res = agg("_v").over(w)
        if how == "sum":
            res = F.coalesce(res, F.lit(0))
        return df.withColumn(out, res).drop("_v")
    df = df.withColumn("_chunk", chunk)
    local_w = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
                     .rowsBetween(Window.unboundedPreceding, end))
    source = df if totals_of is None else totals_of.withColumns({"_v": value, "_chunk": chunk})
    totals = source.groupBy(*keys, "_chunk").agg(agg("_v").alias("_tot"))
    chunk_w = (Window.partitionBy(*keys).orderBy("_chunk")
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_chunk", agg("_tot").over(chunk_w).alias("_off"))
    local = df.withColumn("_loc", agg("_v").over(local_w))
    joined = local.join(offsets, [*keys, "_chunk"], "left")
    return (joined.withColumn(out, _combine(how, F.col("_off"), F.col("_loc")))
                  .drop("_v", "_chunk", "_loc", "_off"))


def with_previous(df: DataFrame, keys: list[str], order: list[str],
                  fields: list[str], k: int,
                  chunk: Column | None = None) -> DataFrame:
    """Add ``prev{j}_{field}`` for j = 1..k: the j-th preceding row per key.

    Columns are NULL where fewer than ``j`` rows precede. ``order`` must be a
    total order within a key (end it in a unique column such as ``seq``).
    """
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        for j in range(1, k + 1):
            for f in fields:
                df = df.withColumn(f"prev{j}_{f}", F.lag(f, j).over(w))
        return df
    df = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    wall = Window.partitionBy(*keys, "_chunk")
    df = (df.withColumn("_pos", F.row_number().over(w))
            .withColumn("_size", F.count(F.lit(1)).over(wall)))
    for j in range(1, k + 1):
        for f in fields:
            df = df.withColumn(f"_lag{j}_{f}", F.lag(f, j).over(w))
    # Tails: the last k rows of each chunk, in order, as one small array.
    row = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                   *[F.col(f).alias(f"f_{f}") for f in fields])
    tails = (df.where(F.col("_pos") > F.col("_size") - F.lit(k))
               .groupBy(*keys, "_chunk")
               .agg(F.array_sort(F.collect_list(row)).alias("_tail")))
    chunk_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-k, -1)
    halos = tails.select(
        *keys, "_chunk",
        F.array_sort(F.flatten(F.collect_list("_tail").over(chunk_w))).alias("_halo"))
    df = df.join(halos, [*keys, "_chunk"], "left")
    h = F.coalesce(F.size("_halo"), F.lit(0))
    for j in range(1, k + 1):
        # Row at position pos: its j-th predecessor is in the chunk when
        # j < pos, else the (j - pos + 1)-th last halo row.
        idx = h - (F.lit(j) - F.col("_pos"))
        for f in fields:
            from_halo = F.when(idx >= 1, F.element_at("_halo", idx.cast("int"))[f"f_{f}"])
            df = df.withColumn(
                f"prev{j}_{f}",
                F.when(F.col("_pos") > j, F.col(f"_lag{j}_{f}")).otherwise(from_halo))
    drop = ["_chunk", "_pos", "_size", "_halo"] + [
        f"_lag{j}_{f}" for j in range(1, k + 1) for f in fields]
    return df.drop(*drop)


def time_chunk(epoch_s: str = "epoch_s", seconds: int = 3600) -> Column:
    """Chunk id from an epoch-seconds column, for ``chunk=`` above."""
    return F.floor(F.col(epoch_s) / F.lit(seconds)).cast("long")
