"""Sliding and tumbling window counts over integer event times.

Windows are ``[end - size, end)`` with ``end`` on every multiple of ``slide``
since the epoch, so an event at time ``t`` lies in the windows whose end is
in ``(t, t + size]``. Times are integers (seconds or milliseconds); callers
turn ends into timestamps at the very end.

Spark's ``F.window`` expands every event into ``size / slide`` rows before
aggregating. That is fine for 12 windows per event and hopeless for 17,280.
Here events are first reduced to *panes* (one count per key and slide-sized
bucket, with map-side partial aggregation, which also absorbs hot keys),
and panes are spread over their windows in one of two ways:

* few windows per pane: explode each pane into its window ends and sum;
* many windows per pane: emit ``+n`` where a pane enters the window range and
  ``-n`` where it leaves, take a running sum per key in time order and
  explode only the stretches where the running count is positive.

The second method follows Li et al., "No Pane, No Gain" (SIGMOD Record
2005). Its cost grows with the output, not with ``events x windows``; the
running sum sees one row per key and change point, whose number is bounded
by the time span divided by ``slide`` whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.sources.tables import deal

# Up to this many windows per pane the explode method is used.
EXPAND_LIMIT = 64
# Slides per chunk of a key's timeline in the running count.
CHUNK_SLIDES = 720


def pane_of(t: Column, slide: int) -> Column:
    """Start of the slide-sized bucket holding ``t``."""
    return F.floor(t / F.lit(slide)).cast("long") * F.lit(slide)


def first_window_end(t: Column, slide: int) -> Column:
    """Smallest window end strictly after ``t``."""
    return pane_of(t, slide) + F.lit(slide)


def window_end_ranges(df: DataFrame, time_col: str, size: int, slide: int,
                      open_after: Column | None = None) -> DataFrame:
    """Add ``_first_end``/``_last_end``: the window ends that count a row.

    ``open_after`` optionally gives, per row, a time that a window end must
    exceed for the row to count in it (windows that had already closed when
    the row arrived). Rows left with no window are removed.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    t = F.col(time_col)
    first = first_window_end(t, slide)
    if open_after is not None:
        first = F.greatest(first, first_window_end(open_after, slide))
    last = pane_of(t, slide) + F.lit(size)
    out = df.withColumn("_first_end", first).withColumn("_last_end", last)
    if open_after is not None:
        out = out.where(F.col("_first_end") <= F.col("_last_end"))
    return out


def count_over_ranges(df: DataFrame, keys: list[str], size: int, slide: int,
                      weight: str | None = None,
                      out: str = "cnt", rows: int = 0) -> DataFrame:
    """Sum weights per key and window end from rows carrying end ranges.

    Input rows have ``_first_end``/``_last_end`` (see ``window_end_ranges``).
    Returns ``keys + [window_end, out]`` with ``window_end`` an integer time,
    one row per key and window end whose sum is positive.

    ``rows`` is the most rows that ``df`` can have, given when it has many keys. Panes that are exploded
    are then first dealt by key, so that a task holds about ``TASK_ROWS`` windows however many there are.
    """
    w = F.col(weight) if weight else F.lit(1).cast("long")
    ranges = (df.groupBy(*keys, "_first_end", "_last_end")
                .agg(F.sum(w).alias("_n")))
    if size // slide <= EXPAND_LIMIT:
        ranges = deal(ranges, rows * (size // slide), *keys)
        spread = ranges.select(
            *keys, F.explode(F.sequence("_first_end", "_last_end",
                                        F.lit(slide).cast("long"))).alias("window_end"),
            "_n")
        return (spread.groupBy(*keys, "window_end")
                      .agg(F.sum("_n").alias(out))
                      .where(F.col(out) > 0))
    return _running_delta_counts(ranges, keys, slide, out)


def _running_delta_counts(ranges: DataFrame, keys: list[str], slide: int,
                          out: str, chunk_slides: int = CHUNK_SLIDES) -> DataFrame:
    """Running count per key over change points, spread over window ends.

    Each key's timeline is cut into chunks of ``chunk_slides`` slides, so no
    task holds a whole key, nor, for totals without keys, the whole timeline.
    One small row per chunk carries the count and the next change point over
    from chunk to chunk.
    """
    enter = ranges.select(*keys, F.col("_first_end").alias("_t"), F.col("_n").alias("_d"))
    leave = ranges.select(*keys, (F.col("_last_end") + F.lit(slide)).alias("_t"),
                          (-F.col("_n")).alias("_d"))
    deltas = (enter.unionByName(leave)
                   .groupBy(*keys, "_t").agg(F.sum("_d").alias("_d"))
                   .where(F.col("_d") != 0))
    # Keys travel as one struct: it is never NULL, and structs with equal
    # (also NULL) fields join, so a NULL key value keeps its own group.
    deltas = deltas.select(F.struct(*keys).alias("_k"), "_t", "_d")
    chunk = F.floor(F.col("_t") / F.lit(slide * chunk_slides)).cast("long")
    deltas = deltas.withColumn("_chunk", chunk)
    inside = Window.partitionBy("_k", "_chunk").orderBy("_t")
    local = deltas.withColumns({"_c": F.sum("_d").over(inside), "_next": F.lead("_t").over(inside)})
    # A chunk starts from the count that earlier ones leave and ends where the next one starts.
    chunks = Window.partitionBy("_k").orderBy("_chunk")
    edges = (deltas.groupBy("_k", "_chunk").agg(F.sum("_d").alias("_sum"), F.min("_t").alias("_first"))
             .select("_k", "_chunk", (F.sum("_sum").over(chunks) - F.col("_sum")).alias("_before"),
                     F.lead("_first").over(chunks).alias("_after")))
    run = local.join(edges, ["_k", "_chunk"]).select(
        "_k", "_t", (F.col("_c") + F.col("_before")).alias("_c"), F.coalesce("_next", "_after").alias("_next"))
    return run.where(F.col("_c") > 0).select(
        *[F.col("_k")[k].alias(k) for k in keys],
        F.explode(F.sequence("_t", F.col("_next") - F.lit(slide),
                             F.lit(slide).cast("long"))).alias("window_end"),
        F.col("_c").alias(out))


def sliding_counts(df: DataFrame, time_col: str, keys: list[str], size: int,
                   slide: int, out: str = "cnt",
                   open_after: Column | None = None, rows: int = 0) -> DataFrame:
    """Count rows per key and sliding window end (integer times); ``rows`` as in ``count_over_ranges``."""
    ranged = window_end_ranges(df, time_col, size, slide, open_after)
    return count_over_ranges(ranged, keys, size, slide, out=out, rows=rows)


def with_window_bounds(df: DataFrame, size: int, millis: bool = False,
                       end_col: str = "window_end") -> DataFrame:
    """Replace an integer ``window_end`` with ``window_start``/``window_end`` instants."""
    to_ts = F.timestamp_millis if millis else F.timestamp_seconds
    end = F.col(end_col)
    return (df.withColumn("window_start", to_ts(end - F.lit(size)))
              .withColumn(end_col, to_ts(end)))


def tumbling_start(t: Column, size: int) -> Column:
    """Start of the tumbling window of ``size`` holding ``t``."""
    return pane_of(t, size)
