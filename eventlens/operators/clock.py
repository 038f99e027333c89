"""The stream clock: how far a feed's event time had advanced on arrival.

A feed arrives in ``seq`` order. For each row, the stream time ``m`` is the
greatest event time among rows with a smaller ``seq``; it is what a
streaming job with an ascending watermark has seen when the row shows up.
Rows behind ``m`` are out of order, and windows ending at or before ``m``
had already closed when the row arrived.

``m`` is a running max over the whole feed in arrival order. It is computed
as a chunked scan: rows are grouped into ranges of ``seq`` (bounded size by
construction, so no skew), each range runs its own max, and an exclusive
running max over the per-range maxima (one row per range) gives each range
its starting clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import running_aggregate
from eventlens.operators.windows import pane_of

# Rows of arrival offsets per range; each range is one window partition.
SEQ_RANGE = 1 << 20


def with_stream_clock(df: DataFrame, time_col: str, out: str = "stream_time",
                      seq_col: str = "seq", seq_range: int = SEQ_RANGE,
                      feed: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = max ``time_col`` over rows with smaller ``seq`` (NULL for the first).

    Expects one row per ``seq`` (drop replays first). ``feed`` optionally gives
    the feed as it was read, replays included, to take the maxima of ranges from.
    """
    chunk = F.floor(F.col(seq_col) / F.lit(seq_range)).cast("long")
    return running_aggregate(df, [], [seq_col], F.col(time_col), out, how="max",
                             inclusive=False, chunk=chunk, totals_of=feed)


def late_rows(df: DataFrame, feed: DataFrame, time_col: str, slide: int, seq_col: str = "seq") -> DataFrame:
    """Rows that arrived after a window end past their time was reached, and the first arrival of each pane.

    Windows end on multiples of ``slide``. The first arrival of a pane takes the stream time there, so
    ``with_stream_clock`` puts late rows in the same pane as it does among all rows. ``feed`` is the
    feed that ``df`` comes from; it may hold replays. Few rows remain unless most are late.
    """
    pane = pane_of(F.col(time_col), slide)
    later = Window.orderBy(F.desc("_pane")).rowsBetween(Window.unboundedPreceding, -1)
    panes = (feed.groupBy(pane.alias("_pane")).agg(F.min(seq_col).alias("_opened"))
                 .withColumn("_closed", F.min("_opened").over(later)))
    # There are as many panes as the feed's time span has, however many rows arrive in it.
    return (df.withColumn("_pane", pane).join(F.broadcast(panes), "_pane")
              .where((F.col(seq_col) == F.col("_opened")) | (F.col(seq_col) > F.col("_closed")))
              .drop("_pane", "_opened", "_closed"))


def not_behind(df: DataFrame, time_col: str, delay: int = 0, strict: bool = True,
               clock: str = "stream_time") -> DataFrame:
    """Rows a stream with ``delay`` of allowed disorder accepts.

    ``strict``: late means ``time < clock - delay``; otherwise late means
    ``time <= clock - delay``. The first row (no clock) is never late.
    """
    t, m = F.col(time_col), F.col(clock) - F.lit(delay)
    late = (t < m) if strict else (t <= m)
    return df.where(F.col(clock).isNull() | ~late)
