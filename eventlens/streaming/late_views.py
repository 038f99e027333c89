"""How many page views a live hot-items count loses because they come too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import first_window_end, pane_of
from eventlens.plans import shop
from eventlens.plans.replays import dropped_views, last_closed_end
from eventlens.streaming.arrivals import ArrivalLog


class LateViews(ArrivalLog):
    """Counts views that arrive after a window has closed, by item and window and for each run.

    ``runs()`` adds two counts: ``late``, the views that missed a window, and ``dropped``, the
    windows that they missed. The latter adds up to the same total as the table of ``dropped``.
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        view = F.col("behavior").eqNullSafe(shop.VIEW)
        last = F.least(pane_of(F.col("epoch_s"), shop.FIVE_MIN) + shop.HOUR, last_closed_end())
        missed = (last - first_window_end(F.col("epoch_s"), shop.FIVE_MIN)) / shop.FIVE_MIN + 1
        missed = F.when(view & F.col("stream_time").isNotNull(), F.greatest(missed, F.lit(0))).otherwise(0)
        super().__init__(spark, "shop_events", work_dir, lambda rows: dropped_views(rows.where(view)), {"late": missed > 0, "dropped": missed})

    def dropped(self) -> DataFrame:
        """Views dropped so far: ``window_end``, ``item_id`` and ``dropped``."""
        counts = self.spark.read.parquet(self.tables)
        return counts.groupBy("window_end", "item_id").agg(F.sum("dropped").alias("dropped"))
