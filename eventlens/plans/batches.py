"""Shop events taken in as numbered micro-batches: daily item views kept current, and hot items by closing batch.

A row belongs to the batch that delivered it first; later deliveries are replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import local_day
from eventlens.llm.storage import materialize
from eventlens.operators.scan import running_aggregate
from eventlens.operators.windows import first_window_end, pane_of
from eventlens.plans import shop
from eventlens.session import scratch_path
from eventlens.sources.tables import events, read_events, read_table

# Batches that are caught up with at once. The table is the same for any number.
AT_ONCE = 100


def batched_events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct shop events with ``batch_id``; rows that no batch lists are left out."""
    return _with_batches(events(spark, data_dir, "shop_events", columns), data_dir)


def _with_batches(distinct: DataFrame, data_dir: str) -> DataFrame:
    listed = read_events(distinct.sparkSession, data_dir, "shop_event_batches")
    return distinct.join(listed.groupBy("seq").agg(F.min("batch_id").alias("batch_id")), "seq")


def _counted(rows: DataFrame) -> DataFrame:
    """The views that each batch adds to a day and item."""
    return (rows.where(F.col("behavior") == shop.VIEW).groupBy(local_day("epoch_s").alias("day"), "batch_id", "item_id")
            .agg(F.count("*").alias("views")))


class ItemViewTable:
    """A stored table of the views of each item on each business day.

    A batch stores how many views it adds to a day and item, in partitions of its own. Applying it again
    replaces them by the same rows, and reading adds all batches up. So a batch may be repeated after
    a failure, late views correct earlier days, and what is stored is never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.dir = spark, path.rstrip("/")
        spark.createDataFrame([], "through bigint").write.mode("ignore").parquet(f"{self.dir}/applied")
        (spark.createDataFrame([], "item_id bigint, views bigint, day date, batch_id bigint")
         .write.mode("ignore").partitionBy("day", "batch_id").parquet(f"{self.dir}/views"))

    def apply(self, rows: DataFrame) -> None:
        """Add the views of one or more whole batches; ``rows`` are distinct events with their ``batch_id``."""
        self._store(_counted(rows))

    def _store(self, views: DataFrame) -> None:
        (views.select("item_id", "views", "day", "batch_id").repartition("day", "batch_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{self.dir}/views"))

    def catch_up(self, rows: DataFrame, at_once: int = AT_ONCE) -> None:
        """Apply all batches after the last one applied, in rising order, also after a stop.

        Their views are counted once, for all of them, before the first is applied.
        """
        done = self.spark.read.schema("through bigint").parquet(f"{self.dir}/applied").agg(F.max("through")).first()[0]
        waiting = rows if done is None else rows.where(F.col("batch_id") > done)
        views = materialize(_counted(waiting), "waiting-views")
        ids = [r.batch_id for r in views.select("batch_id").distinct().orderBy("batch_id").collect()]
        for k in range(0, len(ids), at_once):
            part = ids[k:k + at_once]
            self._store(views.where(F.col("batch_id").between(part[0], part[-1])))
            self.spark.createDataFrame([(part[-1],)], "through bigint").write.mode("append").parquet(f"{self.dir}/applied")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema("item_id bigint, views bigint, day date, batch_id bigint").parquet(f"{self.dir}/views")

    def current(self) -> DataFrame:
        """One row per ``day`` and ``item_id``: its ``views``, and the first and last batch that had any."""
        return self._stored().groupBy("day", "item_id").agg(
            F.sum("views").alias("views"), F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"))

    def changes(self) -> DataFrame:
        """How many rows of the table each batch ``inserted`` and ``updated``; batches without views are not listed."""
        first = self.current().select("day", "item_id", "first_batch_id")
        new = F.col("batch_id") == F.col("first_batch_id")
        return self._stored().join(first, ["day", "item_id"]).groupBy("batch_id").agg(
            F.count_if(new).alias("inserted"), F.count_if(~new).alias("updated"))


def item_views_upsert_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring the table of daily item views at ``path`` up to date, by default a new one, and return it."""
    table = ItemViewTable(spark, path or scratch_path(spark, "item-views"))
    # Only views matter here. Without their text column, replays are dropped by hashing and not by sorting.
    views = shop.page_views(read_events(spark, data_dir, "shop_events"), ["item_id", "epoch_s"])
    table.catch_up(_with_batches(views.withColumn("behavior", F.lit(shop.VIEW)), data_dir))
    return table.current()


def hot_items_by_batch(spark: SparkSession, data_dir: str, top: int = shop.TOP) -> DataFrame:
    """The most viewed items of each window, with the batch that closed it (null: the end of the input).

    A batch closes the windows that end at or before the greatest event time so far. All of its own
    views still count in them; later ones do not.
    """
    rows = batched_events(spark, data_dir, ["item_id", "behavior", "epoch_s"])
    batches = rows.groupBy("batch_id").agg(F.min("epoch_s").alias("low"), F.max("epoch_s").alias("high"))
    clock = running_aggregate(batches, [], ["batch_id"], F.col("high"), "before", how="max", inclusive=False,
                              chunk=F.shiftright("batch_id", 20))
    views = rows.where(F.col("behavior") == shop.VIEW).join(clock.select("batch_id", "before"), "batch_id").drop("batch_id")
    counts = shop.view_counts(views, "item_id", open_after=F.col("before"), rows=read_table(spark, data_dir, "shop_events").count())
    ranked = shop.rank_windows(counts, "item_id", top)
    first, last = first_window_end(F.coalesce("before", "low"), shop.FIVE_MIN), pane_of(F.col("high"), shop.FIVE_MIN)
    ends = F.when(first <= last, F.sequence(first, last, F.lit(shop.FIVE_MIN).cast("long")))
    closed = clock.select("batch_id", F.explode(ends).alias("end")).select("batch_id", F.timestamp_seconds("end").alias("window_end"))
    return ranked.join(closed, "window_end", "left")


_BATCHED_SQL = """
WITH f AS (SELECT seq, min(batch_id) AS batch_id FROM shop_event_batches GROUP BY seq),
e AS (SELECT * FROM (SELECT DISTINCT * FROM shop_events) JOIN f USING (seq))
"""

ITEM_VIEWS_UPSERT_SQL = _BATCHED_SQL + """
SELECT CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day, item_id, count(*) AS views,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM e WHERE behavior = 'pv' GROUP BY ALL
"""

HOT_ITEMS_BY_BATCH_SQL = _BATCHED_SQL + """
, b AS (SELECT batch_id, max(epoch_s) AS high FROM e GROUP BY batch_id),
c AS (
    SELECT batch_id, max(high) OVER (ORDER BY batch_id) AS m,
           max(high) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM b
),
win AS (
    SELECT (epoch_s // 300 + k) * 300 AS end_s, item_id, before FROM e JOIN c USING (batch_id), range(1, 13) t(k) WHERE behavior = 'pv'
),
n AS (SELECT end_s, item_id, count(*) AS cnt FROM win WHERE before IS NULL OR end_s > before GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id)::INT AS rank FROM n)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank, item_id, cnt, (SELECT min(batch_id) FROM c WHERE m >= end_s) AS batch_id
FROM r WHERE rank <= 5
"""
