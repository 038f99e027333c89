"""Site traffic: hourly page views and unique visitors, daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import local_day
from eventlens.operators.windows import tumbling_start
from eventlens.plans.shop import VIEW, page_views
from eventlens.sources.tables import read_events, read_table

HOUR = 3600
# Size of the distinct-count sketch as a power of 2. It counts small groups
# exactly and keeps a 5% error bound many standard deviations away for others.
SKETCH_BITS = 14


def _hourly(df: DataFrame, value: str) -> DataFrame:
    start = tumbling_start(F.col("epoch_s"), HOUR)
    return df.withColumn("_h", start)


def _hour_bounds(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(F.timestamp_seconds("_h").alias("window_start"),
                     F.timestamp_seconds(F.col("_h") + F.lit(HOUR)).alias("window_end"), *cols)


def hourly_page_views(views: DataFrame) -> DataFrame:
    """``pv`` per tumbling UTC hour from distinct view rows."""
    return _hour_bounds(_hourly(views, "epoch_s").groupBy("_h").agg(F.count(F.lit(1)).alias("pv")), "pv")


def hourly_unique_visitors(views: DataFrame) -> DataFrame:
    """``uv`` = distinct users per tumbling UTC hour.

    Copies of a row carry the same user, so replays need not be removed
    first: a (hour, user) pre-aggregation both removes them and shrinks the
    data before the count.
    """
    pairs = _hourly(views, "epoch_s").select("_h", "user_id").distinct()
    return _hour_bounds(pairs.groupBy("_h").agg(F.count(F.lit(1)).alias("uv")), "uv")


def page_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC hour, repeats included, replays once."""
    views = page_views(read_events(spark, data_dir, "shop_events"), ["epoch_s"])
    return hourly_page_views(views)


def _raw_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "shop_events")
            .where(F.col("behavior") == VIEW).select("user_id", "epoch_s"))


def unique_visitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewing users per UTC hour."""
    return hourly_unique_visitors(_raw_views(spark, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str,
                           sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Hourly unique visitors from a HyperLogLog sketch.

    Each task builds a sketch per hour and only sketches are shuffled, so
    the cost does not depend on how many distinct users an hour has.
    """
    hourly = _hourly(_raw_views(spark, data_dir), "epoch_s")
    est = hourly.groupBy("_h").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).cast("double").alias("uv_estimate"))
    return _hour_bounds(est, "uv_estimate")


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC+8 day: page views, unique visitors and the most viewed item."""
    views = (page_views(read_events(spark, data_dir, "shop_events"),
                        ["user_id", "item_id", "epoch_s"])
             .withColumn("day", local_day("epoch_s")))
    per_item = views.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("n"))
    top = per_item.groupBy("day").agg(
        F.sum("n").alias("pv"),
        F.max(F.struct(F.col("n"), (-F.col("item_id")).alias("neg_id"))).alias("_top"))
    uv = (views.select("day", "user_id").distinct()
               .groupBy("day").agg(F.count(F.lit(1)).alias("uv")))
    return (top.join(uv, "day")
               .select("day", F.col("pv").cast("long"), "uv",
                       (-F.col("_top.neg_id")).alias("top_item_id"),
                       F.col("_top.n").alias("top_item_views")))


def approx_hot_items_daily(spark: SparkSession, data_dir: str,
                           share: float = 0.01) -> DataFrame:
    """Per UTC+8 day, items holding at least ``share`` of the day's views.

    Counts per (day, item) are exact: they are a partial aggregate combined
    map-side, so a hot item costs one row per task, and the day totals are
    one row per day. The estimate therefore has no error, which is inside
    any stated bound, and the threshold ``share`` includes every item at or
    above it and excludes all below.
    """
    views = (page_views(read_events(spark, data_dir, "shop_events"), ["item_id", "epoch_s"])
             .withColumn("day", local_day("epoch_s")))
    per_item = views.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("est_views"))
    totals = per_item.groupBy("day").agg(F.sum("est_views").alias("_n"))
    return (per_item.join(totals, "day")
                    .where(F.col("est_views") >= F.col("_n") * F.lit(share))
                    .select("day", "item_id", "est_views"))


# Reference SQL (DuckDB) for the traffic queries.
PAGE_VIEWS_SQL = """
SELECT make_timestamp(h * 3600000000) AS window_start,
       make_timestamp((h + 1) * 3600000000) AS window_end, count(*) AS pv
FROM (SELECT DISTINCT seq, epoch_s // 3600 AS h FROM shop_events WHERE behavior = 'pv')
GROUP BY h
"""

UNIQUE_VISITORS_SQL = """
SELECT make_timestamp(h * 3600000000) AS window_start,
       make_timestamp((h + 1) * 3600000000) AS window_end, count(DISTINCT user_id) AS uv
FROM (SELECT user_id, epoch_s // 3600 AS h FROM shop_events WHERE behavior = 'pv')
GROUP BY h
"""

DAILY_TRAFFIC_SQL = """
WITH views AS (
    SELECT DISTINCT seq, user_id, item_id,
           CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
    FROM shop_events WHERE behavior = 'pv'
), per_item AS (
    SELECT day, item_id, count(*) AS n,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, item_id) AS r
    FROM views GROUP BY day, item_id
)
SELECT v.day, count(*) AS pv, count(DISTINCT user_id) AS uv,
       any_value(p.item_id) AS top_item_id, any_value(p.n) AS top_item_views
FROM views v JOIN per_item p ON p.day = v.day AND p.r = 1
GROUP BY v.day
"""
