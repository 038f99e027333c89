"""App-promotion events: channel and behaviour counts, daily devices.

Times are epoch *milliseconds*. Sliding windows are one day every five
seconds (17,280 windows per event), computed with the pane method of
``eventlens.operators.windows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import local_day_ms
from eventlens.operators.windows import sliding_counts, with_window_bounds
from eventlens.sources.tables import read_table, without_replays

DAY_MS = 86_400_000
FIVE_S_MS = 5_000
UNINSTALL = "uninstall"
SKETCH_BITS = 14


def promotion_events(market: DataFrame) -> DataFrame:
    """Distinct events other than exact 'uninstall' (NULL behaviour is kept)."""
    kept = market.where(F.col("behavior").isNull() | (F.col("behavior") != UNINSTALL))
    return without_replays(kept.select("channel", "behavior", "epoch_ms", "seq"))


def channel_counts(events: DataFrame, keys: list[str], size: int = DAY_MS,
                   slide: int = FIVE_S_MS, open_after: Column | None = None) -> DataFrame:
    counts = sliding_counts(events, "epoch_ms", keys, size, slide, open_after=open_after)
    return with_window_bounds(counts, size, millis=True).select(
        "window_start", "window_end", *keys, "cnt")


def app_market_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (channel, behaviour) over 1 day every 5 s, uninstalls dropped."""
    events = promotion_events(read_table(spark, data_dir, "market_events"))
    return channel_counts(events, ["channel", "behavior"])


def app_market_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events over 1 day every 5 s without the channel split."""
    events = promotion_events(read_table(spark, data_dir, "market_events"))
    return channel_counts(events, [])


def market_channel_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC+8 day and channel: events, distinct devices and installs."""
    market = without_replays(read_table(spark, data_dir, "market_events"))
    dated = market.withColumn("day", local_day_ms("epoch_ms"))
    per_device = dated.groupBy("day", "channel", "user_id").agg(
        F.count(F.lit(1)).alias("_e"),
        F.count(F.when(F.col("behavior") == "install", 1)).alias("_i"))
    return per_device.groupBy("day", "channel").agg(
        F.sum("_e").cast("long").alias("events"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("_i").cast("long").alias("installs"))


def approx_market_devices_by_channel(spark: SparkSession, data_dir: str,
                                     sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Distinct devices per UTC+8 day and channel from a HyperLogLog sketch.

    Ids get a prefix because the sketch would leave out an empty one.
    """
    market = read_table(spark, data_dir, "market_events")
    return (market.withColumn("day", local_day_ms("epoch_ms"))
                  .groupBy("day", "channel")
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("id "), "user_id"), sketch_bits)).cast("double")
                        .alias("devices_estimate")))


def epoch_to_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time instants and UTC+8 days for market (ms) and shop (s) events."""
    market = without_replays(read_table(spark, data_dir, "market_events").select("seq", "epoch_ms"))
    shop = without_replays(read_table(spark, data_dir, "shop_events").select("seq", "epoch_s"))
    return (market.select(F.lit("market_events").alias("source"), "seq",
                          F.timestamp_millis("epoch_ms").alias("event_time"),
                          local_day_ms("epoch_ms").alias("day_utc8"))
            .unionByName(shop.select(F.lit("shop_events").alias("source"), "seq",
                                     F.timestamp_seconds("epoch_s").alias("event_time"),
                                     local_day_ms(F.col("epoch_s") * 1000).alias("day_utc8"))))


# Reference SQL (DuckDB) for the app-promotion queries. The one-day windows
# every five seconds are expanded naively, 17,280 rows per event.
_MARKET_WINDOWS_SQL = """
WITH kept AS (
    SELECT DISTINCT seq, channel, behavior, epoch_ms FROM market_events
    WHERE behavior IS NULL OR behavior <> 'uninstall'
), win AS (
    SELECT (epoch_ms // 5000 + k) * 5000 AS end_ms, channel, behavior
    FROM kept, range(1, 17281) t(k)
)
"""

MARKET_CHANNEL_SQL = _MARKET_WINDOWS_SQL + """
SELECT make_timestamp((end_ms - 86400000) * 1000) AS window_start,
       make_timestamp(end_ms * 1000) AS window_end, channel, behavior, count(*) AS cnt
FROM win GROUP BY end_ms, channel, behavior
"""

MARKET_TOTAL_SQL = _MARKET_WINDOWS_SQL + """
SELECT make_timestamp((end_ms - 86400000) * 1000) AS window_start,
       make_timestamp(end_ms * 1000) AS window_end, count(*) AS cnt
FROM win GROUP BY end_ms
"""

MARKET_DAILY_DEVICES_SQL = """
WITH ev AS (
    SELECT DISTINCT seq, user_id, behavior, channel,
           CAST(make_timestamp((epoch_ms // 1000 + 28800) * 1000000) AS DATE) AS day
    FROM market_events
)
SELECT day, channel, count(*) AS events, count(DISTINCT user_id) AS devices,
       count(*) FILTER (WHERE behavior = 'install') AS installs
FROM ev GROUP BY day, channel
"""

EPOCH_TO_EVENT_TIME_SQL = """
SELECT DISTINCT 'market_events' AS source, seq, make_timestamp(epoch_ms * 1000) AS event_time,
       CAST(make_timestamp((epoch_ms // 1000 + 28800) * 1000000) AS DATE) AS day_utc8
FROM market_events
UNION ALL
SELECT DISTINCT 'shop_events' AS source, seq, make_timestamp(epoch_s * 1000000) AS event_time,
       CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day_utc8
FROM shop_events
"""
