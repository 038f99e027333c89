"""Ad clicks: daily per-user per-ad cap, blacklist warnings, province counts.

Per (user, ad, UTC+8 day), clicks are numbered in (epoch_s, seq) order.
Clicks 1..cap are kept, click cap+1 raises one warning and is dropped, later
clicks are dropped. Other ads and other days of the same user are counted
separately. Jobs that need only the first clicks rank them, which lets every
task drop the rest before the shuffle. Tagging every click takes a running
count per (user, ad, day) instead. It is chunked by event time, so a bot clicking
one ad all day is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import BUSINESS_ZONE, day_reset_at, local_day
from eventlens.operators.scan import running_aggregate, time_chunk
from eventlens.operators.windows import sliding_counts, with_window_bounds
from eventlens.sources.tables import read_table, without_replays, write_table

CAP = 100
WARNING = "Click ad over 100 times today."
HOUR = 3600
FIVE_S = 5
# Event-time span of one chunk of a (user, ad, day) click timeline.
CHUNK_S = 3600


def warning_text(cap: int) -> str:
    return f"Click ad over {cap} times today."


def numbered_clicks(clicks: DataFrame, zone: str = BUSINESS_ZONE,
                    chunk_s: int = CHUNK_S) -> DataFrame:
    """Add ``day`` and ``click_no`` (1-based per user, ad and day)."""
    dated = clicks.withColumn("day", local_day("epoch_s", zone))
    return running_aggregate(dated, ["user_id", "ad_id", "day"], ["epoch_s", "seq"],
                             F.lit(1).cast("long"), "click_no", how="sum",
                             chunk=time_chunk("epoch_s", chunk_s))


def kind_of(click_no: Column, cap: int = CAP) -> Column:
    return (F.when(click_no <= cap, "kept")
             .when(click_no == cap + 1, "warning")
             .otherwise("dropped"))


def tag_clicks(clicks: DataFrame, cap: int = CAP, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Every distinct click with its ``day``, ``click_no`` and ``kind``."""
    return numbered_clicks(clicks, zone).withColumn("kind", kind_of(F.col("click_no"), cap))


def first_clicks(clicks: DataFrame, cap: int = CAP, zone: str = BUSINESS_ZONE) -> DataFrame:
    """The kept clicks and the one that raises a warning, tagged like ``tag_clicks``."""
    order = Window.partitionBy("user_id", "ad_id", "day").orderBy("epoch_s", "seq")
    ranked = clicks.withColumn("day", local_day("epoch_s", zone)).withColumn("click_no", F.row_number().over(order))
    return ranked.where(F.col("click_no") <= cap + 1).withColumn("kind", kind_of(F.col("click_no"), cap))


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_replays(read_table(spark, data_dir, "ad_clicks"))


def click_cap_tagged(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """One pass tagging each click kept, warning or dropped."""
    return tag_clicks(_clicks(spark, data_dir), cap).select(
        "seq", "user_id", "ad_id", "day", "click_no", "kind")


def kept_clicks(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("kind") == "kept").select(
        "user_id", "ad_id", "province", "city", "epoch_s", "seq", "day")


def warnings(tagged: DataFrame, cap: int = CAP) -> DataFrame:
    return tagged.where(F.col("kind") == "warning").select(
        "user_id", "ad_id", "day", F.timestamp_seconds("epoch_s").alias("warn_ts"),
        F.col("seq").alias("warn_seq"), F.lit(warning_text(cap)).alias("msg"))


def click_cap(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """The first ``cap`` clicks per user, ad and UTC+8 day, unchanged."""
    return kept_clicks(first_clicks(_clicks(spark, data_dir), cap))


def click_blacklist(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """One warning per user, ad and day, on click ``cap + 1``."""
    return warnings(first_clicks(_clicks(spark, data_dir), cap), cap)


def province_counts(kept: DataFrame, size: int = HOUR, slide: int = FIVE_S,
                    open_after: Column | None = None) -> DataFrame:
    """Kept clicks per province (as stored, NULL its own group) and sliding window."""
    counts = sliding_counts(kept, "epoch_s", ["province"], size, slide, open_after=open_after)
    return with_window_bounds(counts, size).select("window_start", "window_end", "province", "cnt")


def ad_click_job(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """Cap clicks, then count kept clicks per province over 1 hour every 5 s."""
    return province_counts(kept_clicks(first_clicks(_clicks(spark, data_dir), cap)))


def write_ad_click_job(spark: SparkSession, data_dir: str, out_dir: str, cap: int = CAP) -> None:
    """Cap clicks once, then write kept clicks, warnings and province counts from that pass."""
    capped = first_clicks(_clicks(spark, data_dir), cap).persist()
    try:
        write_table(kept_clicks(capped), out_dir, "kept_clicks")
        write_table(warnings(capped, cap), out_dir, "click_warnings")
        write_table(province_counts(kept_clicks(capped)), out_dir, "province_counts")
    finally:
        capped.unpersist()


def local_day_boundary(spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Each click's day in ``zone`` and the instant its day's counts reset."""
    clicks = without_replays(read_table(spark, data_dir, "ad_clicks").select("seq", "epoch_s"))
    return clicks.select("seq", F.timestamp_seconds("epoch_s").alias("event_time"),
                         local_day("epoch_s", zone).alias("day"),
                         day_reset_at("epoch_s", zone).alias("reset_at"))


def ad_fraud_daily_summary(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """Per UTC+8 day: clicks, kept, dropped, warnings and capped users."""
    dated = _clicks(spark, data_dir).withColumn("day", local_day("epoch_s"))
    per_pair = dated.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("_clicks")).withColumns(
        {"_kept": F.least("_clicks", F.lit(cap)), "_warn": (F.col("_clicks") > cap).cast("int")})
    per_user = per_pair.groupBy("day", "user_id").agg(
        F.sum("_clicks").alias("_clicks"), F.sum("_kept").alias("_kept"),
        F.sum("_warn").alias("_warn"))
    daily = per_user.groupBy("day").agg(
        F.sum("_clicks").alias("clicks"), F.sum("_kept").alias("kept"),
        F.sum("_warn").alias("warnings"),
        F.count(F.when(F.col("_warn") > 0, 1)).alias("capped_users"))
    return daily.select("day", F.col("clicks").cast("long"), F.col("kept").cast("long"),
                        (F.col("clicks") - F.col("kept")).cast("long").alias("dropped"),
                        F.col("warnings").cast("long"), F.col("capped_users").cast("long"))


# Reference SQL (DuckDB) for the ad-click queries: clicks numbered per
# (user, ad, UTC+8 day) in (epoch_s, seq) order.
_NUMBERED_CLICKS_SQL = """
WITH clicks AS (
    SELECT DISTINCT user_id, ad_id, province, city, epoch_s, seq,
           CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
    FROM ad_clicks
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS click_no
    FROM clicks
)
"""

CLICK_CAP_SQL = _NUMBERED_CLICKS_SQL + """
SELECT user_id, ad_id, province, city, epoch_s, seq, day FROM numbered WHERE click_no <= 100
"""

CLICK_BLACKLIST_SQL = _NUMBERED_CLICKS_SQL + """
SELECT user_id, ad_id, day, make_timestamp(epoch_s * 1000000) AS warn_ts, seq AS warn_seq,
       'Click ad over 100 times today.' AS msg
FROM numbered WHERE click_no = 101
"""

CLICK_CAP_TAGGED_SQL = _NUMBERED_CLICKS_SQL + """
SELECT seq, user_id, ad_id, day, click_no,
       CASE WHEN click_no <= 100 THEN 'kept' WHEN click_no = 101 THEN 'warning' ELSE 'dropped' END AS kind
FROM numbered
"""

AD_CLICK_JOB_SQL = _NUMBERED_CLICKS_SQL + """
, win AS (
    SELECT (epoch_s // 5 + k) * 5 AS end_s, province
    FROM numbered, range(1, 721) t(k) WHERE click_no <= 100
)
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, province, count(*) AS cnt
FROM win GROUP BY end_s, province
"""

LOCAL_DAY_BOUNDARY_SQL = """
SELECT DISTINCT seq, make_timestamp(epoch_s * 1000000) AS event_time,
       CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day,
       make_timestamp((((epoch_s + 28800) // 86400 + 1) * 86400 - 28800) * 1000000) AS reset_at
FROM ad_clicks
"""

AD_FRAUD_DAILY_SQL = _NUMBERED_CLICKS_SQL + """
SELECT day, count(*) AS clicks, count(*) FILTER (WHERE click_no <= 100) AS kept,
       count(*) FILTER (WHERE click_no > 100) AS dropped,
       count(*) FILTER (WHERE click_no = 101) AS warnings,
       count(DISTINCT user_id) FILTER (WHERE click_no = 101) AS capped_users
FROM numbered GROUP BY day
"""
