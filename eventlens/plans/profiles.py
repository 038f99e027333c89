"""Cross-feed views: replay removal and the per-user risk profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import local_day
from eventlens.plans.clicks import CAP
from eventlens.plans.logins import fail_sequences, login_events
from eventlens.plans.shop import VIEW
from eventlens.sources.tables import read_table, without_replays


def replay_dedup(spark: SparkSession, data_dir: str, table: str = "shop_events") -> DataFrame:
    """One row per arrival offset of an event table, all columns unchanged."""
    return without_replays(read_table(spark, data_dir, table))


def write_replay_dedup(spark: SparkSession, data_dir: str, out_dir: str,
                       table: str = "shop_events") -> None:
    replay_dedup(spark, data_dir, table).write.mode("overwrite").parquet(f"{out_dir}/{table}")


def user_activity_risk(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """One row per user across shop, ad-click and login feeds.

    Each feed is reduced to one partial row per user, the partial rows are
    stacked and summed: one shuffle on ``user_id`` for the final profile
    instead of a chain of outer joins.
    """
    cols = ["views", "clicks", "dropped_clicks", "login_failures", "sequence_alerts"]

    def stack(df: DataFrame, **given) -> DataFrame:
        return df.select("user_id", *[
            (given[c] if c in given else F.lit(0)).cast("long").alias(c) for c in cols])

    shop = without_replays(read_table(spark, data_dir, "shop_events").select("user_id", "behavior", "seq"))
    views = shop.groupBy("user_id").agg(F.count(F.when(F.col("behavior") == VIEW, 1)).alias("n"))
    clicks = without_replays(read_table(spark, data_dir, "ad_clicks").select("user_id", "ad_id", "epoch_s", "seq"))
    clicked = (clicks.groupBy("user_id", "ad_id", local_day("epoch_s").alias("day")).agg(F.count(F.lit(1)).alias("c"))
               .groupBy("user_id").agg(F.sum("c").alias("n"), F.sum(F.greatest(F.col("c") - cap, F.lit(0))).alias("d")))
    logins = login_events(spark, data_dir)
    failed = logins.groupBy("user_id").agg(F.count(F.when(F.col("is_fail"), 1)).alias("n"))
    seqs = fail_sequences(logins).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    parts = (stack(views, views=F.col("n"))
             .unionByName(stack(clicked, clicks=F.col("n"), dropped_clicks=F.col("d")))
             .unionByName(stack(failed, login_failures=F.col("n")))
             .unionByName(stack(seqs, sequence_alerts=F.col("n"))))
    return parts.groupBy("user_id").agg(*[F.sum(c).cast("long").alias(c) for c in cols])


# Reference SQL (DuckDB) for the cross-feed queries.
REPLAY_DEDUP_SQL = """
SELECT DISTINCT user_id, item_id, category_id, behavior, epoch_s, seq FROM shop_events
"""

USER_ACTIVITY_RISK_SQL = """
WITH shop AS (SELECT DISTINCT seq, user_id, behavior FROM shop_events),
clicks AS (
    SELECT user_id, row_number() OVER (
        PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS click_no
    FROM (SELECT DISTINCT seq, user_id, ad_id, epoch_s FROM ad_clicks)
),
ev AS (SELECT DISTINCT seq, user_id, epoch_s, coalesce(event_type = 'fail', false) AS is_fail
       FROM login_events),
lagged AS (
    SELECT *, lag(is_fail, 1) OVER w AS f1, lag(is_fail, 2) OVER w AS f2, lag(epoch_s, 2) OVER w AS s2
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
),
parts AS (
    SELECT user_id, count(*) FILTER (WHERE behavior = 'pv') AS views, 0 AS clicks, 0 AS dropped_clicks,
           0 AS login_failures, 0 AS sequence_alerts FROM shop GROUP BY user_id
    UNION ALL
    SELECT user_id, 0, count(*), count(*) FILTER (WHERE click_no > 100), 0, 0 FROM clicks GROUP BY user_id
    UNION ALL
    SELECT user_id, 0, 0, 0, count(*) FILTER (WHERE is_fail),
           count(*) FILTER (WHERE is_fail AND f1 AND f2 AND epoch_s - s2 < 5) FROM lagged GROUP BY user_id
)
SELECT user_id, sum(views)::BIGINT AS views, sum(clicks)::BIGINT AS clicks,
       sum(dropped_clicks)::BIGINT AS dropped_clicks, sum(login_failures)::BIGINT AS login_failures,
       sum(sequence_alerts)::BIGINT AS sequence_alerts
FROM parts GROUP BY user_id
"""
