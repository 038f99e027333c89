"""Accounts possibly broken into: a successful login right after quick failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.scan import running_aggregate, split_by_size, time_chunk, with_previous
from eventlens.plans.logins import SEQUENCE_WITHIN_S, flag_failures
from eventlens.sources.tables import events

SUCCESS, BUY = "success", "buy"
AFTER_S = 3600


def guessed_logins(logins: DataFrame, within: int = SEQUENCE_WITHIN_S) -> DataFrame:
    """Successes that end a run of failures with three in less than ``within`` s.

    Takes distinct login events. Only accounts with very many logins are cut into chunks of time.
    """
    few, many = split_by_size(logins, "user_id")
    return _ended_runs(few, within).unionByName(_ended_runs(many, within, time_chunk("epoch_s")))


def _ended_runs(logins: DataFrame, within: int, chunk: Column | None = None) -> DataFrame:
    """Every event belongs to the last one before it that is no failure, so a run of any length is one group."""
    order = ["epoch_s", "seq"]
    flagged = with_previous(flag_failures(logins), ["user_id"], order, ["is_fail", "epoch_s"], 2, chunk=chunk)
    quick = F.col("is_fail") & F.col("prev1_is_fail") & F.col("prev2_is_fail") & (F.col("epoch_s") - F.col("prev2_epoch_s") < within)
    runs = running_aggregate(flagged.withColumn("_quick", F.coalesce(quick, F.lit(False))), ["user_id"], order,
                             F.when(~F.col("is_fail"), F.struct("epoch_s", "seq")), "_after", how="max", inclusive=False, chunk=chunk)
    ended = runs.groupBy("user_id", "_after").agg(
        F.count_if("is_fail").alias("failures"), F.max(F.when(F.col("is_fail"), F.col("epoch_s"))).alias("last"), F.max("_quick").alias("quick"),
        F.max(F.when(~F.col("is_fail"), F.struct("epoch_s", "seq", "ip", "event_type"))).alias("end"))
    return ended.where(F.col("quick") & (F.col("end.event_type") == SUCCESS)).select(
        F.col("end.seq").alias("seq"), "user_id", F.col("end.epoch_s").alias("epoch_s"), F.col("end.ip").alias("ip"), "failures",
        (F.col("end.epoch_s") - F.col("last")).alias("wait_s"))


def purchases_after(logins: DataFrame, purchases: DataFrame, within: int = AFTER_S) -> DataFrame:
    """Add ``purchases``: how many the user made from the login's second on and before ``within`` s had passed.

    Time is cut into spans of ``within`` s, so these purchases lie in two spans: in the login's own, all less those
    made before it, and in the next, those made by the end. No login is joined with purchases, and a user with very many
    is spread over spans.
    """
    span, start, end = time_chunk("epoch_s", within), F.col("epoch_s"), F.col("epoch_s") + within
    points = F.array(*[F.struct(s.alias("span"), at.alias("at"), F.lit(sign).alias("sign"), F.lit(0).alias("bought"))
                       for s, at, sign in [(span, start, -1), (span, (span + 1) * within, 1), (span + 1, end, 1)]])
    timeline = logins.select("*", F.inline(points)).unionByName(
        purchases.select("user_id", "seq", span.alias("span"), start.alias("at"), F.lit(1).alias("bought")), allowMissingColumns=True)
    counted = running_aggregate(timeline, ["user_id", "span"], ["at", "bought", "seq"], F.col("bought").cast("long"), "made")
    return counted.where("bought = 0").groupBy(*logins.columns).agg(F.sum(F.col("sign") * F.col("made")).alias("purchases"))


def login_takeover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins after guessing, whether the address was known, and purchases within the hour after."""
    logins = events(spark, data_dir, "login_events")
    found = guessed_logins(logins)
    bought = events(spark, data_dir, "shop_events", ["user_id", "behavior", "epoch_s"]).where(F.col("behavior") == BUY)
    first = (logins.where((F.col("event_type") == SUCCESS) & F.col("ip").isNotNull())
             .groupBy("user_id", "ip").agg(F.min(F.struct("epoch_s", "seq")).alias("first")))
    known = F.coalesce(F.col("first") < F.struct("epoch_s", "seq"), F.lit(False))
    return purchases_after(found, bought).join(first, ["user_id", "ip"], "left").select(
        F.col("seq").alias("success_seq"), "user_id", F.timestamp_seconds("epoch_s").alias("success_ts"), "ip", "failures", "wait_s",
        known.alias("known_ip"), "purchases")


LOGIN_TAKEOVER_SQL = """
WITH l AS (
    SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS f, row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS n
    FROM (SELECT DISTINCT * FROM login_events)
),
g AS (
    SELECT *, coalesce(max(n) FILTER (NOT f) OVER (PARTITION BY user_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM l
),
s AS (SELECT * FROM g WHERE event_type = 'success'),
buys AS (SELECT * FROM (SELECT DISTINCT * FROM shop_events) WHERE behavior = 'buy')
SELECT seq AS success_seq, user_id, make_timestamp(epoch_s * 1000000) AS success_ts, ip, n - before - 1 AS failures,
       epoch_s - (SELECT epoch_s FROM l WHERE l.user_id = s.user_id AND l.n = s.n - 1) AS wait_s,
       EXISTS (FROM s o WHERE o.user_id = s.user_id AND o.n < s.n AND o.ip = s.ip) AS known_ip,
       (SELECT count(*) FROM buys b WHERE b.user_id = s.user_id AND b.epoch_s >= s.epoch_s AND b.epoch_s < s.epoch_s + 3600) AS purchases
FROM s
WHERE EXISTS (FROM l a JOIN l b ON a.user_id = b.user_id AND b.n = a.n + 2
              WHERE a.user_id = s.user_id AND a.n > s.before AND b.n < s.n AND b.epoch_s - a.epoch_s < 5)
"""
