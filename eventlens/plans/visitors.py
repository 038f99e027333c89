"""Site load and loyalty: how many visitors are there at once, and how many come back.

The load follows from changes: a visit adds one visitor in its first second and takes one away
after its last. Changes are summed per second before they are put in order, so a day has at
most one row for each of its seconds, however many visits there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import BUSINESS_ZONE, DAY_S, local_day, local_day_index, zone_offset_seconds
from eventlens.plans.shop import VIEW
from eventlens.plans.visits import PAUSE_S, visit_times
from eventlens.sources.tables import events, read_table


def daily_peaks(times: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """For each day the most visits open in one second, the first such second, and all visits of the day.

    ``times`` has the ``start`` and ``end`` second of each visit, both included. A visit
    over midnight is open on both days.
    """
    midnight = F.col("_day") * F.lit(DAY_S).cast("long") - zone_offset_seconds(zone)
    days = times.withColumn("_day", F.explode(F.sequence(local_day_index("start", zone), local_day_index("end", zone))))
    opened = F.struct(F.greatest("start", midnight).alias("t"), F.lit(1).alias("n"))
    closed = F.struct((F.least(F.col("end"), midnight + DAY_S - 1) + 1).alias("t"), F.lit(-1).alias("n"))
    changes = (days.select("_day", F.explode(F.array(opened, closed)).alias("c")).groupBy("_day", "c.t")
               .agg(F.sum("c.n").alias("change"), F.count_if(F.col("c.n") > 0).alias("opened")))
    load = changes.withColumn("load", F.sum("change").over(Window.partitionBy("_day").orderBy("t")))
    peaks = load.groupBy("_day").agg(F.max(F.struct("load", (-F.col("t")).alias("before"))).alias("top"), F.sum("opened").alias("visits"))
    return peaks.select(F.date_from_unix_date("_day").alias("day"), F.col("top.load").alias("peak"),
                        F.timestamp_seconds(-F.col("top.before")).alias("peak_ts"), "visits")


def peak_visitors_job(spark: SparkSession, data_dir: str, pause: int = PAUSE_S) -> DataFrame:
    """The greatest number of visitors on the site at the same time, per business day."""
    return daily_peaks(visit_times(read_table(spark, data_dir, "shop_events"), pause))


def retention(views: DataFrame) -> DataFrame:
    """Of the visitors who first came on a day, how many came on each day from then on.

    ``views`` has a ``user_id`` and a ``day``; repeated rows do not matter and rows
    without a user are ignored.
    """
    days = views.where("user_id is not null").select("user_id", "day").distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    returned = first.groupBy("first_day", "day").agg(F.count("*").alias("returned"))
    # All visitors of a first day came on that day, so it has the greatest number.
    visitors = F.max("returned").over(Window.partitionBy("first_day"))
    return returned.select("first_day", "day", visitors.alias("visitors"), "returned")


def visitor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors come back, by the day of their first page view."""
    views = events(spark, data_dir, "shop_events", ["user_id", "behavior", "epoch_s"]).where(F.col("behavior") == VIEW)
    return retention(views.select("user_id", local_day("epoch_s").alias("day")))


PEAK_VISITORS_SQL = """
WITH e AS (
    SELECT *, coalesce(epoch_s - lag(epoch_s) OVER w > 1800, true) AS begins
    FROM (SELECT DISTINCT user_id, epoch_s, seq FROM shop_events) WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit FROM e),
spans AS (SELECT min(epoch_s) AS s, max(epoch_s) AS e FROM v GROUP BY user_id, visit),
days AS (SELECT s, e, unnest(range((s + 28800) // 86400, (e + 28800) // 86400 + 1)) AS d FROM spans),
changes AS (
    SELECT d, greatest(s, d * 86400 - 28800) AS t, 1 AS n FROM days
    UNION ALL SELECT d, least(e + 1, (d + 1) * 86400 - 28800), -1 FROM days
),
load AS (SELECT *, sum(n) OVER (PARTITION BY d ORDER BY t) AS load FROM changes)
SELECT DATE '1970-01-01' + d::INTEGER AS day, max(load)::BIGINT AS peak,
       make_timestamp(arg_min(t, (-load, t)) * 1000000) AS peak_ts, count(*) FILTER (n = 1) AS visits
FROM load GROUP BY d
"""

VISITOR_RETENTION_SQL = """
WITH days AS (
    SELECT DISTINCT user_id, CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
    FROM shop_events WHERE behavior = 'pv' AND user_id IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS visitors FROM firsts GROUP BY first_day)
SELECT first_day, day, any_value(visitors) AS visitors, count(*) AS returned
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, day
"""
