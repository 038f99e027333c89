"""The app's installed base: devices that hold it at the end of each day, by the channel that brought it.

A device's last install or removal of a day decides how the day ends for it, and holds until
its next one. So each device gives a few changes to its channels' levels. These are summed
by channel and day before levels are put together, and only then spread over quiet days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import BUSINESS_ZONE, local_day_index
from eventlens.plans.market import UNINSTALL
from eventlens.sources.tables import events

INSTALL = "install"


def installed_base(app_events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Devices per day and channel, and how many of them installed on that day.

    Expects distinct events. Days without any event are left out; a null channel is a group of its own.
    """
    dated = app_events.withColumn("_day", local_day_index(F.floor(F.col("epoch_ms") / 1000), zone))
    calendar = dated.select(F.col("_day").alias("on")).distinct()
    last_day = calendar.agg(F.max("on")).first()[0]
    ends = (dated.where(F.col("behavior").isin(INSTALL, UNINSTALL)).groupBy("user_id", "_day")
            .agg(F.max_by(F.struct("behavior", "channel"), F.struct("epoch_ms", "seq")).alias("last")))
    following = F.lead("_day").over(Window.partitionBy("user_id").orderBy("_day"))
    held = ends.withColumn("_next", following).where(F.col("last.behavior") == INSTALL)
    steps = F.array(F.struct(F.col("_day").alias("day"), F.lit(1).alias("n")), F.struct(F.col("_next").alias("day"), F.lit(-1).alias("n")))
    changes = (held.select(F.col("last.channel").alias("channel"), F.explode(steps).alias("s")).where("s.day is not null")
               .groupBy("channel", F.col("s.day").alias("since")).agg(F.sum("s.n").alias("change"), F.count_if(F.col("s.n") > 0).alias("installed")))
    by_channel = Window.partitionBy("channel").orderBy("since")
    levels = changes.withColumns({"devices": F.sum("change").over(by_channel), "_until": F.lead("since").over(by_channel) - 1}).where("devices > 0")
    daily = levels.withColumn("on", F.explode(F.sequence("since", F.coalesce("_until", F.lit(last_day).cast("int")))))
    return daily.join(calendar, "on", "left_semi").select(
        F.date_from_unix_date("on").alias("day"), "channel", "devices",
        F.when(F.col("on") == F.col("since"), F.col("installed")).otherwise(0).alias("installed_today"))


def app_installed_base_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices still hold the app at the end of each day, by channel."""
    return installed_base(events(spark, data_dir, "market_events", ["user_id", "behavior", "channel", "epoch_ms"]))


INSTALLED_BASE_SQL = """
WITH e AS (SELECT DISTINCT *, (epoch_ms // 1000 + 28800) // 86400 AS d FROM market_events),
days AS (SELECT DISTINCT d AS today FROM e),
latest AS (
    SELECT today, user_id, arg_max({'b': behavior, 'c': channel, 'd': d}, (epoch_ms, seq)) AS last
    FROM days JOIN e ON e.d <= days.today WHERE behavior IN ('install', 'uninstall') GROUP BY today, user_id
)
SELECT DATE '1970-01-01' + today::INTEGER AS day, last.c AS channel, count(*) AS devices,
       count(*) FILTER (last.d = today) AS installed_today
FROM latest WHERE last.b = 'install' GROUP BY today, last.c
"""
