"""Site traffic by visit: a user's events between pauses.

The events of most users fit in one task, which puts them in order. But a visit may last any time
and one user may have a large share of all events. For such users time is cut into spells that are
too short to hold a pause. The first and last event of a user's spell tell whether it goes on with
the visit before it, and spells are few however many events a user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import running_aggregate, split_by_size, with_previous
from eventlens.operators.windows import pane_of
from eventlens.sources.tables import deal, read_table

PAUSE_S = 1800


def _spell(pause: int) -> Column:
    """Start of the event's spell, in which no two events are more than ``pause`` s apart."""
    return pane_of(F.col("epoch_s"), pause + 1)


def _spells(shop_events: DataFrame, rows: int, pause: int) -> DataFrame:
    """Every user's spells with their last second, ``until``, and the first second of their ``visit``."""
    by_user = Window.partitionBy("user_id").orderBy("spell")
    spells = shop_events.groupBy("user_id", _spell(pause).alias("spell")).agg(F.min("epoch_s").alias("start"), F.max("epoch_s").alias("until"))
    spells = deal(spells, rows, "user_id")
    begins = F.coalesce(F.col("start") - F.lag("until").over(by_user) > pause, F.lit(True))
    return (spells.withColumn("_begin", F.when(begins, F.col("start")))
            .select("user_id", "spell", "until", F.max("_begin").over(by_user).alias("visit")))


def visit_times(shop_events: DataFrame, pause: int = PAUSE_S) -> DataFrame:
    """The first and last second of every visit: ``user_id``, ``start``, ``end``. Repeated rows do not matter."""
    spells = _spells(shop_events, shop_events.count(), pause)
    return spells.groupBy("user_id", F.col("visit").alias("start")).agg(F.max("until").alias("end"))


def visits(shop_events: DataFrame, pause: int = PAUSE_S) -> DataFrame:
    """One row per visit; a new one starts after more than ``pause`` s without any event. Rows that share ``seq`` count once."""
    n = shop_events.count()
    few, many = split_by_size(shop_events.dropna(subset=["user_id", "epoch_s"]), "user_id", n)
    return _summed(_in_order(few, n, pause)).unionByName(_summed(_by_spell(many, n, pause)))


def _kind() -> Column:
    return F.when(F.col("behavior") == "pv", 1).when(F.col("behavior") == "buy", 2).otherwise(0).cast("byte").alias("kind")


def _in_order(shop_events: DataFrame, n: int, pause: int) -> DataFrame:
    """Distinct events with the first second of their ``visit``, with all events of a user in one task."""
    key, order = ["user_id"], ["epoch_s", "seq"]
    rows = deal(shop_events.select("user_id", "item_id", "epoch_s", "seq", _kind()), n, "user_id")
    rows = with_previous(rows, key, order, order, 1)
    begins = F.coalesce(F.col("epoch_s") - F.col("prev1_epoch_s") > pause, F.lit(True))
    placed = running_aggregate(rows, key, order, F.when(begins, F.col("epoch_s")), "visit", how="max")
    # Copies of an event have its time, so they follow it.
    return placed.where(begins | ~F.col("seq").eqNullSafe(F.col("prev1_seq")))


def _by_spell(shop_events: DataFrame, n: int, pause: int) -> DataFrame:
    """The same for users with any number of events, which are spread over tasks."""
    rows = shop_events.select("user_id", _spell(pause).alias("spell"), "item_id", "epoch_s", "seq", _kind())
    # Copies of an event have its user and time, so they are found where events meet their spell.
    distinct = deal(rows, n, "user_id", "spell").dropDuplicates(["user_id", "spell", "seq"])
    return distinct.join(_spells(shop_events, n, pause).drop("until"), ["user_id", "spell"])


def _summed(placed: DataFrame) -> DataFrame:
    # Items are counted as groups of their own, so a visit to very many of them is spread over tasks.
    items = placed.groupBy("user_id", "visit", "item_id").agg(
        F.min(F.when(F.col("epoch_s") == F.col("visit"), F.col("seq"))).alias("first"), F.max("epoch_s").alias("end"),
        F.count("*").alias("events"), F.count_if(F.col("kind") == 1).alias("views"), F.count_if(F.col("kind") == 2).alias("purchases"))
    whole = items.groupBy("user_id", "visit").agg(
        F.max("end").alias("end"), F.min_by("item_id", "first").alias("entry_item_id"), F.sum("events").alias("events"),
        F.sum("views").alias("views"), F.count("item_id").alias("items"), F.sum("purchases").alias("purchases"))
    return whole.select("user_id", F.timestamp_seconds("visit").alias("start_ts"), F.timestamp_seconds("end").alias("end_ts"),
                        "entry_item_id", "events", "views", "items", "purchases")


def visit_session_job(spark: SparkSession, data_dir: str, pause: int = PAUSE_S) -> DataFrame:
    """Every visit of every user: its times, entry item, events, views, items and purchases."""
    return visits(read_table(spark, data_dir, "shop_events"), pause)


VISITS_SQL = """
WITH e AS (
    SELECT *, coalesce(epoch_s - lag(epoch_s) OVER w > 1800, true) AS begins
    FROM (SELECT DISTINCT * FROM shop_events) WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit FROM e)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS start_ts, make_timestamp(max(epoch_s) * 1000000) AS end_ts,
       arg_min(item_id, (epoch_s, seq)) AS entry_item_id, count(*) AS events, count(*) FILTER (behavior = 'pv') AS views,
       count(DISTINCT item_id) AS items, count(*) FILTER (behavior = 'buy') AS purchases
FROM v GROUP BY user_id, visit
"""
