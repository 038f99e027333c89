"""The shop's event tables: fixed schemas, loading and replay removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order and types of each feed table; ``seq`` is the arrival offset.
SCHEMAS: dict[str, T.StructType] = {
    "shop_events": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "shop_event_batches": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]),
    "ad_clicks": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "login_events": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "order_events": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "pay_receipts": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "market_events": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("epoch_ms", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "feed_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
}

# Rows that one task keeps in memory at a time to find those that belong together.
TASK_ROWS = 1 << 20

EVENT_TABLES = ("shop_events", "ad_clicks", "login_events", "order_events",
                "pay_receipts", "market_events")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its fixed schema.

    Reading with the declared schema (instead of trusting the file footer)
    keeps every job's input types stable; Catalyst still prunes columns and
    pushes filters into the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in tasks of about ``TASK_ROWS`` of all ``rows``.

    A larger table thus gets more tasks, not larger ones. What groups or joins by ``keys``
    afterwards needs no further shuffle, nor tables of all rows of a file split before it.
    """
    tasks = -(-rows // TASK_ROWS)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(tasks, *keys)


def read_events(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an event table with the rows that share a ``seq`` in one task (see ``deal``)."""
    df = read_table(spark, data_dir, name)
    return deal(df, df.count(), "seq")


def without_replays(df: DataFrame) -> DataFrame:
    """Keep one row per arrival offset ``seq``.

    A replayed delivery repeats its ``seq`` with identical values, so keeping
    any one copy is exact. Project the needed columns before calling this so
    the shuffle on ``seq`` carries only them.
    """
    return df.dropDuplicates(["seq"])


def events(spark: SparkSession, data_dir: str, name: str,
           columns: list[str] | None = None) -> DataFrame:
    """Read an event table, keep ``columns`` (plus ``seq``) and drop replays."""
    df = read_events(spark, data_dir, name)
    if columns is not None:
        cols = list(dict.fromkeys([*columns, "seq"]))
        df = df.select(*cols)
    return without_replays(df)


def write_table(df: DataFrame, out_dir: str, name: str) -> None:
    """Write a job's result as table ``name`` of ``out_dir``, replacing the last run's."""
    df.write.mode("overwrite").parquet(table_path(out_dir, name))
