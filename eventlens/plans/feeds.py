"""Delivered CSV feeds: scanning lines, strict ingest, quarantine, lenient parse.

Each feed has a fixed field list. A line is cleaned of one trailing CR and
split at every comma; it is valid when it has exactly the expected number
of fields and every integer field is a clean integer that fits its type.
Valid lines become typed rows; the others go to a quarantine table with
the first reason that applies: 'empty', 'field_count' or 'bad_number'.

Feeds are held as rows (file_name, line_no, value); ``read_text_lines`` turns
real text files into that form, and ``feed_lines`` tables already are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.parse import split_fields, strict_integer, strip_one_cr, text_or_null
from eventlens.sources.tables import read_table

# Fields of each feed in file order, with their types ('string' is text).
FEED_FIELDS: dict[str, list[tuple[str, str]]] = {
    "user_behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                      ("behavior", "string"), ("epoch_s", "bigint")],
    "ad_click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"),
                 ("city", "string"), ("epoch_s", "bigint")],
    "login": [("user_id", "bigint"), ("ip", "string"), ("event_type", "string"),
              ("epoch_s", "bigint")],
    "order": [("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string"),
              ("epoch_s", "bigint")],
    "receipt": [("tx_id", "string"), ("pay_channel", "string"), ("epoch_s", "bigint")],
    "market": [("user_id", "string"), ("behavior", "string"), ("channel", "string"),
               ("epoch_ms", "bigint")],
}


def feed_lines(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    """Lines of the delivered files as (file_name, line_no, feed, value)."""
    lines = read_table(spark, data_dir, "feed_lines")
    if feed is not None:
        lines = lines.where(F.col("feed") == feed)
    return lines.withColumnRenamed("line", "value")


def scan_text_lines(spark: SparkSession, data_dir: str, feed: str = "user_behavior") -> DataFrame:
    """Every line of one feed's files, exactly as stored."""
    return feed_lines(spark, data_dir, feed).select("file_name", "line_no", "value")


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read text files as (file_name, line_no, value), line_no 1-based per file.

    Lines end at ``line_sep`` only, so a CR before it stays in the value and
    the parse rules decide what to do with it.
    """
    raw = (spark.read.option("lineSep", line_sep).text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"), "value"))
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Give rows of (file_name, _block, value) their 1-based line number per file.

    Files are read in parallel splits. Within a split, rows keep file order
    and ``monotonically_increasing_id`` rises by one per row, so a row's
    place in its split is its id minus the split's first id. Lines per split
    (one row per split) give each split its starting line through a running
    sum over the splits of a file.
    """
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"),
                                                    F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (raw.join(splits, ["file_name", "_block"])
               .select("file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1)
                       .cast("long").alias("line_no"), "value"))


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Add typed columns, ``_reason`` (NULL when valid) to (file_name, line_no, value)."""
    spec = FEED_FIELDS[feed]
    df = lines.withColumn("_clean", strip_one_cr(F.col("value"))).withColumn("_parts", split_fields(F.col("_clean")))
    typed = []
    bad = F.lit(False)
    for i, (name, dtype) in enumerate(spec):
        field = F.get(F.col("_parts"), i)
        if dtype == "string":
            typed.append(text_or_null(field).alias(name))
        else:
            val = strict_integer(field, dtype)
            typed.append(val.alias(name))
            bad = bad | val.isNull()
    reason = (F.when(F.col("_clean") == "", "empty")
               .when(F.size("_parts") != len(spec), "field_count")
               .when(bad, "bad_number"))
    return df.select("*", *typed, reason.alias("_reason"))


def ingest_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Valid lines of ``feed`` as typed rows (file_name, line_no, fields...)."""
    names = [n for n, _ in FEED_FIELDS[feed]]
    parsed = parse_lines(lines, feed)
    return parsed.where(F.col("_reason").isNull()).select("file_name", "line_no", *names)


def quarantine_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Invalid lines of ``feed`` with their reason."""
    parsed = parse_lines(lines, feed)
    return parsed.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", F.lit(feed).alias("feed"), F.col("value").alias("line"),
        F.col("_reason").alias("reason"))


def split_and_cast(spark: SparkSession, data_dir: str, feed: str = "user_behavior") -> DataFrame:
    """Lenient parse: every line gives a row; bad or missing fields are NULL."""
    spec = FEED_FIELDS[feed]
    lines = feed_lines(spark, data_dir, feed)
    parts = split_fields(strip_one_cr(F.col("value")))
    cols = []
    for i, (name, dtype) in enumerate(spec):
        field = F.get(parts, i)
        cols.append((text_or_null(field) if dtype == "string" else strict_integer(field, dtype)).alias(name))
    return lines.select("file_name", "line_no", *cols)


def _ingest(feed: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return ingest_feed(feed_lines(spark, data_dir, feed), feed)
    run.__name__ = f"ingest_{feed}"
    run.__doc__ = f"Valid lines of the '{feed}' feed as typed rows."
    return run


ingest_user_behavior = _ingest("user_behavior")
ingest_ad_clicks = _ingest("ad_click")
ingest_login_log = _ingest("login")
ingest_order_log = _ingest("order")
ingest_receipts = _ingest("receipt")
ingest_market_events = _ingest("market")


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid line of every feed, with the reason it was rejected."""
    lines = feed_lines(spark, data_dir)
    out = None
    for feed in FEED_FIELDS:
        q = quarantine_feed(lines.where(F.col("feed") == feed), feed)
        out = q if out is None else out.unionByName(q)
    return out


def write_feed(lines: DataFrame, feed: str, out_dir: str) -> None:
    """Write valid rows and quarantined lines of one feed from one parse."""
    parsed = parse_lines(lines, feed).persist()
    try:
        names = [n for n, _ in FEED_FIELDS[feed]]
        (parsed.where(F.col("_reason").isNull()).select("file_name", "line_no", *names)
               .write.mode("overwrite").parquet(f"{out_dir}/{feed}"))
        (parsed.where(F.col("_reason").isNotNull())
               .select("file_name", "line_no", F.lit(feed).alias("feed"),
                       F.col("value").alias("line"), F.col("_reason").alias("reason"))
               .write.mode("overwrite").parquet(f"{out_dir}/{feed}_quarantine"))
    finally:
        parsed.unpersist()


# Reference SQL (DuckDB) for the feed queries, built from the same field
# lists: ``parts`` holds the fields of the line without one trailing CR.
def _parsed_sql(feed: str | None) -> str:
    where = f"WHERE feed = '{feed}'" if feed else ""
    return f"""
WITH l AS (
    SELECT file_name, line_no, feed, line,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
    FROM feed_lines {where}
), p AS (SELECT *, string_split(clean, ',') AS parts FROM l)
"""


def _int_sql(i: int, dtype: str) -> str:
    f = f"parts[{i + 1}]"
    return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {dtype.upper()}) END"


def _typed_sql(feed: str) -> list[str]:
    out = []
    for i, (name, dtype) in enumerate(FEED_FIELDS[feed]):
        if dtype == "string":
            out.append(f"nullif(parts[{i + 1}], '') AS {name}")
        else:
            out.append(f"{_int_sql(i, dtype)} AS {name}")
    return out


def _reason_sql(feed: str) -> str:
    spec = FEED_FIELDS[feed]
    bad = " OR ".join(f"({_int_sql(i, t)}) IS NULL" for i, (_, t) in enumerate(spec) if t != "string")
    return (f"CASE WHEN clean = '' THEN 'empty' WHEN len(parts) <> {len(spec)} THEN 'field_count' "
            f"WHEN {bad} THEN 'bad_number' END")


def ingest_sql(feed: str) -> str:
    """Valid lines of ``feed`` as typed rows."""
    return _parsed_sql(feed) + (f"SELECT file_name, line_no, {', '.join(_typed_sql(feed))} "
                                f"FROM p WHERE ({_reason_sql(feed)}) IS NULL")


def quarantine_sql() -> str:
    """Rejected lines of every feed with their reason."""
    parts = [f"SELECT file_name, line_no, feed, line, {_reason_sql(feed)} AS reason "
             f"FROM p WHERE feed = '{feed}'" for feed in FEED_FIELDS]
    body = " UNION ALL ".join(parts)
    return _parsed_sql(None) + f"SELECT * FROM ({body}) WHERE reason IS NOT NULL"


SCAN_TEXT_LINES_SQL = """
SELECT file_name, line_no, line AS value FROM feed_lines WHERE feed = 'user_behavior'
"""

SPLIT_AND_CAST_SQL = _parsed_sql("user_behavior") + (
    f"SELECT file_name, line_no, {', '.join(_typed_sql('user_behavior'))} FROM p")

INGEST_USER_BEHAVIOR_SQL = ingest_sql("user_behavior")
INGEST_AD_CLICKS_SQL = ingest_sql("ad_click")
INGEST_LOGIN_LOG_SQL = ingest_sql("login")
INGEST_ORDER_LOG_SQL = ingest_sql("order")
INGEST_RECEIPTS_SQL = ingest_sql("receipt")
INGEST_MARKET_EVENTS_SQL = ingest_sql("market")
FEED_LINE_QUARANTINE_SQL = quarantine_sql()
