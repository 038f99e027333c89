"""Shop-event jobs: item view counts, the hot-items ranking and its report.

A page view is a row whose ``behavior`` is exactly ``'pv'``; other
spellings, NULL and junk are not views. Replays (rows sharing ``seq``) count
once. Windows are one hour sliding every five minutes on ``epoch_s``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import render_instant
from eventlens.operators.ranking import ranked_report, top_n
from eventlens.operators.windows import sliding_counts, with_window_bounds
from eventlens.sources.tables import deal, read_events, read_table, without_replays, write_table

HOUR = 3600
FIVE_MIN = 300
TOP = 5
VIEW = "pv"


def page_views(shop: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct page views with the given columns (the filter reaches the scan)."""
    return without_replays(shop.where(F.col("behavior") == VIEW)
                               .select(*dict.fromkeys([*columns, "seq"])))


def view_counts(views: DataFrame, key: str, size: int = HOUR, slide: int = FIVE_MIN,
                open_after: Column | None = None, rows: int = 0) -> DataFrame:
    """Views per ``key`` and sliding window: window_start, window_end, key, cnt.

    ``rows`` is the most views there can be, if known; larger feeds then get more tasks.
    """
    counts = sliding_counts(views, "epoch_s", [key], size, slide, open_after=open_after, rows=rows)
    return with_window_bounds(counts, size).select("window_start", "window_end", key, "cnt")


def event_view_counts(events: DataFrame, key: str) -> DataFrame:
    """``view_counts`` of shop events that may hold replays, in tasks of bounded size."""
    rows = events.count()
    return view_counts(page_views(deal(events, rows, "seq"), [key, "epoch_s"]), key, rows=rows)


def rank_windows(counts: DataFrame, key: str, n: int = TOP) -> DataFrame:
    """The ``n`` most viewed keys per window end, ties to the lower key."""
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col(key).asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), key, "cnt")


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item over 1-hour windows sliding every 5 minutes."""
    return event_view_counts(read_table(spark, data_dir, "shop_events"), "item_id")


def hot_items_job(spark: SparkSession, data_dir: str, n: int = TOP) -> DataFrame:
    """Top ``n`` items per window end by views (the flagship job)."""
    return rank_windows(item_view_counts(spark, data_dir), "item_id", n)


def hot_categories_top_n(spark: SparkSession, data_dir: str, n: int = TOP) -> DataFrame:
    """Top ``n`` categories per window end; rows without a category are left out."""
    shop = read_table(spark, data_dir, "shop_events").where(F.col("category_id").isNotNull())
    return rank_windows(event_view_counts(shop, "category_id"), "category_id", n)


def render_hot_items(ranked: DataFrame) -> DataFrame:
    """One text block per window end from ranked (window_end, rank, item_id, cnt) rows."""
    header = F.concat(F.lit("window end: "), render_instant(F.col("window_end")), F.lit("\n"))
    line = F.concat(F.lit("NO"), F.col("rank").cast("string"), F.lit("\titem_id = "),
                    F.col("item_id").cast("string"), F.lit("\tviews = "),
                    F.col("cnt").cast("string"), F.lit("\n"))
    return ranked_report(ranked, "window_end", header, line, "=" * 34 + "\n\n")


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-items ranking rendered as one report per window end."""
    return render_hot_items(hot_items_job(spark, data_dir))


def format_window_bounds(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Bounds of every view window as text in ``zone`` (yyyy-MM-dd HH:mm:ss.S)."""
    views = page_views(read_events(spark, data_dir, "shop_events"), ["epoch_s"])
    ends = sliding_counts(views, "epoch_s", [], HOUR, FIVE_MIN)
    bounds = with_window_bounds(ends, HOUR)
    return bounds.select("window_start", "window_end",
                         render_instant(F.col("window_start"), zone).alias("start_text"),
                         render_instant(F.col("window_end"), zone).alias("end_text"))


def write_hot_items(spark: SparkSession, data_dir: str, out_dir: str, n: int = TOP) -> None:
    """Run the hot-items job and write the ranking table and the text reports.

    The ranking is computed once and persisted, so the table and the report
    come from the same pass; reports are written in window order.
    """
    ranked = hot_items_job(spark, data_dir, n).persist()
    try:
        write_table(ranked, out_dir, "hot_items")
        # The writer ends each report with a line end, so its own last one goes.
        (render_hot_items(ranked).orderBy("window_end").select(F.regexp_replace("report", r"\n\z", ""))
            .write.mode("overwrite").text(f"{out_dir}/hot_items_report"))
    finally:
        ranked.unpersist()


# Reference SQL (DuckDB) for the shop-event queries. Sliding windows are
# expanded naively, one row per view and window, so they do not share the
# pane method of the Spark plans.
_VIEW_WINDOWS_SQL = """
WITH views AS (
    SELECT DISTINCT seq, user_id, item_id, category_id, epoch_s
    FROM shop_events WHERE behavior = 'pv'
), win AS (
    SELECT (epoch_s // 300 + k) * 300 AS end_s, item_id, category_id
    FROM views, range(1, 13) t(k)
)
"""

ITEM_VIEW_COUNTS_SQL = _VIEW_WINDOWS_SQL + """
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, item_id, count(*) AS cnt
FROM win GROUP BY end_s, item_id
"""

HOT_ITEMS_SQL = _VIEW_WINDOWS_SQL + """
, cnt AS (SELECT end_s, item_id, count(*) AS cnt FROM win GROUP BY end_s, item_id)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM cnt
)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank::INTEGER AS rank, item_id, cnt
FROM ranked WHERE rank <= 5
"""

HOT_CATEGORIES_SQL = _VIEW_WINDOWS_SQL + """
, cnt AS (SELECT end_s, category_id, count(*) AS cnt FROM win
          WHERE category_id IS NOT NULL GROUP BY end_s, category_id)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, category_id) AS rank FROM cnt
)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank::INTEGER AS rank, category_id, cnt
FROM ranked WHERE rank <= 5
"""

HOT_ITEMS_REPORT_SQL = _VIEW_WINDOWS_SQL + """
, cnt AS (SELECT end_s, item_id, count(*) AS cnt FROM win GROUP BY end_s, item_id)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM cnt
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       'window end: ' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || rank || chr(9) || 'item_id = ' || item_id || chr(9) || 'views = ' || cnt || chr(10),
                     '' ORDER BY rank)
       || repeat('=', 34) || chr(10) || chr(10) AS report
FROM ranked WHERE rank <= 5 GROUP BY end_s
"""

FORMAT_WINDOW_BOUNDS_SQL = _VIEW_WINDOWS_SQL + """
SELECT DISTINCT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end,
       strftime(make_timestamp((end_s - 3600) * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' AS start_text,
       strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' AS end_text
FROM win
"""
