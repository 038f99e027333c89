"""Final tables of the streaming jobs, computed from the whole feed.

A streaming job reads a feed in ``seq`` order and judges lateness against
the stream time ``m``: the greatest event time among rows that arrived
earlier (see ``eventlens.operators.clock``). Once the input has ended and
every window has closed, its output is a function of the feed alone. These
plans compute that final table directly, in batch, with the same operators
as the batch jobs: rows that the stream ignores are removed, and windows
that had closed when a row arrived do not count it.

``eventlens.streaming`` produces these tables incrementally with Structured
Streaming; tests hold them equal to the plans here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.clock import late_rows, not_behind, with_stream_clock
from eventlens.operators.windows import first_window_end, window_end_ranges
from eventlens.plans import clicks as C
from eventlens.plans import logins as L
from eventlens.plans import market as M
from eventlens.plans import orders as O
from eventlens.plans import shop as S
from eventlens.plans import traffic as T
from eventlens.plans.feeds import ingest_login_log
from eventlens.sources.tables import read_table, without_replays

LOGIN_DELAY_S = 3
ORDER_DELAY_S = 3600
PAGE_DELAY_S = 60


def clocked(spark: SparkSession, data_dir: str, table: str, columns: list[str],
            time_col: str = "epoch_s", late_for: int | None = None) -> DataFrame:
    """Distinct rows of ``table`` with ``stream_time`` (computed over all rows).

    With ``late_for``, only rows that may be late for windows ending on its multiples (see ``late_rows``).
    """
    df = without_replays(read_table(spark, data_dir, table).select(*dict.fromkeys([*columns, time_col, "seq"])))
    if late_for is None:
        return with_stream_clock(df, time_col)
    feed = read_table(spark, data_dir, table)
    return with_stream_clock(late_rows(df, feed, time_col, late_for), time_col, feed=feed)


def stream_watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop events stamped earlier than the stream time when they arrived."""
    df = clocked(spark, data_dir, "shop_events", [])
    late = df.where(F.col("epoch_s") < F.col("stream_time"))
    return late.select("seq", "epoch_s", F.col("stream_time").alias("watermark_s"),
                       (F.col("stream_time") - F.col("epoch_s")).alias("lateness_s"))


def stream_watermark_bounded(spark: SparkSession, data_dir: str, delay: int = LOGIN_DELAY_S) -> DataFrame:
    """Login events at or behind the stream time minus ``delay``."""
    df = clocked(spark, data_dir, "login_events", ["user_id"])
    wm = F.col("stream_time") - F.lit(delay)
    return df.where(F.col("epoch_s") <= wm).select(
        "seq", "user_id", "epoch_s", wm.alias("watermark_s"),
        (F.col("stream_time") - F.col("epoch_s")).alias("lateness_s"))


def _views_clocked(spark: SparkSession, data_dir: str, columns: list[str], late_for: int | None = None) -> DataFrame:
    df = clocked(spark, data_dir, "shop_events", ["behavior", *columns], late_for=late_for)
    return df.where(F.col("behavior") == S.VIEW)


def stream_item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _views_clocked(spark, data_dir, ["item_id"])
    rows = read_table(spark, data_dir, "shop_events").count()
    return S.view_counts(views, "item_id", open_after=F.col("stream_time"), rows=rows)


def stream_hot_items_job(spark: SparkSession, data_dir: str, n: int = S.TOP) -> DataFrame:
    return S.rank_windows(stream_item_view_counts(spark, data_dir), "item_id", n)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and window, views dropped because the window had closed."""
    return dropped_views(_views_clocked(spark, data_dir, ["item_id"], late_for=S.FIVE_MIN))


def last_closed_end() -> Column:
    """The last 5-minute window end that the stream time had reached when a row arrived."""
    return first_window_end(F.col("stream_time"), S.FIVE_MIN) - F.lit(S.FIVE_MIN)


def dropped_views(views: DataFrame) -> DataFrame:
    """Per item and window, how many of the views with their ``stream_time`` came after it had closed."""
    # Windows of a view that had closed: ends in (t, t + size] at or before m.
    ranged = window_end_ranges(views, "epoch_s", S.HOUR, S.FIVE_MIN)
    dropped = (ranged.withColumn("_last_end", F.least(F.col("_last_end"), last_closed_end()))
                     .where(F.col("stream_time").isNotNull()
                            & (F.col("_first_end") <= F.col("_last_end"))))
    spread = dropped.select("item_id", F.explode(F.sequence(
        "_first_end", "_last_end", F.lit(S.FIVE_MIN).cast("long"))).alias("_end"))
    return spread.groupBy("_end", "item_id").agg(F.count(F.lit(1)).alias("dropped")).select(
        F.timestamp_seconds("_end").alias("window_end"), "item_id", "dropped")


def _open_hours(views: DataFrame, delay: int) -> DataFrame:
    end = F.floor(F.col("epoch_s") / F.lit(T.HOUR)) * T.HOUR + T.HOUR
    return views.where(F.col("stream_time").isNull()
                       | (end > F.col("stream_time") - F.lit(delay)))


def stream_page_view_job(spark: SparkSession, data_dir: str, delay: int = PAGE_DELAY_S) -> DataFrame:
    views = _open_hours(_views_clocked(spark, data_dir, []), delay)
    return T.hourly_page_views(views)


def stream_unique_visitor_job(spark: SparkSession, data_dir: str, delay: int = PAGE_DELAY_S) -> DataFrame:
    views = _open_hours(_views_clocked(spark, data_dir, ["user_id"]), delay)
    return T.hourly_unique_visitors(views)


def _market_clocked(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clocked(spark, data_dir, "market_events", ["channel", "behavior"], time_col="epoch_ms")
    return df.where(F.col("behavior").isNull() | (F.col("behavior") != M.UNINSTALL))


def stream_app_market_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _market_clocked(spark, data_dir)
    return M.channel_counts(ev, ["channel", "behavior"], open_after=F.col("stream_time"))


def stream_app_market_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _market_clocked(spark, data_dir)
    return M.channel_counts(ev, [], open_after=F.col("stream_time"))


def _clicks_in_time(spark: SparkSession, data_dir: str, delay: int = 0) -> DataFrame:
    df = clocked(spark, data_dir, "ad_clicks", ["user_id", "ad_id", "province", "city"])
    return not_behind(df, "epoch_s", delay, strict=True)


def stream_ad_click_job(spark: SparkSession, data_dir: str, delay: int = 0,
                        cap: int = C.CAP) -> DataFrame:
    kept = C.first_clicks(_clicks_in_time(spark, data_dir, delay), cap).where(F.col("kind") == "kept")
    return C.province_counts(kept, open_after=F.col("stream_time"))


def stream_click_blacklist(spark: SparkSession, data_dir: str, cap: int = C.CAP) -> DataFrame:
    return C.warnings(C.first_clicks(_clicks_in_time(spark, data_dir), cap), cap)


def _logins_in_time(spark: SparkSession, data_dir: str, delay: int = LOGIN_DELAY_S) -> DataFrame:
    df = clocked(spark, data_dir, "login_events", ["user_id", "event_type"])
    return L.flag_failures(not_behind(df, "epoch_s", delay, strict=False)).drop("event_type", "stream_time")


def stream_login_fail_burst_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.fail_bursts(_logins_in_time(spark, data_dir)).drop("last_seq")


def stream_login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.fail_pairs(_logins_in_time(spark, data_dir))


def stream_login_fail_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.fail_sequences(_logins_in_time(spark, data_dir))


def stream_order_pay_timeout_job(spark: SparkSession, data_dir: str,
                                 delay: int = ORDER_DELAY_S) -> DataFrame:
    df = clocked(spark, data_dir, "order_events", ["order_id", "event_type", "tx_id"])
    ev = not_behind(df, "epoch_s", delay, strict=False)
    return O.order_statuses(ev).drop("create_s", "pay_s")


def stream_pay_receipt_match_job(spark: SparkSession, data_dir: str,
                                 delay: int = ORDER_DELAY_S) -> DataFrame:
    orders = clocked(spark, data_dir, "order_events", ["order_id", "event_type", "tx_id"])
    receipts = clocked(spark, data_dir, "pay_receipts", ["tx_id", "pay_channel"])
    pays = O.payments(not_behind(orders, "epoch_s", delay, strict=False))
    rec = not_behind(receipts, "epoch_s", delay, strict=False)
    return O.match_receipts(pays, rec).drop("pay_s", "receipt_s")


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_replays(read_table(spark, data_dir, "shop_events"))


def stream_ingest_login_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_login_log(spark, data_dir)


# Reference SQL (DuckDB) for the final stream tables. ``m`` is the greatest
# event time among rows of smaller seq, as a window over the whole feed.
def _clock_sql(table: str, time_col: str = "epoch_s") -> str:
    return f"""
SELECT *, max({time_col}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
FROM (SELECT DISTINCT * FROM {table})
"""


WATERMARK_ASCENDING_SQL = f"""
SELECT seq, epoch_s, m AS watermark_s, m - epoch_s AS lateness_s
FROM ({_clock_sql('shop_events')}) WHERE epoch_s < m
"""

WATERMARK_BOUNDED_SQL = f"""
SELECT seq, user_id, epoch_s, m - 3 AS watermark_s, m - epoch_s AS lateness_s
FROM ({_clock_sql('login_events')}) WHERE epoch_s <= m - 3
"""

_STREAM_VIEW_WINDOWS_SQL = f"""
WITH c AS ({_clock_sql('shop_events')}),
win AS (
    SELECT (epoch_s // 300 + k) * 300 AS end_s, item_id, m
    FROM c, range(1, 13) t(k) WHERE behavior = 'pv'
)
"""

STREAM_ITEM_VIEW_COUNTS_SQL = _STREAM_VIEW_WINDOWS_SQL + """
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, item_id, count(*) AS cnt
FROM win WHERE m IS NULL OR end_s > m GROUP BY end_s, item_id
"""

STREAM_HOT_ITEMS_SQL = _STREAM_VIEW_WINDOWS_SQL + """
, cnt AS (SELECT end_s, item_id, count(*) AS cnt FROM win WHERE m IS NULL OR end_s > m
          GROUP BY end_s, item_id)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM cnt
)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank::INTEGER AS rank, item_id, cnt
FROM ranked WHERE rank <= 5
"""

STREAM_LATE_DATA_SQL = _STREAM_VIEW_WINDOWS_SQL + """
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, count(*) AS dropped
FROM win WHERE end_s <= m GROUP BY end_s, item_id
"""

STREAM_PAGE_VIEWS_SQL = f"""
SELECT make_timestamp(h * 3600000000) AS window_start,
       make_timestamp((h + 1) * 3600000000) AS window_end, count(*) AS pv
FROM (SELECT epoch_s // 3600 AS h, m FROM ({_clock_sql('shop_events')}) WHERE behavior = 'pv')
WHERE m IS NULL OR (h + 1) * 3600 > m - 60 GROUP BY h
"""

STREAM_UNIQUE_VISITORS_SQL = f"""
SELECT make_timestamp(h * 3600000000) AS window_start,
       make_timestamp((h + 1) * 3600000000) AS window_end, count(DISTINCT user_id) AS uv
FROM (SELECT epoch_s // 3600 AS h, user_id, m FROM ({_clock_sql('shop_events')}) WHERE behavior = 'pv')
WHERE m IS NULL OR (h + 1) * 3600 > m - 60 GROUP BY h
"""

_STREAM_MARKET_WINDOWS_SQL = f"""
WITH c AS ({_clock_sql('market_events', 'epoch_ms')}),
win AS (
    SELECT (epoch_ms // 5000 + k) * 5000 AS end_ms, channel, behavior, m
    FROM c, range(1, 17281) t(k) WHERE behavior IS NULL OR behavior <> 'uninstall'
)
"""

STREAM_MARKET_CHANNEL_SQL = _STREAM_MARKET_WINDOWS_SQL + """
SELECT make_timestamp((end_ms - 86400000) * 1000) AS window_start,
       make_timestamp(end_ms * 1000) AS window_end, channel, behavior, count(*) AS cnt
FROM win WHERE m IS NULL OR end_ms > m GROUP BY end_ms, channel, behavior
"""

STREAM_MARKET_TOTAL_SQL = _STREAM_MARKET_WINDOWS_SQL + """
SELECT make_timestamp((end_ms - 86400000) * 1000) AS window_start,
       make_timestamp(end_ms * 1000) AS window_end, count(*) AS cnt
FROM win WHERE m IS NULL OR end_ms > m GROUP BY end_ms
"""

_STREAM_CLICKS_SQL = f"""
WITH c AS ({_clock_sql('ad_clicks')}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400
                                 ORDER BY epoch_s, seq) AS click_no,
           CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
    FROM c WHERE m IS NULL OR epoch_s >= m
)
"""

STREAM_AD_CLICK_SQL = _STREAM_CLICKS_SQL + """
, win AS (
    SELECT (epoch_s // 5 + k) * 5 AS end_s, province, m
    FROM numbered, range(1, 721) t(k) WHERE click_no <= 100
)
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, province, count(*) AS cnt
FROM win WHERE m IS NULL OR end_s > m GROUP BY end_s, province
"""

STREAM_CLICK_BLACKLIST_SQL = _STREAM_CLICKS_SQL + """
SELECT user_id, ad_id, day, make_timestamp(epoch_s * 1000000) AS warn_ts, seq AS warn_seq,
       'Click ad over 100 times today.' AS msg
FROM numbered WHERE click_no = 101
"""


def _in_time_sql(table: str, delay: int) -> str:
    return f"SELECT * EXCLUDE (m) FROM ({_clock_sql(table)}) WHERE m IS NULL OR epoch_s > m - {delay}"


def _login_stream_sql(batch_sql: str) -> str:
    return batch_sql.replace("FROM login_events", f"FROM ({_in_time_sql('login_events', 3)})", 1)


def _stream_sql_from(batch_sql: str, table: str, delay: int) -> str:
    return batch_sql.replace(f"FROM {table}", f"FROM ({_in_time_sql(table, delay)})", 1)


def _stream_login_sqls():
    from eventlens.plans import logins as L
    return (_login_stream_sql(L.LOGIN_BURST_SQL), _login_stream_sql(L.LOGIN_PAIRS_SQL),
            _login_stream_sql(L.LOGIN_SEQUENCE_SQL))


STREAM_LOGIN_BURST_SQL, STREAM_LOGIN_PAIRS_SQL, STREAM_LOGIN_SEQUENCE_SQL = _stream_login_sqls()
STREAM_ORDER_PAY_TIMEOUT_SQL = _stream_sql_from(O.ORDER_PAY_TIMEOUT_SQL, "order_events", 3600)
STREAM_PAY_RECEIPT_MATCH_SQL = _stream_sql_from(
    _stream_sql_from(O.PAY_RECEIPT_MATCH_SQL, "order_events", 3600), "pay_receipts", 3600)
STREAM_REPLAY_DEDUP_SQL = """
SELECT DISTINCT user_id, item_id, category_id, behavior, epoch_s, seq FROM shop_events
"""
