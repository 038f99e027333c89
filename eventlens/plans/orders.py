"""Orders, payments and provider receipts.

Order status (timeout 15 minutes): per order, ``c`` is the earliest create
by (epoch_s, seq) and ``p`` the earliest pay at or after it; without a
create, ``p`` is the earliest pay. 'paid' when ``p - c`` is under the
timeout, 'paid_late' otherwise, 'unpaid' without ``p``, and
'pay_without_create' without ``c``.

Everything is grouped or joined on ``order_id`` or ``tx_id``: the create
minimum and the pay minimum are partial aggregates, and the joins keep the
``order_id`` partitioning so the status needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import local_day
from eventlens.sources.tables import read_table, without_replays

TIMEOUT_S = 900
RECEIPT_BOUND_S = 1800
CREATE, PAY = "create", "pay"


def order_statuses(events: DataFrame, timeout: int = TIMEOUT_S) -> DataFrame:
    """Status per order from distinct order events.

    Columns: order_id, status, create_ts, pay_ts, tx_id, delay_s, plus
    ``create_s``/``pay_s`` (epoch seconds) for callers that join on time.
    """
    ev = events.where(F.col("event_type").isin(CREATE, PAY))
    creates = (ev.where(F.col("event_type") == CREATE).groupBy("order_id")
                 .agg(F.min(F.struct("epoch_s", "seq")).alias("c")))
    pays = ev.where(F.col("event_type") == PAY).select(
        "order_id", F.struct("epoch_s", "seq", "tx_id").alias("p"))
    eligible = F.col("c").isNull() | (F.col("p.epoch_s") >= F.col("c.epoch_s"))
    first_pay = (pays.join(creates, "order_id", "left").groupBy("order_id")
                     .agg(F.min(F.when(eligible, F.col("p"))).alias("p")))
    return payment_status(creates.join(first_pay, "order_id", "full"), timeout)


def payment_status(orders: DataFrame, timeout: int = TIMEOUT_S) -> DataFrame:
    """The columns of ``order_statuses`` from each order's deciding create ``c`` and pay ``p``."""
    c_s, p_s = F.col("c.epoch_s"), F.col("p.epoch_s")
    delay = p_s - c_s
    status = (F.when(F.col("c").isNull(), "pay_without_create")
               .when(F.col("p").isNull(), "unpaid")
               .when(delay < timeout, "paid")
               .otherwise("paid_late"))
    return orders.select(
        "order_id", status.alias("status"),
        F.timestamp_seconds(c_s).alias("create_ts"), F.timestamp_seconds(p_s).alias("pay_ts"),
        F.col("p.tx_id").alias("tx_id"), delay.alias("delay_s"),
        c_s.alias("create_s"), p_s.alias("pay_s"))


def _order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_replays(read_table(spark, data_dir, "order_events"))


def order_pay_timeout_job(spark: SparkSession, data_dir: str, timeout: int = TIMEOUT_S) -> DataFrame:
    return order_statuses(_order_events(spark, data_dir), timeout).drop("create_s", "pay_s")


def payments(events: DataFrame) -> DataFrame:
    """Pays with a transaction id."""
    return events.where((F.col("event_type") == PAY) & F.col("tx_id").isNotNull()
                        & (F.col("tx_id") != ""))


def match_receipts(pays: DataFrame, receipts: DataFrame,
                   bound: int = RECEIPT_BOUND_S) -> DataFrame:
    """Pair pays and receipts on tx_id with the receipt within ``bound`` s.

    A full outer join on ``tx_id`` with the time range as a join condition:
    matched pairs, pays matching nothing and receipts matching nothing each
    give one row.
    """
    p = pays.select("tx_id", "order_id", F.col("seq").alias("pay_seq"),
                    F.col("epoch_s").alias("pay_s"))
    r = receipts.select(F.col("tx_id").alias("r_tx"), F.col("seq").alias("receipt_seq"),
                        F.col("epoch_s").alias("receipt_s"), "pay_channel")
    cond = ((p["tx_id"] == r["r_tx"])
            & r["receipt_s"].between(p["pay_s"] - bound, p["pay_s"] + bound))
    return receipt_status(p.join(r, cond, "full"))


def receipt_status(joined: DataFrame) -> DataFrame:
    """The columns of ``match_receipts`` from pays and receipts joined in full."""
    status = (F.when(F.col("pay_seq").isNull(), "receipt_only")
               .when(F.col("receipt_seq").isNull(), "pay_only").otherwise("matched"))
    return joined.select(F.coalesce("tx_id", "r_tx").alias("tx_id"), "order_id", "pay_seq",
                    "receipt_seq", F.timestamp_seconds("pay_s").alias("pay_ts"),
                    F.timestamp_seconds("receipt_s").alias("receipt_ts"), "pay_channel",
                    status.alias("status"), "pay_s", "receipt_s")


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_replays(read_table(spark, data_dir, "pay_receipts"))


def pay_receipt_match_job(spark: SparkSession, data_dir: str,
                          bound: int = RECEIPT_BOUND_S) -> DataFrame:
    pays = payments(_order_events(spark, data_dir))
    return match_receipts(pays, _receipts(spark, data_dir), bound).drop("pay_s", "receipt_s")


def pay_channel_reconciliation(spark: SparkSession, data_dir: str,
                               bound: int = RECEIPT_BOUND_S) -> DataFrame:
    """Per pay channel: receipts, matched, orphans and the lag spread."""
    pays = payments(_order_events(spark, data_dir))
    m = match_receipts(pays, _receipts(spark, data_dir), bound).where(F.col("receipt_seq").isNotNull())
    lag = F.col("receipt_s") - F.col("pay_s")
    per_receipt = m.groupBy("pay_channel", "receipt_seq").agg(
        F.max(F.col("pay_seq").isNotNull().cast("int")).alias("_m"),
        F.min(lag).alias("_min"), F.max(lag).alias("_max"))
    out = per_receipt.groupBy("pay_channel").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("_m").cast("long").alias("matched"),
        F.min("_min").alias("min_lag_s"), F.max("_max").alias("max_lag_s"))
    return out.select("pay_channel", "receipts", "matched",
                      (F.col("receipts") - F.col("matched")).alias("receipt_only"),
                      "min_lag_s", "max_lag_s")


def order_payment_chain(spark: SparkSession, data_dir: str, timeout: int = TIMEOUT_S,
                        bound: int = RECEIPT_BOUND_S) -> DataFrame:
    """Order status beside the receipt of the chosen pay."""
    st = order_statuses(_order_events(spark, data_dir), timeout)
    r = _receipts(spark, data_dir).select(
        F.col("tx_id").alias("r_tx"), F.struct(F.col("epoch_s"), F.col("seq"),
                                               F.col("pay_channel")).alias("r"))
    cond = ((st["tx_id"] == r["r_tx"])
            & r["r.epoch_s"].between(st["pay_s"] - bound, st["pay_s"] + bound))
    # Unpaid orders have no transaction; in the join they would all meet in one task.
    paid = st.where(F.col("tx_id").isNotNull()).join(r, cond, "left").groupBy(
        "order_id", "status", "tx_id", "pay_s").agg(F.min("r").alias("r"))
    j = paid.unionByName(st.where(F.col("tx_id").isNull()).select("order_id", "status", "tx_id", "pay_s"),
                         allowMissingColumns=True)
    receipt_status = (F.when(F.col("pay_s").isNull(), F.lit(None).cast("string"))
                       .when(F.col("r").isNull(), "missing").otherwise("matched"))
    return j.select("order_id", "status", "tx_id", receipt_status.alias("receipt_status"),
                    F.timestamp_seconds("r.epoch_s").alias("receipt_ts"),
                    F.col("r.pay_channel").alias("pay_channel"))


def order_status_daily_summary(spark: SparkSession, data_dir: str,
                               timeout: int = TIMEOUT_S) -> DataFrame:
    """Orders and mean delay per UTC+8 day (of create, else pay) and status."""
    st = order_statuses(_order_events(spark, data_dir), timeout)
    day = local_day(F.coalesce("create_s", "pay_s"))
    return st.withColumn("day", day).groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("delay_s").alias("avg_delay_s"))


def approx_pay_delay_percentiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per UTC+8 day of creation: paid orders and p50/p90/p99 of the pay delay.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so only
    summaries are shuffled; every returned value is one of the delays and
    its rank error is at most ``1 / accuracy`` of the day's count.
    """
    st = order_statuses(_order_events(spark, data_dir))
    paid = st.where(F.col("status").isin("paid", "paid_late")).withColumn("day", local_day("create_s"))
    q = paid.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


# Reference SQL (DuckDB) for the order and receipt queries.
_ORDER_STATUS_ROWS_SQL = """
WITH ev AS (SELECT DISTINCT order_id, event_type, tx_id, epoch_s, seq FROM order_events),
c AS (
    SELECT order_id, arg_min(epoch_s, epoch_s::HUGEINT * 1000000000000 + seq) AS c_s
    FROM ev WHERE event_type = 'create' GROUP BY order_id
),
p AS (
    SELECT e.order_id, arg_min(e.epoch_s, e.epoch_s::HUGEINT * 1000000000000 + e.seq) AS p_s,
           arg_min_null(e.tx_id, e.epoch_s::HUGEINT * 1000000000000 + e.seq) AS tx_id
    FROM ev e LEFT JOIN c ON c.order_id = e.order_id
    WHERE e.event_type = 'pay' AND (c.c_s IS NULL OR e.epoch_s >= c.c_s)
    GROUP BY e.order_id
),
ids AS (SELECT DISTINCT order_id FROM ev WHERE event_type IN ('create', 'pay')),
st AS (
    SELECT ids.order_id, c.c_s, p.p_s, p.tx_id,
           CASE WHEN c.c_s IS NULL THEN 'pay_without_create'
                WHEN p.p_s IS NULL THEN 'unpaid'
                WHEN p.p_s - c.c_s < 900 THEN 'paid' ELSE 'paid_late' END AS status
    FROM ids LEFT JOIN c ON c.order_id = ids.order_id LEFT JOIN p ON p.order_id = ids.order_id
)
"""

ORDER_PAY_TIMEOUT_SQL = _ORDER_STATUS_ROWS_SQL + """
SELECT order_id, status, make_timestamp(c_s * 1000000) AS create_ts,
       make_timestamp(p_s * 1000000) AS pay_ts, tx_id, p_s - c_s AS delay_s
FROM st
"""

ORDER_STATUS_DAILY_SQL = _ORDER_STATUS_ROWS_SQL + """
SELECT CAST(make_timestamp((coalesce(c_s, p_s) + 28800) * 1000000) AS DATE) AS day, status,
       count(*) AS orders, avg(p_s - c_s) AS avg_delay_s
FROM st GROUP BY ALL
"""

_PAY_RECEIPT_PAIRS_SQL = """
WITH pays AS (
    SELECT DISTINCT seq, order_id, tx_id, epoch_s FROM order_events
    WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
), rec AS (SELECT DISTINCT seq, tx_id, pay_channel, epoch_s FROM pay_receipts),
pairs AS (
    SELECT p.tx_id, p.order_id, p.seq AS pay_seq, r.seq AS receipt_seq, p.epoch_s AS pay_s,
           r.epoch_s AS receipt_s, r.pay_channel
    FROM pays p JOIN rec r ON p.tx_id = r.tx_id
     AND r.epoch_s BETWEEN p.epoch_s - 1800 AND p.epoch_s + 1800
)
"""

PAY_RECEIPT_MATCH_SQL = _PAY_RECEIPT_PAIRS_SQL + """
SELECT tx_id, order_id, pay_seq, receipt_seq, make_timestamp(pay_s * 1000000) AS pay_ts,
       make_timestamp(receipt_s * 1000000) AS receipt_ts, pay_channel, 'matched' AS status
FROM pairs
UNION ALL
SELECT tx_id, order_id, seq, NULL, make_timestamp(epoch_s * 1000000), NULL, NULL, 'pay_only'
FROM pays WHERE seq NOT IN (SELECT pay_seq FROM pairs)
UNION ALL
SELECT tx_id, NULL, NULL, seq, NULL, make_timestamp(epoch_s * 1000000), pay_channel, 'receipt_only'
FROM rec WHERE seq NOT IN (SELECT receipt_seq FROM pairs)
"""

PAY_CHANNEL_RECONCILIATION_SQL = _PAY_RECEIPT_PAIRS_SQL + """
SELECT r.pay_channel, count(*) AS receipts,
       count(*) FILTER (WHERE m.receipt_seq IS NOT NULL) AS matched,
       count(*) FILTER (WHERE m.receipt_seq IS NULL) AS receipt_only,
       min(m.min_lag) AS min_lag_s, max(m.max_lag) AS max_lag_s
FROM rec r LEFT JOIN (
    SELECT receipt_seq, min(receipt_s - pay_s) AS min_lag, max(receipt_s - pay_s) AS max_lag
    FROM pairs GROUP BY receipt_seq
) m ON m.receipt_seq = r.seq
GROUP BY r.pay_channel
"""

ORDER_PAYMENT_CHAIN_SQL = _ORDER_STATUS_ROWS_SQL + """
, rec AS (SELECT DISTINCT seq, tx_id, pay_channel, epoch_s FROM pay_receipts)
, m AS (
    SELECT st.order_id, arg_min(r.epoch_s, r.epoch_s::HUGEINT * 1000000000000 + r.seq) AS r_s,
           arg_min_null(r.pay_channel, r.epoch_s::HUGEINT * 1000000000000 + r.seq) AS pay_channel
    FROM st JOIN rec r ON r.tx_id = st.tx_id AND r.epoch_s BETWEEN st.p_s - 1800 AND st.p_s + 1800
    GROUP BY st.order_id
)
SELECT st.order_id, st.status, st.tx_id,
       CASE WHEN st.p_s IS NULL THEN NULL WHEN m.order_id IS NULL THEN 'missing' ELSE 'matched' END
           AS receipt_status,
       make_timestamp(m.r_s * 1000000) AS receipt_ts, m.pay_channel
FROM st LEFT JOIN m ON m.order_id = st.order_id
"""
