"""Login-failure detection.

A failure is ``event_type`` exactly ``'fail'``; anything else, NULL
included, is a non-failure and breaks a run of failures, so events are
flagged and never filtered before the per-user scan. Events of a user are
ordered by (epoch_s, seq). Three detectors give different answers on the
same input and all are kept:

* burst: a run of failures alerts when more than ``fail_times`` of them fall
  within ``wait + allowance`` seconds of its first failure, unless the event
  ending the run comes inside that deadline;
* pairs: a failure directly after a failure less than ``within`` seconds
  earlier;
* sequence: ``m`` consecutive failures spanning less than ``within`` seconds.

The per-user scans are chunked by event time (see ``eventlens.operators.scan``)
so an account under attack all week is processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.scan import running_aggregate, time_chunk, with_previous
from eventlens.operators.windows import tumbling_start
from eventlens.sources.tables import read_table, without_replays

FAIL = "fail"
CHUNK_S = 3600
BURST_WAIT_S = 2
BURST_ALLOWANCE_S = 3
BURST_FAIL_TIMES = 2
PAIR_WITHIN_S = 2
SEQUENCE_STEPS = 3
SEQUENCE_WITHIN_S = 5
PAIR_MSG = "login fail 2 times in 2s"
SEQUENCE_MSG = "login fail"


def flag_failures(logins: DataFrame) -> DataFrame:
    """Add ``is_fail``: true exactly for event_type 'fail'."""
    return logins.withColumn("is_fail", F.col("event_type").eqNullSafe(FAIL))


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct login events with ``is_fail``."""
    logins = read_table(spark, data_dir, "login_events").select("user_id", "event_type", "epoch_s", "seq")
    return flag_failures(without_replays(logins)).drop("event_type")


def flag_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct login event with its failure flag."""
    return login_events(spark, data_dir).select(
        "seq", "user_id", F.timestamp_seconds("epoch_s").alias("event_time"), "is_fail")


def _order(by_arrival: bool) -> list[str]:
    return ["seq"] if by_arrival else ["epoch_s", "seq"]


def _chunk(by_arrival: bool, chunk_s: int):
    # Arrival order is not time order, so chunking by time would break it;
    # chunk arrival-order scans by ranges of seq instead.
    if by_arrival:
        return F.floor(F.col("seq") / F.lit(1 << 20)).cast("long")
    return time_chunk("epoch_s", chunk_s)


def fail_pairs(events: DataFrame, within: int = PAIR_WITHIN_S, by_arrival: bool = False,
               chunk_s: int = CHUNK_S) -> DataFrame:
    """A failure right after a failure less than ``within`` s earlier."""
    prev = with_previous(events, ["user_id"], _order(by_arrival), ["is_fail", "epoch_s"], 1,
                         chunk=_chunk(by_arrival, chunk_s))
    hits = prev.where(F.col("is_fail") & F.col("prev1_is_fail")
                      & (F.col("epoch_s") < F.col("prev1_epoch_s") + F.lit(within)))
    return hits.select("user_id",
                       F.timestamp_seconds("prev1_epoch_s").alias("first_fail_ts"),
                       F.timestamp_seconds("epoch_s").alias("last_fail_ts"),
                       F.col("seq").alias("last_seq"), F.lit(PAIR_MSG).alias("msg"))


def fail_sequences(events: DataFrame, steps: int = SEQUENCE_STEPS,
                   within: int = SEQUENCE_WITHIN_S, chunk_s: int = CHUNK_S) -> DataFrame:
    """``steps`` consecutive failures whose span is under ``within`` s."""
    k = steps - 1
    prev = with_previous(events, ["user_id"], ["epoch_s", "seq"], ["is_fail", "epoch_s"], k,
                         chunk=time_chunk("epoch_s", chunk_s))
    cond = F.col("is_fail")
    for j in range(1, k + 1):
        cond = cond & F.coalesce(F.col(f"prev{j}_is_fail"), F.lit(False))
    cond = cond & (F.col("epoch_s") - F.col(f"prev{k}_epoch_s") < F.lit(within))
    return prev.where(cond).select(
        "user_id", F.timestamp_seconds(f"prev{k}_epoch_s").alias("first_fail_ts"),
        F.timestamp_seconds("epoch_s").alias("last_fail_ts"),
        F.col("seq").alias("last_seq"), F.lit(SEQUENCE_MSG).alias("msg"))


def fail_bursts(events: DataFrame, fail_times: int = BURST_FAIL_TIMES,
                wait: int = BURST_WAIT_S, allowance: int = BURST_ALLOWANCE_S,
                chunk_s: int = CHUNK_S) -> DataFrame:
    """Runs of failures that alert under the deadline rule.

    Each run is identified by its first failure (a failure not preceded by
    a failure); a running max of run starts gives every later row its run.
    The non-failure that ends a run belongs to the run it ends. One
    aggregation per run then counts failures inside the deadline.
    """
    chunk = time_chunk("epoch_s", chunk_s)
    order = ["epoch_s", "seq"]
    prev = with_previous(events, ["user_id"], order, ["is_fail"], 1, chunk=chunk)
    prev_fail = F.coalesce(F.col("prev1_is_fail"), F.lit(False))
    start = F.when(F.col("is_fail") & ~prev_fail, F.struct("epoch_s", "seq"))
    runs = running_aggregate(prev, ["user_id"], order, start, "_run", how="max", chunk=chunk)
    deadline = F.col("_run.epoch_s") + F.lit(wait + allowance)
    counted = F.col("is_fail") & (F.col("epoch_s") <= deadline)
    ender = ~F.col("is_fail") & prev_fail
    member = runs.where(F.col("_run").isNotNull() & (F.col("is_fail") | ender))
    per_run = member.groupBy("user_id", "_run").agg(
        F.count(F.when(counted, 1)).alias("fail_count"),
        F.max(F.when(counted, F.col("epoch_s"))).alias("_last"),
        F.min(F.when(ender, F.col("epoch_s"))).alias("_end"),
        F.max(F.when(counted, F.struct("epoch_s", "seq"))).alias("_last_row"))
    d = F.col("_run.epoch_s") + F.lit(wait + allowance)
    alerts = per_run.where((F.col("fail_count") > fail_times)
                           & (F.col("_end").isNull() | (F.col("_end") > d)))
    return alerts.select(
        "user_id", F.timestamp_seconds("_run.epoch_s").alias("first_fail_ts"),
        F.timestamp_seconds("_last").alias("last_fail_ts"),
        F.col("fail_count").cast("long"),
        F.concat(F.lit("login fail in 2s for "), F.col("fail_count").cast("string"),
                 F.lit(" times.")).alias("msg"),
        F.col("_last_row.seq").alias("last_seq"))


def login_fail_burst_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_bursts(login_events(spark, data_dir)).drop("last_seq")


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_pairs(login_events(spark, data_dir))


def login_fail_pairs_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs in arrival (seq) order; an older failure arriving later alerts."""
    return fail_pairs(login_events(spark, data_dir), by_arrival=True)


def login_fail_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_sequences(login_events(spark, data_dir))


def alert_union(events: DataFrame) -> DataFrame:
    """The three detectors' alerts in one table, tagged by detector."""
    cols = ["detector", "user_id", "first_fail_ts", "last_fail_ts", "last_seq", "fail_count", "msg"]
    burst = fail_bursts(events).withColumn("detector", F.lit("burst")).select(*cols)
    pairs = (fail_pairs(events).withColumn("detector", F.lit("pairs"))
             .withColumn("fail_count", F.lit(2).cast("long")).select(*cols))
    seqs = (fail_sequences(events).withColumn("detector", F.lit("sequence"))
            .withColumn("fail_count", F.lit(SEQUENCE_STEPS).cast("long")).select(*cols))
    return burst.unionByName(pairs).unionByName(seqs)


def login_alert_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_union(login_events(spark, data_dir))


def login_attack_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and distinct accounts per client address and UTC hour."""
    logins = read_table(spark, data_dir, "login_events")
    fails = without_replays(logins.where((F.col("event_type") == FAIL) & F.col("ip").isNotNull())
                                  .select("ip", "user_id", "epoch_s", "seq"))
    hourly = fails.withColumn("_h", tumbling_start(F.col("epoch_s"), 3600))
    per_user = hourly.groupBy("ip", "_h", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("ip", "_h").agg(
        F.sum("_n").cast("long").alias("failures"), F.count(F.lit(1)).alias("users")
    ).select("ip", F.timestamp_seconds("_h").alias("window_start"), "failures", "users")


# Reference SQL (DuckDB) for the login queries. ``_LOGINS_SQL`` holds
# each distinct event with its failure flag.
_LOGINS_SQL = """
WITH ev AS (
    SELECT DISTINCT seq, user_id, epoch_s, coalesce(event_type = 'fail', false) AS is_fail
    FROM login_events
)
"""

FLAG_LOGIN_FAILURES_SQL = _LOGINS_SQL + """
SELECT seq, user_id, make_timestamp(epoch_s * 1000000) AS event_time, is_fail FROM ev
"""

LOGIN_PAIRS_SQL = _LOGINS_SQL + """
, lagged AS (
    SELECT *, lag(is_fail) OVER w AS p_fail, lag(epoch_s) OVER w AS p_s
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT user_id, make_timestamp(p_s * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, seq AS last_seq,
       'login fail 2 times in 2s' AS msg
FROM lagged WHERE is_fail AND p_fail AND epoch_s < p_s + 2
"""

LOGIN_PAIRS_ARRIVAL_SQL = _LOGINS_SQL + """
, lagged AS (
    SELECT *, lag(is_fail) OVER w AS p_fail, lag(epoch_s) OVER w AS p_s
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY seq)
)
SELECT user_id, make_timestamp(p_s * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, seq AS last_seq,
       'login fail 2 times in 2s' AS msg
FROM lagged WHERE is_fail AND p_fail AND epoch_s < p_s + 2
"""

LOGIN_SEQUENCE_SQL = _LOGINS_SQL + """
, lagged AS (
    SELECT *, lag(is_fail, 1) OVER w AS f1, lag(is_fail, 2) OVER w AS f2, lag(epoch_s, 2) OVER w AS s2
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT user_id, make_timestamp(s2 * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, seq AS last_seq, 'login fail' AS msg
FROM lagged WHERE is_fail AND f1 AND f2 AND epoch_s - s2 < 5
"""

# Runs: ``grp`` counts the non-failures up to each row, so a run's failures
# share it and the non-failure ending the run carries ``grp + 1``.
_LOGIN_BURST_ROWS_SQL = _LOGINS_SQL + """
, g AS (
    SELECT *, sum(CASE WHEN is_fail THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS grp
    FROM ev
), runs AS (
    SELECT user_id, grp, min(epoch_s) AS f FROM g WHERE is_fail GROUP BY user_id, grp
), counted AS (
    SELECT r.user_id, r.grp, r.f, count(*) AS fail_count, max(g.epoch_s) AS last_s,
           arg_max(g.seq, g.epoch_s::HUGEINT * 1000000000000 + g.seq) AS last_seq
    FROM runs r JOIN g ON g.user_id = r.user_id AND g.grp = r.grp AND g.is_fail AND g.epoch_s <= r.f + 5
    GROUP BY r.user_id, r.grp, r.f
), enders AS (
    SELECT user_id, grp - 1 AS grp, epoch_s AS end_s FROM g WHERE NOT is_fail
)
SELECT c.user_id, make_timestamp(c.f * 1000000) AS first_fail_ts,
       make_timestamp(c.last_s * 1000000) AS last_fail_ts, c.fail_count,
       'login fail in 2s for ' || c.fail_count || ' times.' AS msg, c.last_seq
FROM counted c LEFT JOIN enders e ON e.user_id = c.user_id AND e.grp = c.grp
WHERE c.fail_count > 2 AND (e.end_s IS NULL OR e.end_s > c.f + 5)
"""

LOGIN_BURST_SQL = f"""
SELECT user_id, first_fail_ts, last_fail_ts, fail_count, msg FROM ({_LOGIN_BURST_ROWS_SQL})
"""

LOGIN_ALERT_UNION_SQL = f"""
SELECT 'burst' AS detector, user_id, first_fail_ts, last_fail_ts, last_seq, fail_count, msg
FROM ({_LOGIN_BURST_ROWS_SQL})
UNION ALL
SELECT 'pairs', user_id, first_fail_ts, last_fail_ts, last_seq, 2, msg FROM ({LOGIN_PAIRS_SQL})
UNION ALL
SELECT 'sequence', user_id, first_fail_ts, last_fail_ts, last_seq, 3, msg FROM ({LOGIN_SEQUENCE_SQL})
"""

LOGIN_ATTACK_BY_IP_SQL = """
SELECT ip, make_timestamp(h * 3600000000) AS window_start, count(*) AS failures,
       count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT seq, ip, user_id, epoch_s // 3600 AS h FROM login_events
      WHERE event_type = 'fail' AND ip IS NOT NULL)
GROUP BY ip, h
"""
