"""Event-time jobs on a live feed: each result is appended once, when it is settled.

Every row carries the stream time at its arrival: the greatest event time of all
rows before it, carried over from batch to batch. A small table of open rows, those that
may still matter for a result, goes from one micro-batch to the next. A job's batch plan runs over
them and the new rows, and those results are written that the stream time has passed since the
last batch. So results do not depend on how the feed is cut into batches, and a batch costs
the same however old the feed is. A batch that is repeated after a failure replaces what it wrote before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import local_day_index
from eventlens.operators.clock import not_behind, with_stream_clock
from eventlens.plans import clicks, logins, market, shop, traffic
from eventlens.plans.replays import LOGIN_DELAY_S, PAGE_DELAY_S
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.arrivals import first_deliveries

DAY = 86_400


def since(reach: int, time: str = "epoch_s") -> Callable[[DataFrame, int], DataFrame]:
    """Keep rows that are at most ``reach`` older than the stream time."""
    return lambda rows, now: rows.where(F.col(time) >= now - reach)


@dataclass(frozen=True)
class StreamJob:
    """What a job computes from rows with their ``stream_time``, and when a result is final.

    ``settled`` is the SQL expression of the event time that decides a result row; once the stream
    time is ``delay`` past it the row cannot change. ``still_open`` picks the rows that
    later results may need once the stream has reached a time.
    """

    feed: str
    result: Callable[[DataFrame], DataFrame]
    settled: str
    still_open: Callable[[DataFrame, int], DataFrame]
    delay: int = 0
    time: str = "epoch_s"
    # Rows count as arriving with their whole micro-batch, so results name the batch that settled them.
    whole_batches: bool = False


def _views(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("behavior") == shop.VIEW)


def _item_counts(rows: DataFrame) -> DataFrame:
    return shop.view_counts(_views(rows), "item_id", open_after=F.col("stream_time"))


def _in_open_hour(rows: DataFrame) -> DataFrame:
    end = F.floor(F.col("epoch_s") / traffic.HOUR) * traffic.HOUR + traffic.HOUR
    return _views(rows).where(F.col("stream_time").isNull() | (end > F.col("stream_time") - PAGE_DELAY_S))


def _promotions(rows: DataFrame, keys: list[str]) -> DataFrame:
    kept = rows.where(F.col("behavior").isNull() | (F.col("behavior") != market.UNINSTALL))
    return market.channel_counts(kept, keys, open_after=F.col("stream_time"))


def _capped(rows: DataFrame) -> DataFrame:
    return clicks.first_clicks(not_behind(rows, "epoch_s", 0, strict=True))


def _clicks_of_open_days(rows: DataFrame, now: int) -> DataFrame:
    """Clicks of days that an open window reaches into; of each user and ad only those up to the warning.

    Clicks behind the stream time are ignored, so the first ones of a day stay the first.
    """
    recent = rows.where(local_day_index("epoch_s") >= local_day_index(F.lit(now - clicks.HOUR)))
    return _capped(recent).select(rows.columns)


def _in_time(rows: DataFrame) -> DataFrame:
    return not_behind(rows, "epoch_s", LOGIN_DELAY_S, strict=False)


def _logins(rows: DataFrame) -> DataFrame:
    return logins.flag_failures(_in_time(rows)).drop("event_type", "stream_time")


def _open_runs(rows: DataFrame, now: int) -> DataFrame:
    """Recent logins, and each user's last one before them if it failed.

    That failure shows that the next one does not begin a run. Its own run was decided before.
    """
    old = F.col("epoch_s") < now - RECENT_LOGINS_S
    last = (_in_time(rows).where(old).groupBy("user_id")
            .agg(F.max_by(F.struct(rows.columns), F.struct("epoch_s", "seq")).alias("last")).select("last.*"))
    return rows.where(~old).unionByName(last.where(F.col("event_type") == logins.FAIL))


# Longer than any run, pair or sequence of failures takes to be decided.
RECENT_LOGINS_S = 60
_WINDOW_END = "unix_seconds(window_end)"
_LAST_FAILURE = "unix_seconds(last_fail_ts)"

ITEM_VIEW_COUNTS = StreamJob("shop_events", _item_counts, _WINDOW_END, since(shop.HOUR))
HOT_ITEMS = StreamJob("shop_events", lambda rows: shop.rank_windows(_item_counts(rows), "item_id", shop.TOP), _WINDOW_END, since(shop.HOUR))
# The partition of a result is the batch that closed its window.
HOT_ITEMS_BY_BATCH = replace(HOT_ITEMS, whole_batches=True)
PAGE_VIEWS = StreamJob("shop_events", lambda rows: traffic.hourly_page_views(_in_open_hour(rows)), _WINDOW_END,
                       since(traffic.HOUR), PAGE_DELAY_S)
UNIQUE_VISITORS = StreamJob("shop_events", lambda rows: traffic.hourly_unique_visitors(_in_open_hour(rows)), _WINDOW_END,
                            since(traffic.HOUR), PAGE_DELAY_S)
MARKET_BY_CHANNEL = StreamJob("market_events", lambda rows: _promotions(rows, ["channel", "behavior"]), "unix_millis(window_end)",
                              since(DAY * 1000, "epoch_ms"), time="epoch_ms")
MARKET_TOTAL = StreamJob("market_events", lambda rows: _promotions(rows, []), "unix_millis(window_end)",
                         since(DAY * 1000, "epoch_ms"), time="epoch_ms")
AD_CLICKS = StreamJob("ad_clicks", lambda rows: clicks.province_counts(_capped(rows).where("kind = 'kept'"), open_after=F.col("stream_time")),
                      _WINDOW_END, _clicks_of_open_days)
CLICK_WARNINGS = StreamJob("ad_clicks", lambda rows: clicks.warnings(_capped(rows)), "unix_seconds(warn_ts)", _clicks_of_open_days)
LOGIN_PAIRS = StreamJob("login_events", lambda rows: logins.fail_pairs(_logins(rows)), _LAST_FAILURE, since(RECENT_LOGINS_S), LOGIN_DELAY_S)
LOGIN_BURSTS = StreamJob("login_events", lambda rows: logins.fail_bursts(_logins(rows)).drop("last_seq"),
                         f"unix_seconds(first_fail_ts) + {logins.BURST_WAIT_S + logins.BURST_ALLOWANCE_S}", _open_runs, LOGIN_DELAY_S)
LOGIN_SEQUENCES = StreamJob("login_events", lambda rows: logins.fail_sequences(_logins(rows)), _LAST_FAILURE, since(RECENT_LOGINS_S), LOGIN_DELAY_S)


class StreamRun:
    """One job on one feed, with its open rows and its results in ``work_dir``.

    Open rows lie in two folders that take turns, so the batch before can always be
    repeated. Every run has two of its own and leaves those of earlier runs alone.
    """

    def __init__(self, spark: SparkSession, job: StreamJob, work_dir: str) -> None:
        self.spark, self.job, self.dir = spark, job, work_dir.rstrip("/")
        self.feed_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[job.feed])
        run = uuid.uuid4().hex
        self.folders = [f"{self.dir}/open/{run}-{turn}" for turn in range(2)]

    @property
    def results(self) -> str:
        return f"{self.dir}/results"

    def start(self, folder: str, files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
        """Process the Parquet files landing in ``folder``, going on after the last stop."""
        reader = self.spark.readStream.schema(self.feed_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (first_deliveries(reader.parquet(folder)).writeStream.foreachBatch(self._process)
                  .option("checkpointLocation", f"{self.dir}/checkpoint"))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def close(self) -> None:
        """Write all results still open, when no more input will come."""
        last = self.spark.read.parquet(f"{self.dir}/clock").orderBy(F.desc("batch")).first()
        if last is not None and last.time is not None:
            self._write_results(self._open_rows(last.folder), last.time, None, "9999999999")

    def _open_rows(self, folder: str) -> DataFrame:
        return self.spark.read.schema(f"{self.feed_schema}, stream_time bigint").parquet(folder)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch to the open rows and write what it settles."""
        job, time = self.job, self.job.time
        last = self.spark.read.parquet(f"{self.dir}/clock/batch={batch_id - 1}").first() if batch_id else None
        before = last.time if last else None
        batch = batch.persist()
        high = batch.agg(F.max(time)).first()[0]
        now, folder = before, last.folder if last else None
        if high is not None:
            earlier = F.lit(before).cast("long")
            if job.whole_batches:
                rows = batch.withColumn("stream_time", earlier)
            else:
                rows = with_stream_clock(batch, time).withColumn("stream_time", F.greatest("stream_time", earlier))
            if before is not None:
                rows = rows.unionByName(job.still_open(self._open_rows(folder), before - job.delay))
            folder = next(f for f in self.folders if f != folder)
            rows.write.mode("overwrite").parquet(folder)
            now = high if before is None else max(high, before)
            self._write_results(self._open_rows(folder), before, now, str(batch_id))
        (self.spark.createDataFrame([(now, folder)], "time bigint, folder string")
         .write.mode("overwrite").parquet(f"{self.dir}/clock/batch={batch_id}"))
        batch.unpersist()

    def _write_results(self, rows: DataFrame, after: int | None, until: int | None, name: str) -> None:
        """Write results decided between two stream times; None sets no bound."""
        result, settled = self.job.result(rows), F.expr(self.job.settled)
        if after is not None:
            result = result.where(settled > after - self.job.delay)
        if until is not None:
            result = result.where(settled <= until - self.job.delay)
        result.write.mode("overwrite").parquet(f"{self.results}/batch={name}")
