"""Payment deadlines and provider receipts on live feeds.

Feeds are first rewritten without replays and late rows (``ArrivalLog``). Spark's
own stateful operators then read them, with a watermark an hour behind: no
row that is still to come is older, so nothing is lost to it, and results can be
appended as soon as they are settled.

``advance`` processes what has landed and stops; call it again, from
a new process too, to go on. ``close`` ends the feeds for good and writes what was still open.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.plans import orders
from eventlens.plans.replays import ORDER_DELAY_S
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.arrivals import ArrivalLog

# 2200-01-01, which stands for the end of a feed: after every real event, and within the range of pandas.
END_S = 7_258_118_400
# How long a reported order is remembered, so that a repeated create or pay does not report it again.
REMEMBERED_S = 90 * 86_400


class PunctualFeed:
    """A feed without replays and rows that came more than ``ORDER_DELAY_S`` late."""

    def __init__(self, spark: SparkSession, feed: str, work_dir: str, wanted: Column | None = None) -> None:
        late = F.col("stream_time").isNotNull() & (F.col("epoch_s") <= F.col("stream_time") - ORDER_DELAY_S)
        kept = ~late if wanted is None else ~late & wanted
        self.log = ArrivalLog(spark, feed, work_dir, lambda rows: rows.where(kept).drop("stream_time"), {"late": late})
        self.spark, self.columns, self.take_in = spark, SCHEMAS[feed], self.log.take_in

    def stream(self) -> DataFrame:
        """The feed as a stream, with its event time as ``event_time``."""
        schema = StructType([*self.columns, StructField("batch", LongType())])
        rows = self.spark.readStream.schema(schema).parquet(self.log.tables).drop("batch")
        return rows.withColumn("event_time", F.timestamp_seconds("epoch_s")).withWatermark("event_time", f"{ORDER_DELAY_S} seconds")

    def close(self) -> None:
        """Move the stream's clock past every event."""
        end = self.spark.range(1).select(*(F.lit(END_S if f.name == "epoch_s" else None).cast(f.dataType).alias(f.name) for f in self.columns))
        end.write.mode("overwrite").parquet(f"{self.log.tables}/batch={END_S}")


def _append(results: DataFrame, work_dir: str) -> None:
    (results.writeStream.format("parquet").option("path", f"{work_dir}/results").option("checkpointLocation", f"{work_dir}/results-checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


class OrderTimeouts:
    """Appends each order's payment status once, when no event still to come can change it.

    A payment settles its order once the stream is an hour past it. The order's events are then
    freed, and only a mark stays for ``REMEMBERED_S``. Unpaid orders can be paid any time, so they stay open until ``close``.
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.spark, self.dir = spark, work_dir.rstrip("/")
        self.feed = PunctualFeed(spark, "order_events", f"{self.dir}/orders", F.col("event_type").isin(orders.CREATE, orders.PAY))

    def advance(self, folder: str, files_per_batch: int | None = None) -> None:
        self.feed.take_in(folder, files_per_batch)
        self._report()

    def close(self) -> None:
        self.feed.close()
        self._report()

    def results(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.dir}/results")

    def _report(self) -> None:
        decided = self.feed.stream().groupBy("order_id").applyInPandasWithState(
            _settle, "order_id long, create_s long, pay_s long, tx_id string", "events string", "append", GroupStateTimeout.EventTimeTimeout)
        deciding = decided.select("order_id", F.when(F.col("create_s").isNotNull(), F.struct(F.col("create_s").alias("epoch_s"))).alias("c"),
                                  F.when(F.col("pay_s").isNotNull(), F.struct(F.col("pay_s").alias("epoch_s"), "tx_id")).alias("p"))
        _append(orders.payment_status(deciding).drop("create_s", "pay_s"), self.dir)


def _settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep an order's events that may still decide its status; return the deciding ones once they are settled.

    The state holds the earliest create and the payments, in order of time and arrival, or just
    the time until which a reported order is remembered.
    """
    now = state.getCurrentWatermarkMs() // 1000  # every event still to come is later
    kept = json.loads(state.get[0]) if state.exists else {"create": None, "pays": []}
    if "until" in kept:
        if kept["until"] <= now:
            state.remove()
        else:
            state.setTimeoutTimestamp(kept["until"] * 1000)
        return
    create, pays = kept["create"], kept["pays"]
    for frame in frames:
        for kind, *event in zip(frame["event_type"], frame["epoch_s"].tolist(), frame["seq"].tolist(), frame["tx_id"]):
            if kind == orders.PAY:
                pays.append(event)
            elif kind == orders.CREATE and (create is None or event[:2] < create):
                create = event[:2]
    if create is None and not pays:  # the row that ends the feed
        return
    pays.sort(key=lambda event: event[:2])
    paid = next((event for event in pays if create is None or event[0] >= create[0]), None)
    ended = now >= END_S - ORDER_DELAY_S
    if ended or (create is not None and paid is not None and paid[0] <= now):
        yield pd.DataFrame({"order_id": [key[0]], "create_s": pd.array([create and create[0]], "Int64"),
                            "pay_s": pd.array([paid and paid[0]], "Int64"), "tx_id": [paid and paid[2]]})
        until = now + REMEMBERED_S
        state.update((json.dumps({"until": until}),))
        state.setTimeoutTimestamp(until * 1000)
        return
    # An earlier create can still come, but none at or before ``now``, so older payments only matter if they decide as things stand.
    pays = [event for event in pays if event is paid or event[0] > now]
    state.update((json.dumps({"create": create, "pays": pays}),))
    state.setTimeoutTimestamp((paid[0] if create is not None and paid is not None else END_S - ORDER_DELAY_S - 1) * 1000)


class ReceiptMatches:
    """Appends matched payments and receipts, and those left alone on either side, once each.

    Each feed has its own clock. A row waits for partners only as long as the slower
    feed can still bring one within ``RECEIPT_BOUND_S``.
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.spark, self.dir = spark, work_dir.rstrip("/")
        is_payment = (F.col("event_type") == orders.PAY) & (F.col("tx_id") != "")
        self.pays = PunctualFeed(spark, "order_events", f"{self.dir}/pays", is_payment)
        self.receipts = PunctualFeed(spark, "pay_receipts", f"{self.dir}/receipts")

    def advance(self, order_folder: str, receipt_folder: str, files_per_batch: int | None = None) -> None:
        self.pays.take_in(order_folder, files_per_batch)
        self.receipts.take_in(receipt_folder, files_per_batch)
        self._match()

    def close(self) -> None:
        self.pays.close()
        self.receipts.close()
        self._match()

    def results(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.dir}/results")

    def _match(self) -> None:
        pays = self.pays.stream().select("tx_id", "order_id", F.col("seq").alias("pay_seq"), F.col("epoch_s").alias("pay_s"),
                                         F.col("event_time").alias("paid"))
        receipts = self.receipts.stream().select(F.col("tx_id").alias("r_tx"), F.col("seq").alias("receipt_seq"), "pay_channel",
                                                 F.col("epoch_s").alias("receipt_s"), F.col("event_time").alias("received"))
        near = F.expr(f"tx_id = r_tx and received >= paid - interval {orders.RECEIPT_BOUND_S} seconds "
                      f"and received <= paid + interval {orders.RECEIPT_BOUND_S} seconds")
        joined = pays.join(receipts, near, "full").where("pay_seq is not null or receipt_seq is not null")  # not the rows that end the feeds
        _append(orders.receipt_status(joined).drop("pay_s", "receipt_s"), self.dir)
