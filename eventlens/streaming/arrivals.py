"""A live feed made ready for event-time work: every row once, beside the stream time at its arrival.

A feed lands as Parquet files. ``first_deliveries`` drops rows that were delivered
before. ``ArrivalLog`` adds the stream time (the greatest event time among all rows
with a smaller ``seq``), turns each micro-batch into a small table that other streams
can read, and logs what each run took in and dropped. The work of a batch depends on its own
rows alone, however old the feed is.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.operators.clock import with_stream_clock
from eventlens.sources.tables import SCHEMAS

# Offsets per block; a batch sends at most this many new rows of one block to a task.
BLOCK_BITS = 14
BLOCK = 1 << BLOCK_BITS


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the rows of one block of offsets that no batch has brought before."""
    seen = np.unpackbits(np.frombuffer(zlib.decompress(bytes(state.get[0])), np.uint8)) if state.exists else np.zeros(BLOCK, np.uint8)
    for frame in frames:
        at = frame["seq"].to_numpy() - key[0] * BLOCK
        new = (seen[at] == 0) & ~frame["seq"].duplicated().to_numpy()
        seen[at] = 1
        yield frame[new].drop(columns="_block")
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def first_deliveries(events: DataFrame) -> DataFrame:
    """Drop rows of a stream whose ``seq`` came before, in this or any earlier micro-batch.

    A replay may come any time after its original, so no offset is ever forgotten. They
    are kept as one compressed bitmap for each block of offsets: a few bytes for a
    block that has come whole, 2 KB at most.
    """
    blocks = events.withColumn("_block", F.shiftright("seq", BLOCK_BITS))
    return blocks.groupBy("_block").applyInPandasWithState(_unseen, events.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)


class ArrivalLog:
    """One table per micro-batch of a feed, and a log of runs, in ``work_dir``.

    ``output`` makes a batch's table from its rows with their ``stream_time`` (null for the
    first row of all). ``counts`` names what is added up over all rows of each run.
    """

    def __init__(self, spark: SparkSession, feed: str, work_dir: str, output: Callable[[DataFrame], DataFrame],
                 counts: dict[str, Column], time: str = "epoch_s") -> None:
        self.spark, self.feed, self.dir = spark, feed, work_dir.rstrip("/")
        self.output, self.counts, self.time = output, counts, time
        self.run = ""

    @property
    def tables(self) -> str:
        return f"{self.dir}/tables"

    def take_in(self, folder: str, files_per_batch: int | None = None) -> None:
        """Process what has landed in ``folder`` since the last run, then stop."""
        self.run = uuid.uuid4().hex
        reader = self.spark.readStream.schema(SCHEMAS[self.feed])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        (first_deliveries(reader.parquet(folder)).writeStream.foreachBatch(self._process)
         .option("checkpointLocation", f"{self.dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())

    def runs(self) -> DataFrame:
        """One row per run that brought rows: ``run``, when it ``started``, its ``rows`` and all ``counts``."""
        log = self.spark.read.parquet(f"{self.dir}/log")
        return log.groupBy("run").agg(F.min("at").alias("started"), *(F.sum(name).alias(name) for name in ["rows", *self.counts]))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.spark.read.parquet(f"{self.dir}/log/batch={batch_id - 1}").first().time if batch_id else None
        clocked = with_stream_clock(batch.persist(), self.time).withColumn("stream_time", F.greatest("stream_time", F.lit(before).cast("long")))
        totals = Observation()
        observed = clocked.observe(totals, F.count("*").alias("rows"), F.max(self.time).alias("time"),
                                   *(F.coalesce(F.sum(value.cast("long")), F.lit(0)).alias(name) for name, value in self.counts.items()))
        self.output(observed).write.mode("overwrite").parquet(f"{self.tables}/batch={batch_id}")
        found = totals.get
        found["time"] = max((t for t in (before, found["time"]) if t is not None), default=None)
        columns = ", ".join(f"{name} bigint" for name in found)
        (self.spark.createDataFrame([tuple(found.values())], columns).withColumn("run", F.lit(self.run)).withColumn("at", F.current_timestamp())
         .write.mode("overwrite").parquet(f"{self.dir}/log/batch={batch_id}"))
        batch.unpersist()
