"""Structured Streaming runners for the live feeds.

Each runner reads a folder as a stream, keeps its progress in a checkpoint
folder and writes to a table folder, so a stopped job restarts where it left
off. ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to drain what has landed and stop, or
``{"processingTime": "10 seconds"}`` for a long-running job).

Jobs whose results depend on event time are in ``eventlens.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.feeds import FEED_FIELDS, number_lines, parse_lines
from eventlens.streaming.arrivals import first_deliveries

SHOP_SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint, seq bigint"


def _start(df: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None,
           mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_event_stream(spark: SparkSession, folder: str, schema: str = SHOP_SCHEMA,
                      files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def dedup_replays(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                  files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each arrival offset (``seq``) once; later deliveries of it are dropped.

    A replay may come any time after its original, so all seen offsets are
    kept, as compressed bitmaps (see ``eventlens.streaming.arrivals``).
    """
    events = read_event_stream(spark, folder, files_per_batch=files_per_batch)
    return _start(first_deliveries(events), out_dir, checkpoint, trigger)


def ingest_files(spark: SparkSession, feed: str, folder: str, valid_dir: str,
                 quarantine_dir: str, checkpoint: str, files_per_batch: int | None = None,
                 trigger: dict | None = None, line_sep: str = "\n") -> StreamingQuery:
    """Parse each file landing in ``folder`` once into typed rows and a quarantine.

    The file source records which files each micro-batch took in the
    checkpoint, so after a stop no file is skipped or read twice. Each batch
    writes under ``batch=<id>`` with overwrite, so a batch replayed after a
    failure replaces its own earlier output instead of adding to it.
    """
    names = [n for n, _ in FEED_FIELDS[feed]]
    reader = spark.readStream.option("lineSep", line_sep)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.text(folder).select(F.col("_metadata.file_path").alias("file_name"),
                                     F.col("_metadata.file_block_start").alias("_block"), "value")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(number_lines(batch), feed).persist()
        (parsed.where(F.col("_reason").isNull()).select("file_name", "line_no", *names)
         .write.mode("overwrite").parquet(f"{valid_dir}/batch={batch_id}"))
        (parsed.where(F.col("_reason").isNotNull())
         .select("file_name", "line_no", F.lit(feed).alias("feed"), F.col("value").alias("line"),
                 F.col("_reason").alias("reason"))
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))
        parsed.unpersist()

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
