"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, and a lost
    executor never makes Spark repeat what came before. The files stay in the
    checkpoint folder, as Spark's own checkpoints do.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
