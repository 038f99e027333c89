"""Jobs on numbered micro-batches: repeated, stopped and taken one by one."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from eventlens.plans import batches, replays
from eventlens.streaming import jobs

START = 1_764_000_000 // 86_400 * 86_400 + 57_600  # midnight in UTC+8


@pytest.fixture
def feed(tmp_path):
    """Made-up events around midnight in seven batches, some late; the fifth repeats rows of the second."""
    rng = np.random.default_rng(8)
    n = 350
    table = pa.table({"user_id": np.ones(n, np.int64), "item_id": rng.integers(0, 9, n), "category_id": pa.array([None] * n, pa.int32()),
                      "behavior": rng.choice(["pv", "pv", "pv", "buy", None], n),
                      "epoch_s": START - 4000 + np.arange(n) * 25 - rng.choice([0, 0, 0, 7, 3000], n), "seq": np.arange(n)})
    batch = np.arange(n) // 50
    pq.write_table(pa.concat_tables([table, table.slice(60, 20)]), tmp_path / "shop_events.parquet")
    pq.write_table(pa.table({"seq": np.append(np.arange(n), np.arange(60, 80)), "batch_id": np.append(batch, np.full(20, 4))}),
                   tmp_path / "shop_event_batches.parquet")
    return table


def test_stored_views_survive_stops_and_repeats(spark, tmp_path, feed):
    rows = batches.batched_events(spark, str(tmp_path), ["item_id", "behavior", "epoch_s"]).persist()
    columns, want = spark_rows(batches.item_views_upsert_job(spark, str(tmp_path)))
    batches.ItemViewTable(spark, str(tmp_path / "table")).catch_up(rows.where("batch_id < 4"), at_once=1)
    table = batches.ItemViewTable(spark, str(tmp_path / "table"))
    table.apply(rows.where("batch_id = 4"))  # a stop before the batch was marked as applied
    table.catch_up(rows, at_once=1)
    assert spark_rows(table.current().select(*columns))[1] == want
    table.apply(rows.where("batch_id = 2"))
    table.catch_up(rows)
    assert spark_rows(table.current().select(*columns))[1] == want
    assert len({row[columns.index("day")] for row in want}) == 2


def test_catching_up_reads_the_feed_once(spark, tmp_path, feed):
    rows = batches.batched_events(spark, str(tmp_path), ["item_id", "behavior", "epoch_s"])
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part
    table = batches.ItemViewTable(spark, str(tmp_path / "table"))
    table.catch_up(rows.mapInArrow(counted, rows.schema), at_once=1)
    assert read.value == 350
    assert table.current().agg(F.sum("views")).first()[0] == feed["behavior"].to_pylist().count("pv")


def test_changes_of_every_batch_are_reported(spark, tmp_path, feed):
    batches.item_views_upsert_job(spark, str(tmp_path), str(tmp_path / "table"))
    known, want = set(), {}
    for batch in range(7):
        part = [r for r in feed.slice(batch * 50, 50).to_pylist() if r["behavior"] == "pv"]
        keys = {(r["epoch_s"] >= START, r["item_id"]) for r in part}
        want[batch] = (len(keys - known), len(keys & known))
        known |= keys
    found = {r.batch_id: (r.inserted, r.updated) for r in batches.ItemViewTable(spark, str(tmp_path / "table")).changes().collect()}
    assert found == want


def test_a_live_run_names_the_closing_batch(spark, tmp_path, feed):
    columns, want = spark_rows(batches.hot_items_by_batch(spark, str(tmp_path)))
    landing = tmp_path / "landing"
    landing.mkdir()

    def run(numbers) -> jobs.StreamRun:
        for k in numbers:
            path = landing / f"part-{k}.parquet"
            pq.write_table(pa.concat_tables([feed.slice(k * 50, 50), *([feed.slice(60, 20)] if k == 4 else [])]), path)
            os.utime(path, (1_000_000 + k, 1_000_000 + k))
        live = jobs.StreamRun(spark, jobs.HOT_ITEMS_BY_BATCH, str(tmp_path / "work"))
        live.start(str(landing), files_per_batch=1).awaitTermination()
        return live
    run(range(3))
    live = run(range(3, 7))
    live.close()
    results = spark.read.parquet(live.results).withColumn("batch_id", F.when(F.col("batch") < 7, F.col("batch")).cast("long"))
    assert spark_rows(results.select(*columns))[1] == want
    assert {row[columns.index("batch_id")] for row in want} > {None}


def test_batches_of_one_row_rank_as_a_stream(spark, tmp_path, feed):
    pq.write_table(pa.table({"seq": np.arange(350), "batch_id": np.arange(350)}), tmp_path / "shop_event_batches.parquet")
    columns, want = spark_rows(replays.stream_hot_items_job(spark, str(tmp_path)))
    assert spark_rows(batches.hot_items_by_batch(spark, str(tmp_path)).select(*columns))[1] == want
