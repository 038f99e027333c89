"""Event-time streaming jobs give their final table however the feed is cut into batches."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.plans import replays
from eventlens.streaming import jobs
from compare import spark_rows

START = 1_764_000_000


def _feed(name: str) -> pa.Table:
    """Made-up rows in arrival order, loosely by time, some late and some delivered twice."""
    rng = np.random.default_rng(3)
    n = 400
    seconds = START + np.sort(rng.integers(0, 9000, n)) - rng.choice([0, 0, 0, 2, 5, 4000], n)
    if name == "login_events":
        seconds = START + np.arange(n) // 3 - rng.choice([0, 0, 1, 6], n)
    columns = {
        "shop_events": {"user_id": rng.integers(0, 9, n), "item_id": rng.integers(0, 8, n), "category_id": np.ones(n, np.int32),
                        "behavior": rng.choice(["pv", "pv", "buy"], n), "epoch_s": seconds},
        "ad_clicks": {"user_id": rng.integers(0, 2, n), "ad_id": np.zeros(n, np.int64), "province": rng.choice(["beijing", "hebei"], n),
                      "city": ["x"] * n, "epoch_s": seconds},
        "login_events": {"user_id": rng.integers(0, 3, n), "ip": ["1.1.1.1"] * n,
                         "event_type": rng.choice(["fail", "fail", "fail", "success"], n), "epoch_s": seconds},
        "market_events": {"user_id": ["d"] * n, "behavior": rng.choice(["view", "uninstall"], n), "channel": rng.choice(["a", "b"], n),
                          "epoch_ms": seconds * 1000},
    }[name]
    table = pa.table(columns | {"seq": np.arange(n)})
    return pa.concat_tables([table.slice(0, 300), table.slice(50, 5), table.slice(300)])


JOBS = [
    (jobs.ITEM_VIEW_COUNTS, replays.stream_item_view_counts), (jobs.HOT_ITEMS, replays.stream_hot_items_job),
    (jobs.PAGE_VIEWS, replays.stream_page_view_job), (jobs.UNIQUE_VISITORS, replays.stream_unique_visitor_job),
    (jobs.MARKET_TOTAL, replays.stream_app_market_total_job), (jobs.MARKET_BY_CHANNEL, replays.stream_app_market_channel_job),
    (jobs.AD_CLICKS, replays.stream_ad_click_job), (jobs.CLICK_WARNINGS, replays.stream_click_blacklist),
    (jobs.LOGIN_PAIRS, replays.stream_login_fail_pairs_job), (jobs.LOGIN_SEQUENCES, replays.stream_login_fail_sequence_job),
    (jobs.LOGIN_BURSTS, replays.stream_login_fail_burst_job),
]


@pytest.mark.parametrize(("job", "plan"), JOBS, ids=[plan.__name__ for _, plan in JOBS])
def test_results_do_not_depend_on_batches(spark, tmp_path, job, plan):
    table = _feed(job.feed)
    pq.write_table(table, tmp_path / f"{job.feed}.parquet")
    folder = tmp_path / "landing"
    folder.mkdir()

    def land(number: int, part: pa.Table) -> None:
        path = folder / f"part-{number}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + number, 1_000_000 + number))

    land(0, table.slice(0, 130))
    jobs.StreamRun(spark, job, str(tmp_path / "work")).start(str(folder), files_per_batch=1).awaitTermination()
    land(1, table.slice(130, 150))
    land(2, table.slice(280))
    run = jobs.StreamRun(spark, job, str(tmp_path / "work"))  # goes on where the first one stopped
    run.start(str(folder), files_per_batch=1).awaitTermination()
    run.close()
    columns, want = spark_rows(plan(spark, str(tmp_path)))
    _, got = spark_rows(spark.read.parquet(run.results).select(*columns))
    assert want
    assert got == want


def test_open_rows_stay_few(spark):
    """Made-up rows of one busy user: only what a later result may need is carried on."""
    day = START // 86_400 * 86_400 - 8 * 3600
    clicks = spark.range(500).select(F.lit(1).alias("user_id"), F.lit(2).alias("ad_id"), (day + F.col("id")).alias("epoch_s"),
                                     F.col("id").alias("seq"), F.lit(None).cast("long").alias("stream_time"))
    for job in (jobs.AD_CLICKS, jobs.CLICK_WARNINGS):
        assert job.still_open(clicks, day + 500).count() == 101  # the kept clicks and the warning
        assert job.still_open(clicks, day + 86_400 + 3599).count() == 101  # a window still reaches into the day
        assert job.still_open(clicks, day + 86_400 + 3600).count() == 0
    fails = spark.range(1000).select(F.lit(1).alias("user_id"), F.lit("fail").alias("event_type"), (START + F.col("id")).alias("epoch_s"),
                                     F.col("id").alias("seq"), F.lit(None).cast("long").alias("stream_time"))
    kept = jobs.LOGIN_BURSTS.still_open(fails, START + 1000)
    assert sorted(r.seq for r in kept.collect()) == list(range(939, 1000))  # a minute, and the failure before it
    ended = fails.withColumn("event_type", F.when(F.col("seq") == 939, "success").otherwise("fail"))
    assert jobs.LOGIN_BURSTS.still_open(ended, START + 1000).count() == 60
