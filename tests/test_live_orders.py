"""Live order jobs and late-row counts give the batch plans' tables, each row once, however the feed is cut."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from eventlens.operators.clock import late_rows, with_stream_clock
from eventlens.plans import replays
from eventlens.sources.tables import without_replays
from eventlens.streaming.arrivals import ArrivalLog
from eventlens.streaming.late_views import LateViews
from eventlens.streaming.orders import OrderTimeouts, ReceiptMatches

START = 1_764_000_000


def _orders() -> pa.Table:
    """Made-up orders: repeated, paid twice, paid before they are created, without either, and late."""
    rng = np.random.default_rng(5)
    rows = []
    for order in range(150):
        at = START + int(rng.integers(0, 20_000))
        if rng.random() < 0.9:
            rows += [(order, "create", None, at)] * int(rng.choice([1, 1, 2]))
        for k in range(int(rng.choice([0, 1, 1, 2]))):
            rows.append((order, "pay", f"t{order}-{k}", at + int(rng.choice([-5, 0, 30, 899, 900, 5000, 40_000]))))
    rows += [(7, "Pay", "x", START + 50), (8, None, None, START + 60), (9, "pay", "", START + 70)]
    arrival = [t + rng.choice([0, 0, 0, 20, 3000, 9000]) for *_, t in rows]
    rows = [rows[i] for i in np.argsort(arrival, kind="stable")]
    table = pa.table(dict(zip(["order_id", "event_type", "tx_id", "epoch_s"], map(list, zip(*rows)))) | {"seq": np.arange(len(rows))})
    return pa.concat_tables([table.slice(0, 200), table.slice(40, 9), table.slice(200)])  # nine rows are delivered again


def _receipts(orders: pa.Table) -> pa.Table:
    rng = np.random.default_rng(6)
    pays = [(tx, t) for kind, tx, t in zip(*(orders[c].to_pylist() for c in ("event_type", "tx_id", "epoch_s"))) if kind == "pay" and tx]
    rows = [(tx, "wechat", t + int(rng.choice([-1801, -1800, -20, 0, 1800, 1801]))) for tx, t in pays[::2]] + [("none", None, START + 99)] * 2
    rows.sort(key=lambda row: row[2] + rng.choice([0, 0, 60, 7000]))
    return pa.table(dict(zip(["tx_id", "pay_channel", "epoch_s"], map(list, zip(*rows)))) | {"seq": np.arange(len(rows))})


def _land(folder, number: int, part: pa.Table) -> None:
    folder.mkdir(exist_ok=True)
    path = folder / f"part-{number}.parquet"
    pq.write_table(part, path)
    os.utime(path, (1_000_000 + number, 1_000_000 + number))


@pytest.fixture
def feeds(tmp_path):
    orders = _orders()
    receipts = _receipts(orders)
    pq.write_table(orders, tmp_path / "order_events.parquet")
    pq.write_table(receipts, tmp_path / "pay_receipts.parquet")
    return orders, receipts


def test_each_order_is_reported_once(spark, tmp_path, feeds):
    orders, _ = feeds
    columns, want = spark_rows(replays.stream_order_pay_timeout_job(spark, str(tmp_path)))
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    sizes = []
    for number, part in enumerate([orders.slice(0, 60), orders.slice(60, 120), orders.slice(180)]):
        _land(landing, number, part)
        job = OrderTimeouts(spark, work)  # every turn goes on where the one before stopped
        job.advance(str(landing), files_per_batch=1)
        _, so_far = spark_rows(job.results().select(*columns))
        sizes.append(so_far.total())
        assert not so_far - want
    job.close()
    assert 0 < sizes[1] < want.total()  # paid orders don't wait for the end
    assert spark_rows(job.results().select(*columns))[1] == want
    assert {key[1] for key in want} == {"paid", "paid_late", "unpaid", "pay_without_create"}


def test_matches_and_orphans_are_reported_once(spark, tmp_path, feeds):
    orders, receipts = feeds
    columns, want = spark_rows(replays.stream_pay_receipt_match_job(spark, str(tmp_path)))
    paid, received, work = tmp_path / "paid", tmp_path / "received", str(tmp_path / "work")
    half = receipts.num_rows // 2
    for number, parts in enumerate([(orders.slice(0, 150), receipts.slice(0, half)), (orders.slice(150), receipts.slice(half))]):
        _land(paid, number, parts[0])
        _land(received, number, parts[1])
        job = ReceiptMatches(spark, work)
        job.advance(str(paid), str(received))
        assert not spark_rows(job.results().select(*columns))[1] - want
    job.close()
    assert spark_rows(job.results().select(*columns))[1] == want
    assert {key[columns.index("status")] for key in want} == {"matched", "pay_only", "receipt_only"}


def _views() -> pa.Table:
    """Made-up views, some up to two hours late and some delivered twice."""
    rng = np.random.default_rng(7)
    n = 500
    times = START + np.arange(n) * 20 - rng.choice([0, 0, 5, 400, 7200], n)
    table = pa.table({"user_id": np.ones(n, np.int64), "item_id": rng.integers(0, 4, n), "category_id": pa.array([None] * n, pa.int32()),
                      "behavior": rng.choice(["pv", "pv", "buy"], n), "epoch_s": times, "seq": np.arange(n) + 16_200})
    return pa.concat_tables([table.slice(0, 400), table.slice(100, 60), table.slice(400)])


def test_runs_report_their_late_rows(spark, tmp_path):
    views = _views()
    pq.write_table(views, tmp_path / "shop_events.parquet")
    columns, want = spark_rows(replays.stream_late_data(spark, str(tmp_path)))
    for number, part in enumerate([views.slice(0, 100), views.slice(100, 300), views.slice(400)]):
        _land(tmp_path / "landing", number, part)
        if number:  # the first run finds two files
            LateViews(spark, str(tmp_path / "work")).take_in(str(tmp_path / "landing"), files_per_batch=1)
    job = LateViews(spark, str(tmp_path / "work"))
    assert want and spark_rows(job.dropped().select(*columns))[1] == want
    runs = job.runs().orderBy("started").collect()
    assert [r.rows for r in runs] == [400, 100]
    assert sum(r.dropped for r in runs) == sum(row[columns.index("dropped")] * n for row, n in want.items())
    assert all(0 < r.late <= r.dropped for r in runs)


@pytest.mark.parametrize("ahead", [0, 400, 10**8])
def test_late_rows_are_all_that_dropped_views_need(spark, ahead):
    """The clock needs few rows, and gives the same drops when one row is far ahead of its time."""
    feed = _views().to_pandas().drop(columns="category_id")
    feed.loc[feed.seq == 16_350, "epoch_s"] += ahead
    feed = spark.createDataFrame(feed)
    rows = without_replays(feed)
    late = late_rows(rows, feed, "epoch_s", 300)
    _, want = spark_rows(replays.dropped_views(with_stream_clock(rows, "epoch_s")))
    for found in (with_stream_clock(late, "epoch_s", seq_range=50), with_stream_clock(late, "epoch_s", seq_range=50, feed=feed)):
        assert want and spark_rows(replays.dropped_views(found))[1] == want
    assert ahead > 400 or late.count() < rows.count() * 0.7


def test_late_views_shuffle_the_feed_once(spark, tmp_path, capsys):
    pq.write_table(_views(), tmp_path / "shop_events.parquet")
    replays.stream_late_data(spark, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(seq#") == 1


def test_the_log_passes_each_offset_once(spark, tmp_path):
    _land(tmp_path / "landing", 0, _views())
    log = ArrivalLog(spark, "shop_events", str(tmp_path / "work"), lambda rows: rows, {"buys": F.col("behavior") == "buy"})
    log.take_in(str(tmp_path / "landing"))
    log.take_in(str(tmp_path / "landing"))  # nothing new has landed
    assert sorted(r.seq for r in spark.read.parquet(log.tables).select("seq").collect()) == list(range(16_200, 16_700))
