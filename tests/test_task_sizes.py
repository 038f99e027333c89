"""Jobs on shop events get more tasks for more rows, with the same results."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from eventlens.operators import scan
from eventlens.plans import batches, replays, shop, visitors, visits
from eventlens.sources import tables


@pytest.fixture
def folder(tmp_path):
    """Made-up events of forty users in one day, some delivered twice."""
    rng = np.random.default_rng(5)
    n = 3000
    events = pa.table({"user_id": rng.integers(0, 40, n), "item_id": rng.integers(0, 30, n), "category_id": pa.array([None] * n, pa.int32()),
                       "behavior": rng.choice(["pv", "pv", "buy", None], n), "epoch_s": 1_764_000_000 + np.arange(n) * 28, "seq": np.arange(n)})
    pq.write_table(pa.concat_tables([events, events.slice(700, 200)]), tmp_path / "shop_events.parquet")
    pq.write_table(pa.table({"seq": np.arange(n), "batch_id": np.arange(n) // 100}), tmp_path / "shop_event_batches.parquet")
    return str(tmp_path)


def _larger_tables_get_more_tasks(job, key, spark, folder, monkeypatch, capsys, tasks=32):
    want = spark_rows(job(spark, folder))
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    found = job(spark, folder)
    found.explain()
    assert re.search(rf"hashpartitioning\({key}#\d+L, {tasks}\)", capsys.readouterr().out)
    assert spark_rows(found) == want


def test_visits(spark, folder, monkeypatch, capsys):
    _larger_tables_get_more_tasks(visits.visit_session_job, "user_id", spark, folder, monkeypatch, capsys)


def test_visits_shuffle_whole_events_once(spark, folder, capsys):
    visits.visit_session_job(spark, folder).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 6


def test_visits_of_ordinary_users_take_one_shuffle(spark, folder, monkeypatch, capsys):
    monkeypatch.setattr(scan, "KEY_ROWS", 1000)
    found = visits.visit_session_job(spark, folder)
    found.collect()
    found.explain()
    final = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final and final.count("Exchange hashpartitioning") <= 2  # one counts events by user


def test_users_with_many_events_have_the_same_visits(spark, folder, monkeypatch):
    """Made-up users with about 80 events each, of whom all, some or none are put in order by spells."""
    want = spark_rows(visits.visit_session_job(spark, folder))
    for most in (0, 80):
        monkeypatch.setattr(scan, "KEY_ROWS", most)
        assert spark_rows(visits.visit_session_job(spark, folder)) == want


def test_peak_visitors(spark, folder, monkeypatch, capsys):
    _larger_tables_get_more_tasks(visitors.peak_visitors_job, "user_id", spark, folder, monkeypatch, capsys)


def test_hot_items(spark, folder, monkeypatch, capsys):
    _larger_tables_get_more_tasks(shop.hot_items_job, "seq", spark, folder, monkeypatch, capsys)


def test_hot_items_report(spark, folder, monkeypatch, capsys):
    _larger_tables_get_more_tasks(shop.hot_items_report, "seq", spark, folder, monkeypatch, capsys)


def test_item_view_counts(spark, folder, monkeypatch, capsys):
    _larger_tables_get_more_tasks(shop.item_view_counts, "seq", spark, folder, monkeypatch, capsys)


def test_hot_items_by_batch(spark, folder, monkeypatch, capsys):
    _larger_tables_get_more_tasks(batches.hot_items_by_batch, "seq", spark, folder, monkeypatch, capsys)


@pytest.mark.parametrize("job", [shop.item_view_counts, shop.hot_items_report, batches.hot_items_by_batch, replays.stream_item_view_counts])
def test_windows_of_items(job, spark, folder, monkeypatch, capsys):
    """Each of the 3,200 events may count in twelve windows."""
    _larger_tables_get_more_tasks(job, "item_id", spark, folder, monkeypatch, capsys, tasks=384)
