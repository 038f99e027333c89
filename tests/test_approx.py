"""Sketch-based estimates against exact answers, within their stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import local_day
from eventlens.plans import market, orders, traffic
from eventlens.sources.tables import read_table, without_replays


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    return f"{data_root}/{request.param}"


def test_unique_visitors_within_five_percent(spark, path):
    est = {r.window_start: r.uv_estimate for r in traffic.approx_unique_visitors(spark, path).collect()}
    exact = {r.window_start: r.uv for r in traffic.unique_visitor_job(spark, path).collect()}
    assert est.keys() == exact.keys()
    for k, uv in exact.items():
        assert abs(est[k] - uv) <= 0.05 * uv, (k, est[k], uv)


def test_market_devices_within_five_percent(spark, path):
    key = ("day", "channel")
    est = {tuple(r[c] for c in key): r.devices_estimate
           for r in market.approx_market_devices_by_channel(spark, path).collect()}
    exact = {tuple(r[c] for c in key): r.devices
             for r in market.market_channel_daily_devices(spark, path).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_pay_delay_percentiles_within_rank_error(spark, path):
    paid = (orders.order_pay_timeout_job(spark, path)
            .where(F.col("status").isin("paid", "paid_late"))
            .select(local_day(F.unix_timestamp("create_ts")).alias("day"), "delay_s"))
    delays: dict = {}
    for r in paid.collect():
        delays.setdefault(r.day, []).append(r.delay_s)
    got = {r.day: r for r in orders.approx_pay_delay_percentiles(spark, path).collect()}
    assert got.keys() == delays.keys()
    for day, ds in delays.items():
        ds.sort()
        n = len(ds)
        row = got[day]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in ds
            lo, hi = ds.index(v), n - 1 - ds[::-1].index(v)
            gap = 0 if lo <= q * n <= hi + 1 else min(abs(lo - q * n), abs(hi + 1 - q * n))
            assert gap <= 0.01 * n + 1, (day, q, v, lo, hi, n)


def test_hot_items_daily_bounds(spark, path):
    views = (without_replays(read_table(spark, path, "shop_events"))
             .where(F.col("behavior") == "pv")
             .select(local_day("epoch_s").alias("day"), "item_id"))
    exact: dict = {}
    totals: dict = {}
    for r in views.groupBy("day", "item_id").count().collect():
        exact[(r.day, r.item_id)] = r["count"]
        totals[r.day] = totals.get(r.day, 0) + r["count"]
    got = {(r.day, r.item_id): r.est_views for r in traffic.approx_hot_items_daily(spark, path).collect()}
    for (day, item), c in exact.items():
        n = totals[day]
        if c >= 0.01 * n:
            assert (day, item) in got, (day, item, c, n)
        if (day, item) in got:
            assert c >= 0.005 * n, (day, item, c, n)
            assert abs(got[(day, item)] - c) <= math.ceil(0.005 * n), (day, item, got[(day, item)], c)
    for (day, item) in got:
        assert (day, item) in exact
