"""Credit, visits, funnels, joint purchases and takeovers on rows written by hand for each bound."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from compare import spark_rows
from eventlens.operators import scan
from eventlens.plans import attribution, conversion, installs, takeovers, visitors, visits

NOON = 1_764_000_000 // 86_400 * 86_400 + 43_200
EVENT = "user_id long, item_id long, behavior string, epoch_s long, seq long"


@pytest.mark.parametrize(("click", "credited"), [(-86_401, None), (-86_400, 5), (0, 5), (1, None)])
def test_clicks_earn_credit_for_a_day(spark, click, credited):
    clicks = spark.createDataFrame([(1, 5, NOON + click, 9), (2, 6, NOON, 1)], "user_id long, ad_id long, epoch_s long, seq long")
    purchases = spark.createDataFrame([(1, NOON, 3)], "user_id long, epoch_s long, seq long")
    assert [r.ad_id for r in attribution.credit_purchases(clicks, purchases).collect()] == [credited]


def test_the_last_click_gets_the_credit(spark):
    rows = [(1, 5, NOON - 9000, 1), (1, 6, NOON - 8000, 3), (1, 7, NOON - 8000, 2), (1, 8, NOON + 1, 4)]
    clicks = spark.createDataFrame(rows, "user_id long, ad_id long, epoch_s long, seq long")
    purchases = spark.createDataFrame([(1, NOON, 0), (1, NOON - 8500, 5)], "user_id long, epoch_s long, seq long")
    assert {r.seq: r.ad_id for r in attribution.credit_purchases(clicks, purchases).collect()} == {0: 6, 5: 5}


def _visits(spark, times: list[int]) -> list[tuple[int, int]]:
    rows = [(1, k % 3, "pv", t, k) for k, t in enumerate(times)]
    found = visits.visits(spark.createDataFrame(rows, EVENT)).orderBy("start_ts").collect()
    return [(r.events, r["items"]) for r in found]


def test_visits_end_after_half_an_hour(spark):
    assert _visits(spark, [NOON, NOON + 1800]) == [(2, 2)]
    assert _visits(spark, [NOON, NOON + 1801]) == [(1, 1), (1, 1)]
    assert _visits(spark, [NOON + 3590, NOON + 3610, NOON + 7205]) == [(2, 2), (1, 1)]


def test_a_visit_may_last_for_days(spark):
    assert _visits(spark, list(range(NOON, NOON + 200_000, 1700))) == [(118, 3)]


@pytest.mark.parametrize("most", [0, 1 << 18])
def test_odd_events_of_visits(spark, monkeypatch, most):
    """Copies count once, other events of the same second do not merge, and events without a user belong to no visit."""
    monkeypatch.setattr(scan, "KEY_ROWS", most)
    rows = [(1, 5, "pv", NOON, 2), (1, 5, "pv", NOON, 2), (1, 6, None, NOON, 1), (1, 5, "buy", NOON, 3), (1, 5, "PV", NOON + 9, 0),
            (None, 5, "pv", NOON, 7), (2, 8, "pv", NOON + 1, 8), (2, 8, "pv", NOON + 1, 8)]
    found = visits.visits(spark.createDataFrame(rows, EVENT)).drop("start_ts", "end_ts").collect()
    assert sorted(map(tuple, found)) == [(1, 6, 4, 1, 2, 1), (2, 8, 1, 1, 1, 0)]
    assert not visits.visits(spark.createDataFrame([], EVENT)).collect()


@pytest.mark.parametrize(("steps", "reached"), [
    ([("pv", 5), ("cart", 5), ("buy", 5)], (1, 1, 1)), ([("cart", 4), ("pv", 5), ("buy", 6)], (1, 0, 0)),
    ([("pv", 5), ("buy", 6), ("cart", 7)], (1, 1, 0)), ([("cart", 1), ("buy", 2)], None),
    ([("pv", 1), ("cart", 2), ("buy", 3), ("cart", 9), (None, 4)], (1, 1, 1))])
def test_funnel_steps_come_in_order(spark, tmp_path, steps, reached):
    rows = [(1, 2, None, kind, t, k) for k, (kind, t) in enumerate(steps)]
    schema = "user_id long, item_id long, category_id int, behavior string, epoch_s long, seq long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "shop_events.parquet"))
    found = [tuple(r)[1:] for r in conversion.shopping_funnel_job(spark, str(tmp_path)).collect()]
    assert found == ([reached] if reached else [])


@pytest.mark.parametrize("heavy", [1, 4, 12, 100])
def test_joint_purchases_equal_brute_force(spark, heavy):
    """Buyers of up to 40 items, among them two of the same ones, whichever of them count as heavy."""
    rng = random.Random(heavy)
    baskets = {u: set(rng.sample(range(60), rng.choice([1, 2, 3, 5, 15]))) for u in range(60)}
    baskets |= {100: set(range(40)), 101: set(range(40)), 102: set(range(20, 60)), 103: {900, 901}, 104: {902}}
    pairs = defaultdict(Counter)
    for items in baskets.values():
        for a in items:
            pairs[a].update(items - {a})
    want = {(a, rank, b, n) for a, others in pairs.items()
            for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:5], 1)}
    bought = spark.createDataFrame([(u, i) for u, items in baskets.items() for i in items], "user_id long, item_id long")
    got = [tuple(r) for r in conversion.bought_together(bought, heavy=heavy).collect()]
    assert len(got) == len(want) and set(got) == want


def _guessed(spark, kinds: list[tuple[str | None, int]]) -> list[tuple[int, int, int]]:
    rows = [(1, "10.0.0.1", kind, NOON + t, k) for k, (kind, t) in enumerate(kinds)]
    logins = spark.createDataFrame(rows, "user_id long, ip string, event_type string, epoch_s long, seq long")
    return [(r.seq, r.failures, r.wait_s) for r in takeovers.guessed_logins(logins).collect()]


def test_guessing_ends_in_a_success(spark):
    assert _guessed(spark, [("fail", 0), ("fail", 2), ("fail", 4), ("success", 50)]) == [(3, 3, 46)]
    assert _guessed(spark, [("fail", 0), ("fail", 2), ("fail", 5), ("success", 6)]) == []
    assert _guessed(spark, [("fail", 0), ("fail", 1), (None, 2), ("fail", 3), ("success", 4)]) == []
    assert _guessed(spark, [("fail", 0), ("fail", 1), ("fail", 2), ("error", 3), ("success", 4)]) == []
    # A run over several hours, and a second success right after the first
    slow = [("fail", 3000 * k) for k in range(6)]
    assert _guessed(spark, [("fail", -3), ("fail", -2), *slow, ("success", 15_001), ("success", 15_002)]) == [(8, 8, 1)]


def test_accounts_with_many_logins_give_the_same_takeovers(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    _, want = spark_rows(takeovers.login_takeover_job(spark, folder))
    monkeypatch.setattr(scan, "KEY_ROWS", 20)
    assert want and spark_rows(takeovers.login_takeover_job(spark, folder))[1] == want


def test_takeovers_shuffle_logins_of_ordinary_accounts_once(spark, data_root, capsys):
    """Besides replays, logins by user, known addresses and the few takeovers."""
    found = takeovers.login_takeover_job(spark, f"{data_root}/sf0.001")
    found.collect()
    found.explain()
    final = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final and final.count("Exchange hashpartitioning") <= 8


@pytest.mark.parametrize("time", [NOON, NOON + 1, NOON + 1800, NOON + 3599, -1800])
def test_purchases_count_for_an_hour(spark, time):
    logins = spark.createDataFrame([(1, 7, time), (2, 8, time), (1, 9, time)], "user_id long, seq long, epoch_s long")
    bought = [(1, time + t, k) for k, t in enumerate([-1, 0, 0, 3599, 3600])]
    purchases = spark.createDataFrame(bought, "user_id long, epoch_s long, seq long")
    assert {r.seq: r.purchases for r in takeovers.purchases_after(logins, purchases).collect()} == {7: 3, 8: 0, 9: 3}


def test_peaks_count_whole_seconds_on_both_sides_of_midnight(spark):
    midnight = NOON + 4 * 3600  # in UTC+8
    times = [(midnight - 10, midnight + 5), (midnight - 5, midnight - 1), (midnight - 1, midnight - 1), (midnight + 5, midnight + 5),
             (midnight + 6, midnight + 9)]
    found = visitors.daily_peaks(spark.createDataFrame(times, "start long, end long")).selectExpr("peak", "unix_seconds(peak_ts) t", "visits", "day")
    assert [tuple(r)[:3] for r in found.orderBy("day").collect()] == [(3, midnight - 1, 3), (2, midnight + 5, 3)]


def test_visitors_return(spark):
    views = [(1, 1), (1, 1), (1, 3), (2, 1), (3, 2), (3, 3), (None, 1)]
    found = visitors.retention(spark.createDataFrame(views, "user_id long, day int")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 2), (1, 3, 2, 1), (2, 2, 1, 1), (2, 3, 1, 1)]


def test_devices_hold_the_app_until_they_remove_it(spark):
    day, rows = 86_400_000, [
        ("a", "install", "x", 0, 1), ("a", "uninstall", "x", 3, 2), ("b", "install", None, 0, 3), ("b", "install", "x", 1, 4),
        ("c", "install", "x", 1, 5), ("c", "uninstall", "x", 1, 6), ("d", "view", "x", 4, 7)]
    app_events = spark.createDataFrame([(u, b, c, d * day, seq) for u, b, c, d, seq in rows],
                                       "user_id string, behavior string, channel string, epoch_ms long, seq long")
    found = installs.installed_base(app_events).selectExpr("unix_date(day)", "channel", "devices", "installed_today").collect()
    assert {tuple(r) for r in found} == {(0, "x", 1, 1), (0, None, 1, 1), (1, "x", 2, 1), (3, "x", 1, 0), (4, "x", 1, 0)}
