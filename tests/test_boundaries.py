"""Results just below and just above each threshold, on rows written by hand."""

from __future__ import annotations

import pandas as pd
import pytest

from compare import spark_rows
from eventlens.functions.parse import strict_integer
from eventlens.operators import windows
from eventlens.plans import clicks, logins, orders, shop, traffic

DAY = 1_764_000_000 // 86_400 * 86_400
MIDNIGHT = DAY + 16 * 3600  # 00:00 in UTC+8


def _clicks(spark, times):
    rows = [(1, 7, "hebei", "x", t, k) for k, t in enumerate(times)]
    return spark.createDataFrame(rows, "user_id long, ad_id long, province string, city string, epoch_s long, seq long")


@pytest.mark.parametrize(("n", "kept", "warned"), [(100, 100, 0), (101, 100, 1), (150, 100, 1)])
def test_click_cap(spark, n, kept, warned):
    capped = clicks.first_clicks(_clicks(spark, [DAY + k for k in range(n)]))
    assert clicks.kept_clicks(capped).count() == kept
    assert clicks.warnings(capped).count() == warned


def test_click_cap_starts_anew_at_local_midnight(spark):
    times = [MIDNIGHT - 1] * 100 + [MIDNIGHT]
    assert clicks.warnings(clicks.first_clicks(_clicks(spark, times))).count() == 0
    assert clicks.warnings(clicks.first_clicks(_clicks(spark, [*times, MIDNIGHT - 1]))).count() == 1


def _logins(spark, rows):
    return spark.createDataFrame([(1, kind == "f", t, k) for k, (kind, t) in enumerate(rows)],
                                 "user_id long, is_fail boolean, epoch_s long, seq long")


def test_login_spans(spark):
    assert logins.fail_pairs(_logins(spark, [("f", 10), ("f", 11)])).count() == 1
    assert logins.fail_pairs(_logins(spark, [("f", 10), ("f", 12)])).count() == 0
    assert logins.fail_sequences(_logins(spark, [("f", 10), ("f", 12), ("f", 14)])).count() == 1
    assert logins.fail_sequences(_logins(spark, [("f", 10), ("f", 12), ("f", 15)])).count() == 0


def test_a_success_in_time_cancels_a_burst(spark):
    failures = [("f", 10), ("f", 11), ("f", 12)]
    assert logins.fail_bursts(_logins(spark, failures)).count() == 1
    assert logins.fail_bursts(_logins(spark, [*failures, ("s", 15)])).count() == 0
    assert logins.fail_bursts(_logins(spark, [*failures, ("s", 16)])).count() == 1


@pytest.mark.parametrize("delay", [899, 900, 901])
def test_payment_deadline(spark, delay):
    rows = [(1, "create", None, DAY, 0), (1, "pay", "t", DAY + delay, 1), (2, "create", None, DAY, 2), (2, "pay", "u", DAY + 1, 3)]
    events = spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, epoch_s long, seq long")
    status = {r.order_id: r.status for r in orders.order_statuses(events).collect()}
    assert (status[1] == status[2]) == (delay < orders.TIMEOUT_S)


def test_integer_fields_are_strict(spark):
    values = ["1", "+12", "-3", "1\r", "1\n", "1\r\r", " 1", "1.0", ""]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in rows.select(strict_integer(rows.v, "bigint")).collect()] == [1, 12, -3, *[None] * 6]


def test_written_reports_equal_the_query(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    shop.write_hot_items(spark, folder, str(tmp_path))
    parts = sorted((tmp_path / "hot_items_report").glob("part-*.txt"))
    reports = shop.hot_items_report(spark, folder).orderBy("window_end").toPandas().report
    assert "".join(p.read_text() for p in parts) == "".join(reports)


def test_clicks_and_warnings_are_written_from_one_pass(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    clicks.write_ad_click_job(spark, folder, str(tmp_path))
    for name, query in (("kept_clicks", clicks.click_cap), ("click_warnings", clicks.click_blacklist)):
        wanted = query(spark, folder)
        assert spark_rows(spark.read.parquet(f"{tmp_path}/{name}.parquet").select(wanted.columns)) == spark_rows(wanted)


def test_small_groups_are_estimated_within_five_percent(spark, tmp_path):
    sizes = [n for n in range(5, 41) for _ in range(40)]
    rows = pd.DataFrame([(hour * 100 + user, hour * 3600) for hour, n in enumerate(sizes) for user in range(n)], columns=["user_id", "epoch_s"])
    rows = rows.assign(item_id=1, category_id=1, behavior="pv", seq=range(len(rows)))
    spark.createDataFrame(rows, "user_id long, epoch_s long, item_id long, category_id int, behavior string, seq long").write.parquet(f"{tmp_path}/shop_events.parquet")
    found = traffic.approx_unique_visitors(spark, str(tmp_path)).orderBy("window_start").toPandas().uv_estimate
    assert max(abs(a - b) / b for a, b in zip(found, sizes, strict=True)) <= 0.05


def test_both_window_methods_agree(spark, monkeypatch):
    rows = spark.createDataFrame([(k % 3 or None, 17 * k * k % 5000) for k in range(300)], "k long, t long")
    expected = windows.sliding_counts(rows, "t", ["k"], 600, 20).toPandas()
    monkeypatch.setattr(windows, "EXPAND_LIMIT", 1)
    monkeypatch.setattr(windows, "CHUNK_SLIDES", 7)
    found = windows.sliding_counts(rows, "t", ["k"], 600, 20).toPandas()
    order = ["k", "window_end"]
    pd.testing.assert_frame_equal(found.sort_values(order, ignore_index=True), expected.sort_values(order, ignore_index=True), check_dtype=False)
