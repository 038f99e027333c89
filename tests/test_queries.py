"""Every job against its DuckDB statement over the same Parquet tables.

Each job runs on the smallest table set and on the ``odd`` set (nulls,
repeated rows, repeated keys); the Spark rows and the SQL rows must be the
same multiset.
"""

from __future__ import annotations

import pytest

import compare
from eventlens.plans import (attribution, batches, clicks, conversion, feeds, installs, logins, market, orders, profiles, replays, shop,
                             takeovers, traffic, visitors, visits)

JOBS = {
    "hot_items_job": (shop.hot_items_job, shop.HOT_ITEMS_SQL),
    "item_view_counts": (shop.item_view_counts, shop.ITEM_VIEW_COUNTS_SQL),
    "hot_items_report": (shop.hot_items_report, shop.HOT_ITEMS_REPORT_SQL),
    "hot_categories_top_n": (shop.hot_categories_top_n, shop.HOT_CATEGORIES_SQL),
    "format_window_bounds": (shop.format_window_bounds, shop.FORMAT_WINDOW_BOUNDS_SQL),
    "page_view_job": (traffic.page_view_job, traffic.PAGE_VIEWS_SQL),
    "unique_visitor_job": (traffic.unique_visitor_job, traffic.UNIQUE_VISITORS_SQL),
    "daily_traffic_summary": (traffic.daily_traffic_summary, traffic.DAILY_TRAFFIC_SQL),
    "click_cap": (clicks.click_cap, clicks.CLICK_CAP_SQL),
    "click_blacklist": (clicks.click_blacklist, clicks.CLICK_BLACKLIST_SQL),
    "click_cap_tagged": (clicks.click_cap_tagged, clicks.CLICK_CAP_TAGGED_SQL),
    "ad_click_job": (clicks.ad_click_job, clicks.AD_CLICK_JOB_SQL),
    "local_day_boundary": (clicks.local_day_boundary, clicks.LOCAL_DAY_BOUNDARY_SQL),
    "ad_fraud_daily_summary": (clicks.ad_fraud_daily_summary, clicks.AD_FRAUD_DAILY_SQL),
    "app_market_channel_job": (market.app_market_channel_job, market.MARKET_CHANNEL_SQL),
    "app_market_total_job": (market.app_market_total_job, market.MARKET_TOTAL_SQL),
    "market_channel_daily_devices": (market.market_channel_daily_devices, market.MARKET_DAILY_DEVICES_SQL),
    "epoch_to_event_time": (market.epoch_to_event_time, market.EPOCH_TO_EVENT_TIME_SQL),
    "flag_login_failures": (logins.flag_login_failures, logins.FLAG_LOGIN_FAILURES_SQL),
    "login_fail_burst_job": (logins.login_fail_burst_job, logins.LOGIN_BURST_SQL),
    "login_fail_pairs_job": (logins.login_fail_pairs_job, logins.LOGIN_PAIRS_SQL),
    "login_fail_pairs_arrival": (logins.login_fail_pairs_arrival, logins.LOGIN_PAIRS_ARRIVAL_SQL),
    "login_fail_sequence_job": (logins.login_fail_sequence_job, logins.LOGIN_SEQUENCE_SQL),
    "login_alert_union": (logins.login_alert_union, logins.LOGIN_ALERT_UNION_SQL),
    "login_attack_by_ip": (logins.login_attack_by_ip, logins.LOGIN_ATTACK_BY_IP_SQL),
    "order_pay_timeout_job": (orders.order_pay_timeout_job, orders.ORDER_PAY_TIMEOUT_SQL),
    "pay_receipt_match_job": (orders.pay_receipt_match_job, orders.PAY_RECEIPT_MATCH_SQL),
    "order_payment_chain": (orders.order_payment_chain, orders.ORDER_PAYMENT_CHAIN_SQL),
    "order_status_daily_summary": (orders.order_status_daily_summary, orders.ORDER_STATUS_DAILY_SQL),
    "pay_channel_reconciliation": (orders.pay_channel_reconciliation, orders.PAY_CHANNEL_RECONCILIATION_SQL),
    "scan_text_lines": (feeds.scan_text_lines, feeds.SCAN_TEXT_LINES_SQL),
    "ingest_user_behavior": (feeds.ingest_user_behavior, feeds.INGEST_USER_BEHAVIOR_SQL),
    "ingest_ad_clicks": (feeds.ingest_ad_clicks, feeds.INGEST_AD_CLICKS_SQL),
    "ingest_login_log": (feeds.ingest_login_log, feeds.INGEST_LOGIN_LOG_SQL),
    "ingest_order_log": (feeds.ingest_order_log, feeds.INGEST_ORDER_LOG_SQL),
    "ingest_receipts": (feeds.ingest_receipts, feeds.INGEST_RECEIPTS_SQL),
    "ingest_market_events": (feeds.ingest_market_events, feeds.INGEST_MARKET_EVENTS_SQL),
    "feed_line_quarantine": (feeds.feed_line_quarantine, feeds.FEED_LINE_QUARANTINE_SQL),
    "split_and_cast": (feeds.split_and_cast, feeds.SPLIT_AND_CAST_SQL),
    "replay_dedup": (profiles.replay_dedup, profiles.REPLAY_DEDUP_SQL),
    "user_activity_risk": (profiles.user_activity_risk, profiles.USER_ACTIVITY_RISK_SQL),
    "ad_purchase_attribution_job": (attribution.ad_purchase_attribution_job, attribution.AD_PURCHASE_ATTRIBUTION_SQL),
    "app_installed_base_job": (installs.app_installed_base_job, installs.INSTALLED_BASE_SQL),
    "visit_session_job": (visits.visit_session_job, visits.VISITS_SQL),
    "peak_visitors_job": (visitors.peak_visitors_job, visitors.PEAK_VISITORS_SQL),
    "visitor_retention_job": (visitors.visitor_retention_job, visitors.VISITOR_RETENTION_SQL),
    "shopping_funnel_job": (conversion.shopping_funnel_job, conversion.SHOPPING_FUNNEL_SQL),
    "items_bought_together_job": (conversion.items_bought_together_job, conversion.ITEMS_BOUGHT_TOGETHER_SQL),
    "login_takeover_job": (takeovers.login_takeover_job, takeovers.LOGIN_TAKEOVER_SQL),
    "item_views_upsert_job": (batches.item_views_upsert_job, batches.ITEM_VIEWS_UPSERT_SQL),
    "hot_items_by_batch": (batches.hot_items_by_batch, batches.HOT_ITEMS_BY_BATCH_SQL),
    "stream_watermark_ascending": (replays.stream_watermark_ascending, replays.WATERMARK_ASCENDING_SQL),
    "stream_watermark_bounded": (replays.stream_watermark_bounded, replays.WATERMARK_BOUNDED_SQL),
    "stream_late_data": (replays.stream_late_data, replays.STREAM_LATE_DATA_SQL),
    "stream_item_view_counts": (replays.stream_item_view_counts, replays.STREAM_ITEM_VIEW_COUNTS_SQL),
    "stream_hot_items_job": (replays.stream_hot_items_job, replays.STREAM_HOT_ITEMS_SQL),
    "stream_page_view_job": (replays.stream_page_view_job, replays.STREAM_PAGE_VIEWS_SQL),
    "stream_unique_visitor_job": (replays.stream_unique_visitor_job, replays.STREAM_UNIQUE_VISITORS_SQL),
    "stream_app_market_channel_job": (replays.stream_app_market_channel_job, replays.STREAM_MARKET_CHANNEL_SQL),
    "stream_app_market_total_job": (replays.stream_app_market_total_job, replays.STREAM_MARKET_TOTAL_SQL),
    "stream_ad_click_job": (replays.stream_ad_click_job, replays.STREAM_AD_CLICK_SQL),
    "stream_click_blacklist": (replays.stream_click_blacklist, replays.STREAM_CLICK_BLACKLIST_SQL),
    "stream_login_fail_burst_job": (replays.stream_login_fail_burst_job, replays.STREAM_LOGIN_BURST_SQL),
    "stream_login_fail_pairs_job": (replays.stream_login_fail_pairs_job, replays.STREAM_LOGIN_PAIRS_SQL),
    "stream_login_fail_sequence_job": (replays.stream_login_fail_sequence_job, replays.STREAM_LOGIN_SEQUENCE_SQL),
    "stream_order_pay_timeout_job": (replays.stream_order_pay_timeout_job, replays.STREAM_ORDER_PAY_TIMEOUT_SQL),
    "stream_pay_receipt_match_job": (replays.stream_pay_receipt_match_job, replays.STREAM_PAY_RECEIPT_MATCH_SQL),
    "stream_replay_dedup": (replays.stream_replay_dedup, replays.STREAM_REPLAY_DEDUP_SQL),
}


# Jobs whose sliding windows emit millions of rows on the smallest set; they
# are compared on the odd set only to keep the suite short.
WIDE = {"app_market_channel_job", "stream_app_market_channel_job", "ad_click_job",
        "stream_ad_click_job"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, compare.duck(path)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, tables, name):
    path, con = tables
    if name in WIDE and not path.endswith("/odd"):
        pytest.skip("wide output: compared on the odd set")
    job, sql = JOBS[name]
    cols, got = compare.spark_rows(job(spark, path))
    want = compare.sql_rows(con, sql, cols)
    assert got == want, compare.diff(got, want)
