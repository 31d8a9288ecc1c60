"""The shop's jobs end to end: read the raw tables, write every output each job produces.

Each ``write_*`` function takes the folder holding the raw tables and an output folder, and writes its
tables as Parquet under ``<out_dir>/<name>``. Run one from the command line with
``python -m eventlens <job> <tables folder> <output folder>``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventlens.operators.validate import split_valid
from eventlens.plans import behavior, logins, market, orders, overview, payments, traffic, validation
from eventlens.sources.sinks import route_outputs, write_labelled, write_table
from eventlens.sources.tables import read_table


def _out(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def write_hot_items(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Top-5 item ranking per sliding hour and its text leaderboards."""
    write_table(behavior.hot_items(spark, base_dir), _out(out_dir, "hot_items"))
    write_table(behavior.hot_items_report(spark, base_dir).orderBy("window_end").select("report"),
                _out(out_dir, "hot_items_report"), fmt="text")


def write_hot_pages(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Revised top-3 URL ranking, its late side output and its text leaderboards."""
    write_table(traffic.hot_pages_revised(spark, base_dir), _out(out_dir, "hot_pages"))
    write_table(traffic.late_page_requests(spark, base_dir), _out(out_dir, "late_page_requests"))
    write_table(traffic.hot_pages_report(spark, base_dir).orderBy("window_end").select("report"),
                _out(out_dir, "hot_pages_report"), fmt="text")


def write_access_log(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Parsed requests and the quarantine of lines that do not parse."""
    parsed = traffic.ingest_access_log(spark, base_dir)
    write_table(parsed.where(~F.col("rejected")).drop("rejected", "line"), _out(out_dir, "requests"))
    write_table(parsed.where(F.col("rejected")).select("seq", "line"), _out(out_dir, "access_log_quarantine"))


def write_traffic_counts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Hourly page views and unique visitors (exact and bitmap)."""
    write_table(behavior.hourly_page_views(spark, base_dir), _out(out_dir, "hourly_page_views"))
    write_table(behavior.hourly_unique_visitors(spark, base_dir), _out(out_dir, "hourly_unique_visitors"))
    write_table(behavior.unique_visitors_bitmap(spark, base_dir), _out(out_dir, "unique_visitors_bitmap"))


def write_click_fraud(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Capped clicks, per-province counts of all clicks, and blacklist warnings as separate outputs."""
    write_table(market.capped_ad_clicks(spark, base_dir), _out(out_dir, "capped_ad_clicks"))
    write_table(market.ad_clicks_by_province(spark, base_dir), _out(out_dir, "ad_clicks_by_province"))
    write_table(market.ad_click_blacklist(spark, base_dir), _out(out_dir, "ad_click_blacklist"))


def write_channel_counts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_table(market.channel_counts(spark, base_dir), _out(out_dir, "channel_counts"))


def write_login_alerts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """The three failed-login detectors, plus the bursts as labelled alert lines."""
    write_labelled(logins.login_fail_bursts(spark, base_dir), "warning", _out(out_dir, "login_alert_lines"))
    write_table(logins.login_fail_bursts(spark, base_dir), _out(out_dir, "login_fail_bursts"))
    write_table(logins.login_fail_pairs(spark, base_dir), _out(out_dir, "login_fail_pairs"))
    write_table(logins.login_fail_pairs_event_time(spark, base_dir), _out(out_dir, "login_fail_pairs_event_time"))


def write_order_timeouts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Matches to the main output and timeouts to a separate one; status: paid main, the rest aside."""
    route_outputs(orders.order_pay_match(spark, base_dir),
                  {"matched": _out(out_dir, "order_matched"), "timeout": _out(out_dir, "order_timeouts")})
    route_outputs(orders.order_status(spark, base_dir), {"paid": _out(out_dir, "orders_paid")},
                  default=_out(out_dir, "orders_not_paid"))


def write_reconciliation(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Matched pairs, unmatched payments and unmatched receipts as three outputs."""
    route_outputs(payments.payment_reconciliation(spark, base_dir),
                  {"matched": _out(out_dir, "matched_payments"), "unmatched_pay": _out(out_dir, "unmatched_payments"),
                   "unmatched_receipt": _out(out_dir, "unmatched_receipts")})
    write_table(payments.payment_receipt_pairs(spark, base_dir), _out(out_dir, "payment_receipt_pairs"))


def write_validated(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Accepted rows and a quarantine with reasons, for every raw table."""
    for table in validation.RULES:
        tagged = validation.validate(read_table(spark, base_dir, table), table)
        ok, bad = split_valid(tagged)
        write_table(ok, _out(out_dir, f"{table}_accepted"))
        write_table(bad, _out(out_dir, f"{table}_quarantine"))


def write_shop_insights(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Reports that combine the shop's tables: hourly overview, ads, channels, attacks and receipt delays."""
    for job in (overview.hourly_shop_report, behavior.hot_items_by_category, market.channel_conversion,
                market.ad_purchase_attribution, logins.login_attack_sources, logins.account_takeovers,
                payments.receipt_delay_profile):
        write_table(job(spark, base_dir), _out(out_dir, job.__name__))


JOBS = {
    "hot_items": write_hot_items, "hot_pages": write_hot_pages, "access_log": write_access_log,
    "traffic_counts": write_traffic_counts, "click_fraud": write_click_fraud, "channel_counts": write_channel_counts,
    "login_alerts": write_login_alerts, "order_timeouts": write_order_timeouts,
    "reconciliation": write_reconciliation, "validated": write_validated,
    "shop_insights": write_shop_insights,
}
