"""Validation of the raw tables: usable rows and a quarantine of rows a job cannot use.

Values are never trimmed or case-folded; only the fields a downstream job needs are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.validate import missing, missing_text, tag_rows
from eventlens.sources.tables import read_table

RULES = {
    "user_behavior": [("null_user", lambda: missing("user_id")), ("null_item", lambda: missing("item_id")),
                      ("null_category", lambda: missing("category_id")), ("null_behavior", lambda: missing("behavior")),
                      ("null_time", lambda: missing("epoch_s"))],
    "ad_clicks": [("null_user", lambda: missing("user_id")), ("null_ad", lambda: missing("ad_id")),
                  ("null_province", lambda: missing("province")), ("null_time", lambda: missing("epoch_s"))],
    "marketing_events": [("null_behavior", lambda: missing("behavior")), ("null_channel", lambda: missing("channel")),
                         ("null_time", lambda: missing("epoch_ms"))],
    "logins": [("null_user", lambda: missing("user_id")), ("null_event", lambda: missing("event_type")),
               ("null_time", lambda: missing("epoch_s"))],
    "order_events": [("null_order", lambda: missing("order_id")), ("null_event", lambda: missing("event_type")),
                     ("null_time", lambda: missing("epoch_s")),
                     ("missing_tx", lambda: (F.col("event_type") == "pay") & missing_text("tx_id"))],
    "receipts": [("missing_tx", lambda: missing_text("tx_id")), ("null_time", lambda: missing("epoch_s"))],
}


def validate(df: DataFrame, table: str) -> DataFrame:
    """Tag every row of a raw table with ``status`` and ``reason``."""
    return tag_rows(df, [(name, rule()) for name, rule in RULES[table]])


def validate_user_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour rows tagged ok, or rejected for a missing user, item, category, behaviour or time."""
    return validate(read_table(spark, base_dir, "user_behavior"), "user_behavior")


def validate_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks tagged ok, or rejected for a missing user, ad, province or time."""
    return validate(read_table(spark, base_dir, "ad_clicks"), "ad_clicks")


def validate_marketing_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events tagged ok, or rejected for a missing behaviour, channel or time."""
    return validate(read_table(spark, base_dir, "marketing_events"), "marketing_events")


def validate_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins tagged ok, or rejected for a missing user, event type or time."""
    return validate(read_table(spark, base_dir, "logins"), "logins")


def validate_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events tagged ok, or rejected for a missing order, type, time, or a payment without tx id."""
    return validate(read_table(spark, base_dir, "order_events"), "order_events")


def validate_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts tagged ok, or rejected for a missing tx id or time."""
    return validate(read_table(spark, base_dir, "receipts"), "receipts")


def _sql(table: str, cols: str, rules: list[tuple[str, str]]) -> str:
    cases = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in rules)
    return f"""
SELECT {cols}, CASE WHEN r IS NULL THEN 'ok' ELSE 'rejected' END AS status, r AS reason
FROM (SELECT *, CASE {cases} END AS r FROM {table})
"""


VALIDATE_USER_BEHAVIOR_SQL = _sql("user_behavior", "user_id, item_id, category_id, behavior, epoch_s, seq", [
    ("null_user", "user_id IS NULL"), ("null_item", "item_id IS NULL"), ("null_category", "category_id IS NULL"),
    ("null_behavior", "behavior IS NULL"), ("null_time", "epoch_s IS NULL")])
VALIDATE_AD_CLICKS_SQL = _sql("ad_clicks", "user_id, ad_id, province, city, epoch_s, seq", [
    ("null_user", "user_id IS NULL"), ("null_ad", "ad_id IS NULL"), ("null_province", "province IS NULL"),
    ("null_time", "epoch_s IS NULL")])
VALIDATE_MARKETING_EVENTS_SQL = _sql("marketing_events", "user_id, behavior, channel, epoch_ms, seq", [
    ("null_behavior", "behavior IS NULL"), ("null_channel", "channel IS NULL"), ("null_time", "epoch_ms IS NULL")])
VALIDATE_LOGINS_SQL = _sql("logins", "user_id, ip, event_type, epoch_s, seq", [
    ("null_user", "user_id IS NULL"), ("null_event", "event_type IS NULL"), ("null_time", "epoch_s IS NULL")])
VALIDATE_ORDER_EVENTS_SQL = _sql("order_events", "order_id, event_type, tx_id, epoch_s, seq", [
    ("null_order", "order_id IS NULL"), ("null_event", "event_type IS NULL"), ("null_time", "epoch_s IS NULL"),
    ("missing_tx", "event_type = 'pay' AND (tx_id IS NULL OR tx_id = '')")])
VALIDATE_RECEIPTS_SQL = _sql("receipts", "tx_id, pay_channel, epoch_s, seq", [
    ("missing_tx", "tx_id IS NULL OR tx_id = ''"), ("null_time", "epoch_s IS NULL")])
