"""Order jobs over ``order_events``: create-to-pay matching with a 15-minute timeout, and order status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.orders import match_create_to_pay, order_status_of
from eventlens.sources.tables import read_table

PAY_LIMIT = "15 minutes"


def order_pay_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each create matched to the next pay within 15 minutes, or reported as timed out."""
    return match_create_to_pay(read_table(spark, base_dir, "order_events"), PAY_LIMIT)


def order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order classified as paid, paid late, timed out, or paid without a create."""
    return order_status_of(read_table(spark, base_dir, "order_events"), PAY_LIMIT)


def split_by_status(df: DataFrame, main: str) -> tuple[DataFrame, DataFrame]:
    """The rows of the main status, and all the others (the side output)."""
    return df.where(F.col("status") == main), df.where(F.col("status") != main)


ORDER_PAY_MATCH_SQL = """
WITH o AS (SELECT order_id, event_type, epoch_s, seq FROM order_events WHERE event_type IN ('create', 'pay')),
n AS (SELECT *, first_value(CASE WHEN event_type = 'pay' THEN epoch_s END IGNORE NULLS)
                OVER (PARTITION BY order_id ORDER BY epoch_s, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS p
      FROM o)
SELECT order_id, make_timestamp(epoch_s * 1000000) AS create_time,
       CASE WHEN p < epoch_s + 900 THEN make_timestamp(p * 1000000) END AS pay_time,
       CASE WHEN p < epoch_s + 900 THEN 'matched' ELSE 'timeout' END AS status,
       CASE WHEN p < epoch_s + 900 THEN 'order payed success'
            ELSE strftime(make_timestamp((epoch_s + 900) * 1000000), '%Y-%m-%d %H:%M:%S') || ' order time out' END AS message
FROM n WHERE event_type = 'create'
"""

ORDER_STATUS_SQL = """
WITH f AS (SELECT order_id, min(CASE WHEN event_type = 'create' THEN epoch_s END) AS c,
                  min(CASE WHEN event_type = 'pay' THEN epoch_s END) AS p
           FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id),
s AS (SELECT *, CASE WHEN c IS NULL THEN 'pay_without_create' WHEN p IS NULL THEN 'timeout'
                     WHEN p < c + 900 THEN 'paid' ELSE 'paid_late' END AS status FROM f)
SELECT order_id, make_timestamp(c * 1000000) AS create_time, make_timestamp(p * 1000000) AS pay_time, status,
       CASE status WHEN 'paid' THEN 'order payed success' WHEN 'paid_late' THEN 'order payed success but timeout'
                   WHEN 'timeout' THEN 'order timeout' ELSE 'payed but not found create log' END AS message
FROM s
"""
