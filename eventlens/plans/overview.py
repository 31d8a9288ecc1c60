"""The whole shop side by side, hour by hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_to_ts
from eventlens.operators.filters import keep_events
from eventlens.operators.windows import tumbling_counts
from eventlens.plans import behavior, market, orders, payments, traffic
from eventlens.sources.tables import read_table

HOUR = "1 hour"
MEASURES = ("page_views", "visitors", "requests", "ad_clicks", "failed_logins", "orders_created", "orders_paid",
            "unconfirmed_payments")


def hourly_shop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, visitors, GET requests, capped ad clicks, failed logins, orders and unconfirmed payments per hour.

    Every measure is counted per hour on its own; only those small hourly tables are put together. An hour
    without any row of a measure shows 0, and hours without any row at all are left out.
    """
    def hourly(rows: DataFrame, time: str, name: str) -> DataFrame:
        return tumbling_counts(rows.where(F.col(time).isNotNull()), time, HOUR, count_col=name)

    clicks = market.capped_ad_clicks(spark, base_dir).withColumn("ts", seconds_to_ts("epoch_s"))
    fails = keep_events(read_table(spark, base_dir, "logins"), "event_type", "fail").withColumn("ts", seconds_to_ts("epoch_s"))
    status = orders.order_status(spark, base_dir)
    parts = [behavior.hourly_page_views(spark, base_dir).withColumnRenamed("views", "page_views"),
             behavior.hourly_unique_visitors(spark, base_dir),
             hourly(keep_events(traffic.requests(spark, base_dir), "method", "GET"), "ts", "requests"),
             hourly(clicks, "ts", "ad_clicks"), hourly(fails, "ts", "failed_logins"),
             hourly(status, "create_time", "orders_created"), hourly(status, "pay_time", "orders_paid"),
             hourly(payments.unmatched_payments(spark, base_dir), "pay_time", "unconfirmed_payments")]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("window_end").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])


def _hour(time: str) -> str:
    return f"date_trunc('hour', {time}) + INTERVAL 1 HOUR"


HOURLY_SHOP_REPORT_SQL = f"""
WITH e AS (
  SELECT window_end AS w, 'page_views' AS m, views AS n FROM ({behavior.HOURLY_PAGE_VIEWS_SQL})
  UNION ALL SELECT window_end, 'visitors', visitors FROM ({behavior.HOURLY_UNIQUE_VISITORS_SQL})
  UNION ALL SELECT {_hour("ts")}, 'requests', 1 FROM ({traffic.INGEST_ACCESS_LOG_SQL}) WHERE NOT rejected AND method = 'GET'
  UNION ALL SELECT {_hour("make_timestamp(epoch_s * 1000000)")}, 'ad_clicks', 1 FROM ({market.CAPPED_AD_CLICKS_SQL})
  UNION ALL SELECT {_hour("make_timestamp(epoch_s * 1000000)")}, 'failed_logins', 1 FROM logins WHERE event_type = 'fail'
  UNION ALL SELECT {_hour("create_time")}, 'orders_created', 1 FROM ({orders.ORDER_STATUS_SQL}) WHERE create_time IS NOT NULL
  UNION ALL SELECT {_hour("pay_time")}, 'orders_paid', 1 FROM ({orders.ORDER_STATUS_SQL}) WHERE pay_time IS NOT NULL
  UNION ALL SELECT {_hour("pay_time")}, 'unconfirmed_payments', 1 FROM ({payments.UNMATCHED_PAYMENTS_SQL}))
SELECT w AS window_end, {", ".join(f"CAST(coalesce(sum(n) FILTER (WHERE m = '{m}'), 0) AS BIGINT) AS {m}" for m in MEASURES)}
FROM e GROUP BY w
"""
