"""Order lifecycle: create-to-pay matching with a timeout, and a per-order status.

Event types are compared exactly; rows that are neither ``create`` nor ``pay`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, floor_div, utc_text

MATCHED, TIMEOUT = "order payed success", "order time out"
STATUS_MESSAGES = {
    "paid": "order payed success",
    "paid_late": "order payed success but timeout",
    "timeout": "order timeout",
    "pay_without_create": "payed but not found create log",
}


def _seconds(within) -> int:
    return duration_us(within) // 1_000_000


def match_create_to_pay(orders: DataFrame, within="15 minutes", chunk_seconds: int = 3600) -> DataFrame:
    """For each create, the first pay after it in (time, seq) order: matched when earlier than create + within,
    otherwise timed out at create + within. A pay with no earlier create gives nothing.

    Columns: order_id, create_time, pay_time, status, message. Orders are scanned by (order, hour), so that one with
    very many events is spread over tasks: a create whose hour holds no later pay takes the first of later hours.
    """
    limit = _seconds(within)
    rows = orders.where(F.col("event_type").isin("create", "pay")).select("order_id", "event_type", "epoch_s", "seq")
    creates = _next_pay(rows, chunk_seconds)
    matched = F.col("_pay").isNotNull() & (F.col("_pay") < F.col("epoch_s") + limit)
    deadline = F.timestamp_seconds(F.col("epoch_s") + limit)
    return creates.select(
        "order_id",
        F.timestamp_seconds("epoch_s").alias("create_time"),
        F.when(matched, F.timestamp_seconds("_pay")).alias("pay_time"),
        F.when(matched, F.lit("matched")).otherwise(F.lit("timeout")).alias("status"),
        F.when(matched, F.lit(MATCHED))
         .otherwise(F.concat(utc_text(deadline, "yyyy-MM-dd HH:mm:ss"), F.lit(" " + TIMEOUT))).alias("message"))


def _pay_time():
    return F.when(F.col("event_type") == "pay", F.col("epoch_s"))


def _next_pay(rows: DataFrame, chunk_seconds: int) -> DataFrame:
    """Each create with the time of the next pay. Scanning backwards keeps one running value, whatever the row count."""
    rows = rows.withColumn("_c", floor_div(F.col("epoch_s"), chunk_seconds))
    backwards = (Window.partitionBy("order_id", "_c").orderBy(F.desc("epoch_s"), F.desc("seq"))
                 .rowsBetween(Window.unboundedPreceding, -1))
    scanned = rows.withColumn("_pay_here", F.last(_pay_time(), ignorenulls=True).over(backwards))
    later = Window.partitionBy("order_id").orderBy(F.desc("_c")).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("order_id", "_c").agg(F.min(_pay_time()).alias("_chunk_pay"))
    carried = chunks.select("order_id", "_c", F.last("_chunk_pay", ignorenulls=True).over(later).alias("_pay_later"))
    return (scanned.where(F.col("event_type") == "create").join(carried, ["order_id", "_c"])
            .select("order_id", "epoch_s", F.coalesce("_pay_here", "_pay_later").alias("_pay")))


def order_status_of(orders: DataFrame, within="15 minutes") -> DataFrame:
    """One row per order from its first create and first pay: paid, paid_late, timeout or pay_without_create.

    A plain aggregation per order, so Spark combines rows map-side before the shuffle.
    """
    limit = _seconds(within)
    firsts = (orders.where(F.col("event_type").isin("create", "pay"))
              .groupBy("order_id")
              .agg(F.min(F.when(F.col("event_type") == "create", F.col("epoch_s"))).alias("_c"),
                   F.min(F.when(F.col("event_type") == "pay", F.col("epoch_s"))).alias("_p")))
    status = (F.when(F.col("_c").isNull(), F.lit("pay_without_create"))
              .when(F.col("_p").isNull(), F.lit("timeout"))
              .when(F.col("_p") < F.col("_c") + limit, F.lit("paid"))
              .otherwise(F.lit("paid_late")))
    message = F.create_map(*[F.lit(x) for kv in STATUS_MESSAGES.items() for x in kv])[status]
    return firsts.select("order_id", F.timestamp_seconds("_c").alias("create_time"),
                         F.timestamp_seconds("_p").alias("pay_time"), status.alias("status"), message.alias("message"))
