"""Payment jobs over ``order_events`` and ``receipts``: interval join, reconciliation and settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div
from eventlens.operators.orders import order_status_of
from eventlens.operators.payments import interval_join, payments_of, receipts_of, reconcile
from eventlens.sources.tables import read_table

PAY_WAIT, RECEIPT_WAIT = "5 seconds", "3 seconds"
PAIR_LOWER, PAIR_UPPER = "-15 seconds", "5 seconds"


def _sides(spark: SparkSession, base_dir: str):
    return (payments_of(read_table(spark, base_dir, "order_events")),
            receipts_of(read_table(spark, base_dir, "receipts")))


def payment_receipt_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment with every receipt of its tx_id dated 15 s before to 5 s after it."""
    return interval_join(*_sides(spark, base_dir), PAIR_LOWER, PAIR_UPPER)


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-to-one matching, waiting 5 s for a receipt and 3 s for a payment; leftovers of both sides."""
    return reconcile(*_sides(spark, base_dir), PAY_WAIT, RECEIPT_WAIT)


def payment_reconciliation_no_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-to-one matching where nothing ever expires."""
    return reconcile(*_sides(spark, base_dir), None, None)


def unmatched_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments no receipt arrived for in time."""
    rec = payment_reconciliation(spark, base_dir)
    return rec.where(F.col("status") == "unmatched_pay").select("tx_id", "order_id", "pay_time", "pay_seq")


def unmatched_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts no payment arrived for in time."""
    rec = payment_reconciliation(spark, base_dir)
    return rec.where(F.col("status") == "unmatched_receipt").select("tx_id", "receipt_time", "receipt_seq", "pay_channel")


def settlement_of(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per order: its status, and whether any of its payments was matched by a receipt."""
    status = order_status_of(order_events).select("order_id", "status", "pay_time")
    rec = reconcile(payments_of(order_events), receipts_of(receipts), PAY_WAIT, RECEIPT_WAIT)
    confirmed = (rec.where(F.col("status") == "matched").select("order_id").distinct()
                 .withColumn("_confirmed", F.lit(True)))
    receipt_status = F.when(F.col("_confirmed"), F.lit("confirmed")).when(F.col("pay_time").isNotNull(), F.lit("unconfirmed"))
    return status.join(confirmed, "order_id", "left").select("order_id", "status", receipt_status.alias("receipt_status"))


def order_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's payment status and whether a provider receipt confirmed the payment."""
    return settlement_of(read_table(spark, base_dir, "order_events"), read_table(spark, base_dir, "receipts"))


def delay_profile_of(matched: DataFrame) -> DataFrame:
    """Quantiles of receipt time minus payment time in seconds, per pay channel and hour of payment.

    A quantile is the smallest delay that at least that share of the pairs does not exceed. Pairs are
    counted per distinct delay first, so a busy hour is ranked over its delays, not over its pairs.
    """
    paid, group = F.unix_seconds("pay_time"), ["pay_channel", "window_end"]
    counted = (matched.groupBy("pay_channel", F.timestamp_seconds((floor_div(paid, 3600) + 1) * 3600).alias("window_end"),
                               (F.unix_seconds("receipt_time") - paid).alias("_delay"))
               .agg(F.count(F.lit(1)).alias("_n")))
    every = Window.partitionBy(*group)
    ranked = counted.select(*group, "_delay", "_n", F.sum("_n").over(every.orderBy("_delay")).alias("_upto"),
                            F.sum("_n").over(every).alias("_all"))
    quantiles = [F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col("_delay"))).alias(f"p{p}") for p in (50, 90, 99)]
    return ranked.groupBy(*group).agg(F.sum("_n").alias("pairs"), *quantiles)


def receipt_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long receipts take after their payments, to tell whether the reconciliation waits fit."""
    return delay_profile_of(payment_reconciliation_no_expiry(spark, base_dir).where(F.col("status") == "matched"))


_PAYS = "SELECT tx_id, order_id, epoch_s AS t, seq FROM order_events WHERE event_type = 'pay' AND tx_id <> ''"
_RECEIPTS = "SELECT tx_id, pay_channel, epoch_s AS t, seq FROM receipts WHERE tx_id <> ''"

PAYMENT_RECEIPT_PAIRS_SQL = f"""
SELECT p.tx_id, p.order_id, make_timestamp(p.t * 1000000) AS pay_time, p.seq AS pay_seq,
       make_timestamp(r.t * 1000000) AS receipt_time, r.seq AS receipt_seq, r.pay_channel
FROM ({_PAYS}) p JOIN ({_RECEIPTS}) r ON p.tx_id = r.tx_id AND r.t BETWEEN p.t - 15 AND p.t + 5
"""


def _reconciliation_sql(pay_wait: int | None, receipt_wait: int | None) -> str:
    """A literal event-by-event scan of each tx_id, carrying the waiting event as state."""
    pw = "NULL" if pay_wait is None else str(pay_wait)
    rw = "NULL" if receipt_wait is None else str(receipt_wait)
    expired = (f"(s.w_side IS NOT NULL AND coalesce((s.w_side = 0 AND e.t - s.w_t > {pw}) "
               f"OR (s.w_side = 1 AND e.t - s.w_t > {rw}), false))")
    live = f"(s.w_side IS NOT NULL AND NOT {expired})"
    match = f"({live} AND s.w_side <> e.side)"
    leave = f"({expired} OR ({live} AND s.w_side = e.side))"
    return f"""
WITH RECURSIVE ev AS (
  SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY t, side, seq) AS rn FROM (
    SELECT tx_id, 0 AS side, t, seq, order_id, CAST(NULL AS VARCHAR) AS pay_channel FROM ({_PAYS})
    UNION ALL SELECT tx_id, 1 AS side, t, seq, CAST(NULL AS BIGINT) AS order_id, pay_channel FROM ({_RECEIPTS}))
),
scan AS (
  SELECT tx_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS INTEGER) AS w_side, CAST(NULL AS BIGINT) AS w_t,
         CAST(NULL AS BIGINT) AS w_seq, CAST(NULL AS BIGINT) AS w_order, CAST(NULL AS VARCHAR) AS w_channel,
         CAST(NULL AS VARCHAR) AS o_status, CAST(NULL AS BIGINT) AS o_order, CAST(NULL AS BIGINT) AS o_pt,
         CAST(NULL AS BIGINT) AS o_ps, CAST(NULL AS BIGINT) AS o_rt, CAST(NULL AS BIGINT) AS o_rs,
         CAST(NULL AS VARCHAR) AS o_ch
  FROM (SELECT DISTINCT tx_id FROM ev)
  UNION ALL
  SELECT s.tx_id, e.rn,
         CASE WHEN {match} THEN NULL ELSE e.side END,
         CASE WHEN {match} THEN NULL ELSE e.t END,
         CASE WHEN {match} THEN NULL ELSE e.seq END,
         CASE WHEN {match} THEN NULL ELSE e.order_id END,
         CASE WHEN {match} THEN NULL ELSE e.pay_channel END,
         CASE WHEN {match} THEN 'matched' WHEN {leave} THEN
              CASE WHEN s.w_side = 0 THEN 'unmatched_pay' ELSE 'unmatched_receipt' END END,
         CASE WHEN {match} THEN CASE WHEN e.side = 0 THEN e.order_id ELSE s.w_order END
              WHEN {leave} AND s.w_side = 0 THEN s.w_order END,
         CASE WHEN {match} THEN CASE WHEN e.side = 0 THEN e.t ELSE s.w_t END
              WHEN {leave} AND s.w_side = 0 THEN s.w_t END,
         CASE WHEN {match} THEN CASE WHEN e.side = 0 THEN e.seq ELSE s.w_seq END
              WHEN {leave} AND s.w_side = 0 THEN s.w_seq END,
         CASE WHEN {match} THEN CASE WHEN e.side = 1 THEN e.t ELSE s.w_t END
              WHEN {leave} AND s.w_side = 1 THEN s.w_t END,
         CASE WHEN {match} THEN CASE WHEN e.side = 1 THEN e.seq ELSE s.w_seq END
              WHEN {leave} AND s.w_side = 1 THEN s.w_seq END,
         CASE WHEN {match} THEN CASE WHEN e.side = 1 THEN e.pay_channel ELSE s.w_channel END
              WHEN {leave} AND s.w_side = 1 THEN s.w_channel END
  FROM scan s JOIN ev e ON e.tx_id = s.tx_id AND e.rn = s.rn + 1
),
outs AS (
  SELECT tx_id, o_status AS status, o_order AS order_id, o_pt AS pt, o_ps AS ps, o_rt AS rt, o_rs AS rs, o_ch AS ch
  FROM scan WHERE o_status IS NOT NULL
  UNION ALL
  SELECT tx_id, CASE WHEN w_side = 0 THEN 'unmatched_pay' ELSE 'unmatched_receipt' END, w_order,
         CASE WHEN w_side = 0 THEN w_t END, CASE WHEN w_side = 0 THEN w_seq END,
         CASE WHEN w_side = 1 THEN w_t END, CASE WHEN w_side = 1 THEN w_seq END, w_channel
  FROM scan WHERE w_side IS NOT NULL AND rn = (SELECT max(rn) FROM ev WHERE ev.tx_id = scan.tx_id)
)
SELECT tx_id, order_id, make_timestamp(pt * 1000000) AS pay_time, ps AS pay_seq,
       make_timestamp(rt * 1000000) AS receipt_time, rs AS receipt_seq, ch AS pay_channel, status
FROM outs
"""


PAYMENT_RECONCILIATION_SQL = _reconciliation_sql(5, 3)
PAYMENT_RECONCILIATION_NO_EXPIRY_SQL = _reconciliation_sql(None, None)

RECEIPT_DELAY_PROFILE_SQL = f"""
WITH m AS (SELECT pay_channel, CAST(epoch(pay_time) AS BIGINT) // 3600 + 1 AS w, CAST(epoch(receipt_time) - epoch(pay_time) AS BIGINT) AS d
           FROM ({PAYMENT_RECONCILIATION_NO_EXPIRY_SQL}) WHERE status = 'matched'),
r AS (SELECT *, row_number() OVER (PARTITION BY pay_channel, w ORDER BY d) AS i, count(*) OVER (PARTITION BY pay_channel, w) AS n
      FROM m)
SELECT pay_channel, make_timestamp(w * 3600 * 1000000) AS window_end, count(*) AS pairs,
       min(d) FILTER (WHERE i * 100 >= n * 50) AS p50, min(d) FILTER (WHERE i * 100 >= n * 90) AS p90,
       min(d) FILTER (WHERE i * 100 >= n * 99) AS p99
FROM r GROUP BY pay_channel, w
"""

UNMATCHED_PAYMENTS_SQL = f"""
SELECT tx_id, order_id, pay_time, pay_seq FROM ({PAYMENT_RECONCILIATION_SQL}) WHERE status = 'unmatched_pay'
"""

UNMATCHED_RECEIPTS_SQL = f"""
SELECT tx_id, receipt_time, receipt_seq, pay_channel FROM ({PAYMENT_RECONCILIATION_SQL}) WHERE status = 'unmatched_receipt'
"""

ORDER_SETTLEMENT_SQL = f"""
WITH s AS (SELECT DISTINCT order_id FROM order_events WHERE event_type IN ('create', 'pay')),
st AS (SELECT order_id, CASE
          WHEN min(CASE WHEN event_type = 'create' THEN epoch_s END) IS NULL THEN 'pay_without_create'
          WHEN min(CASE WHEN event_type = 'pay' THEN epoch_s END) IS NULL THEN 'timeout'
          WHEN min(CASE WHEN event_type = 'pay' THEN epoch_s END) < min(CASE WHEN event_type = 'create' THEN epoch_s END) + 900
          THEN 'paid' ELSE 'paid_late' END AS status
       FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id),
m AS (SELECT DISTINCT order_id FROM ({PAYMENT_RECONCILIATION_SQL}) WHERE status = 'matched'),
p AS (SELECT DISTINCT order_id FROM order_events WHERE event_type = 'pay')
SELECT st.order_id, st.status,
       CASE WHEN m.order_id IS NOT NULL THEN 'confirmed' WHEN p.order_id IS NOT NULL THEN 'unconfirmed' END AS receipt_status
FROM st LEFT JOIN m ON m.order_id = st.order_id LEFT JOIN p ON p.order_id = st.order_id
"""
