"""Payment and provider-receipt matching: the interval join and one-to-one reconciliation.

Payments are ``pay`` order events with a non-empty tx_id; receipts are receipts with a non-empty tx_id.
tx_id is compared as exact text. Copies are separate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, floor_div

CHUNK_SECONDS = 60
PAIR_COLUMNS = ["tx_id", "order_id", "pay_time", "pay_seq", "receipt_time", "receipt_seq", "pay_channel"]


def payments_of(order_events: DataFrame) -> DataFrame:
    return (order_events.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
            .select("tx_id", "order_id", F.col("epoch_s").alias("pay_s"), F.col("seq").alias("pay_seq")))


def receipts_of(receipts: DataFrame) -> DataFrame:
    return (receipts.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
            .select("tx_id", F.col("epoch_s").alias("receipt_s"), F.col("seq").alias("receipt_seq"), "pay_channel"))


def interval_join(pays: DataFrame, receipts: DataFrame, lower="-15 seconds", upper="5 seconds") -> DataFrame:
    """Every (payment, receipt) pair of one tx_id with pay + lower <= receipt <= pay + upper, bounds inclusive.

    A receipt lies in one stretch of time and a payment reaches into at most two, so both sides meet by tx_id and
    stretch. A tx_id with many rows is spread over its stretches, and few rows meet that aren't in the result.
    """
    lo, hi = duration_us(lower) // 1_000_000, duration_us(upper) // 1_000_000
    length = max(4 * (hi - lo), 1)
    reached = F.array_distinct(F.array(*[floor_div(F.col("pay_s") + edge, length) for edge in (lo, hi)]))
    p = pays.withColumn("stretch", F.explode(reached))
    r = receipts.withColumn("stretch", floor_div(F.col("receipt_s"), length))
    within = (F.col("receipt_s") - F.col("pay_s")).between(lo, hi)
    return p.join(r, ["tx_id", "stretch"]).where(within).select(
        "tx_id", "order_id", F.timestamp_seconds("pay_s").alias("pay_time"), "pay_seq",
        F.timestamp_seconds("receipt_s").alias("receipt_time"), "receipt_seq", "pay_channel")


def _events(pays: DataFrame, receipts: DataFrame, chunk_seconds: int) -> DataFrame:
    """Both sides as one event table; exact copies folded into one event with multiplicity ``m``.

    Events are dealt out by tx_id and chunk of time once, and all later steps keep to that.
    """
    ev = (pays.select("tx_id", F.lit(0).alias("side"), F.col("pay_s").alias("t"), F.col("pay_seq").alias("s"),
                      "order_id", F.lit(None).cast("string").alias("pay_channel"))
          .unionByName(receipts.select("tx_id", F.lit(1).alias("side"), F.col("receipt_s").alias("t"),
                                       F.col("receipt_seq").alias("s"), F.lit(None).cast("long").alias("order_id"),
                                       "pay_channel")))
    ev = ev.withColumn("chunk", floor_div(F.col("t"), chunk_seconds)).repartition("tx_id", "chunk")
    return ev.groupBy("tx_id", "chunk", "side", "t", "s", "order_id", "pay_channel").agg(F.count(F.lit(1)).alias("m"))


def _xor(a, b):
    return a != b


def _seams(ev: DataFrame, linked, chunk_seconds: int, longest: int | None) -> DataFrame:
    """Chunks whose first event, or whose next chunk's first event, matches on arrival: tx_id, chunk, enters, carry, leaves.

    Whether it does follows from how the chunk before began: it is fixed, or the same, or the opposite. So the last fixed
    answer and the number of turns since then give it, over one row for each chunk that ends or begins near another.
    """
    edges = ev.groupBy("tx_id", "chunk").agg(
        F.min_by(F.struct("side", "t"), "i").alias("first"),
        F.max_by(F.struct("side", "t", "s", "m", "order_id", "pay_channel", "open", "hit"), "i").alias("last"))
    if longest is not None:
        begin = F.col("chunk") * chunk_seconds
        edges = edges.where((F.col("first.t") <= begin + longest) | (F.col("last.t") >= begin + chunk_seconds - longest))
    by_time = Window.partitionBy("tx_id").orderBy("chunk")
    edges = edges.withColumn("carry", F.lag("last").over(by_time))
    waits = (F.col("carry.m") > 1) | ~F.col("carry.hit")
    depends = linked(F.col("carry"), F.col("first")) & F.col("carry.open") & (F.col("carry.m") == 1)
    edges = edges.select("*", F.when(~depends, linked(F.col("carry"), F.col("first")) & waits).alias("fixed"),
                         F.sum(F.when(depends & waits, 1).otherwise(0)).over(by_time).alias("turns"))
    known = F.last(F.when(F.col("fixed").isNotNull(), F.struct("fixed", "turns")), ignorenulls=True).over(by_time)
    edges = edges.withColumn("known", known).withColumn(
        "enters", _xor(F.col("known.fixed"), (F.col("turns") - F.col("known.turns")) % 2 == 1))
    edges = edges.withColumn("leaves", F.lead("enters", 1, False).over(by_time))
    return edges.where("enters or leaves").select("tx_id", "chunk", "enters", "carry", "leaves")


def reconcile(pays: DataFrame, receipts: DataFrame, pay_wait="5 seconds", receipt_wait="3 seconds",
              chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Match payments and receipts one-to-one per tx_id; every input appears in exactly one output row.

    Events of a tx_id are scanned by time, payments first at equal time, then seq. A waiting payment
    expires when an event comes more than ``pay_wait`` after it (``receipt_wait`` for a waiting receipt);
    a newer event of the same side displaces the waiting one. ``None`` waits forever.

    At most one side waits at a time, and only the event just before can be waiting. So an event is
    *linked* to its predecessor when they are of opposite sides and the predecessor has not expired,
    and it matches on arrival exactly when it is linked and its predecessor did not itself match on
    arrival. Within a run of consecutive links that alternates: the 2nd, 4th, ... events of the run
    match the one before them. Exact copies are folded into one event with a multiplicity: the first
    copy follows the rule above, the middle copies are always displaced, and the last copy waits, so
    it restarts the alternation for the next event.

    Each tx_id is scanned in chunks of time, so a busy one is spread over tasks. Only the alternation that is open at
    a chunk's start depends on earlier chunks; ``_seams`` finds the few chunks where that changes anything.

    Columns: tx_id, order_id, pay_time, pay_seq, receipt_time, receipt_seq, pay_channel, status
    ('matched', 'unmatched_pay' or 'unmatched_receipt').
    """
    waits = [None if wait is None else duration_us(wait) // 1_000_000 for wait in (pay_wait, receipt_wait)]
    longest = None if None in waits else max(waits)
    chunk_seconds = max(chunk_seconds, *(wait + 1 for wait in waits if wait is not None), 1)

    def linked(before, event):
        wait = F.when(before["side"] == 0, F.lit(waits[0])).otherwise(F.lit(waits[1])).cast("long")
        alive = wait.isNull() | (event["t"] - before["t"] <= wait)
        return F.coalesce((before["side"] != event["side"]) & alive, F.lit(False))

    order = Window.partitionBy("tx_id", "chunk").orderBy("t", "side", "s")
    event = F.struct("side", "t", "s", "m", "order_id", "pay_channel")
    ev = _events(pays, receipts, chunk_seconds).select("*", F.lag(event).over(order).alias("prev"), F.row_number().over(order).alias("i"))
    # The first event of a chunk starts no run of its own yet: it may go on with one of the chunk before.
    restart = F.greatest(F.when((F.col("i") > 1) & ~linked(F.col("prev"), event), F.col("i")),
                         F.when(F.col("prev.m") > 1, F.col("i") - 1))
    ev = ev.withColumn("start", F.max(restart).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ev = ev.withColumns({"open": F.col("start").isNull(), "hit": (F.col("i") - F.coalesce("start", F.lit(1))) % 2 == 1})
    after = F.lead(F.struct("open", "hit")).over(order)
    seams = _seams(ev, linked, chunk_seconds, longest)
    ev = ev.withColumn("after", after).join(seams, ["tx_id", "chunk"], "left")

    enters = F.coalesce("enters", F.lit(False))
    hit = _xor(F.col("hit"), F.col("open") & enters)
    taken = F.when(F.col("after").isNull(), F.coalesce("leaves", F.lit(False))).otherwise(
        _xor(F.col("after.hit"), F.col("after.open") & enters))
    prev = F.coalesce("prev", F.struct(*[F.col(f"carry.{c}") for c in ("side", "t", "s", "m", "order_id", "pay_channel")]))
    ev = ev.select("tx_id", event.alias("own"), prev.alias("prev"), hit.alias("hit"), taken.alias("taken"))

    def row(pay, receipt, status):
        return F.struct(
            pay["order_id"].alias("order_id"), F.timestamp_seconds(pay["t"]).alias("pay_time"), pay["s"].alias("pay_seq"),
            F.timestamp_seconds(receipt["t"]).alias("receipt_time"), receipt["s"].alias("receipt_seq"),
            receipt["pay_channel"].alias("pay_channel"), F.lit(status).alias("status"))

    own, before = F.col("own"), F.col("prev")
    is_pay, m = own["side"] == 0, own["m"]
    nothing = F.when(F.lit(False), own)
    pair = F.when(is_pay, row(own, before, "matched")).otherwise(row(before, own, "matched"))
    alone = F.when(is_pay, row(own, nothing, "unmatched_pay")).otherwise(row(nothing, own, "unmatched_receipt"))
    missed, kept = F.when(F.col("hit"), 0).otherwise(1), F.when(F.col("taken"), 0).otherwise(1)
    left_over = F.when(m == 1, missed * kept).otherwise(missed + m - 2 + kept).cast("int")
    return ev.select("tx_id", F.inline(F.concat(F.array_repeat(pair, 1 - missed), F.array_repeat(alone, left_over))))
