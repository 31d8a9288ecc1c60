"""Failed-login detectors: bursts within a span, pairs by arrival order, and pairs by event time.

A failure is an event whose type is exactly ``fail``; anything else, null included, is not. Each user's
events are scanned in (time, seq) order, or seq alone for arrival order. Repeated copies are separate
events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, floor_div
from eventlens.operators.scan import join_on_keys, running_sum, states_before
from eventlens.operators.sequence import neighbor

TIME_CHUNK_S = 60
BURST_CHUNK_S = 256
SEQ_CHUNK = 1 << 16


def _prepared(logins: DataFrame) -> DataFrame:
    return logins.select("user_id", "epoch_s", "seq",
                         F.coalesce(F.col("event_type") == "fail", F.lit(False)).alias("is_fail"))


def _seconds(within) -> int:
    us = duration_us(within)
    if us % 1_000_000:
        raise ValueError("login spans are whole seconds")
    return us // 1_000_000


def _ts(col: str):
    return F.timestamp_seconds(F.col(col))


def fail_pairs_by_arrival(logins: DataFrame, within="2 seconds") -> DataFrame:
    """A row for every failure whose previous arrival of that user is a failure with time < this + span.

    Columns: user_id, first_fail, last_fail, seq, message.
    """
    span = _seconds(within)
    ev = neighbor(_prepared(logins), ["user_id"], ["seq"], floor_div(F.col("seq"), SEQ_CHUNK),
                  ["is_fail", "epoch_s"], "prev")
    hits = ev.where(F.col("is_fail") & F.col("prev_is_fail") & (F.col("epoch_s") < F.col("prev_epoch_s") + span))
    return hits.select("user_id", _ts("prev_epoch_s").alias("first_fail"), _ts("epoch_s").alias("last_fail"), "seq",
                       F.lit(f"login fail 2 times in {span}s").alias("message"))


def fail_pairs_by_event_time(logins: DataFrame, within="2 seconds") -> DataFrame:
    """A row for every failure whose next event in (time, seq) order is a failure less than a span later.

    Columns: user_id, first_fail, last_fail, message.
    """
    span = _seconds(within)
    ev = neighbor(_prepared(logins), ["user_id"], ["epoch_s", "seq"], floor_div(F.col("epoch_s"), TIME_CHUNK_S),
                  ["is_fail", "epoch_s"], "next")
    hits = ev.where(F.col("is_fail") & F.col("next_is_fail") & (F.col("next_epoch_s") < F.col("epoch_s") + span))
    return hits.select("user_id", _ts("epoch_s").alias("first_fail"), _ts("next_epoch_s").alias("last_fail"),
                       F.lit("login fail").alias("message"))


def fail_bursts(logins: DataFrame, within="2 seconds", min_fails: int = 2) -> DataFrame:
    """Bursts of failures: a failure at t0 opens the span [t0, t0 + within]; later failures in the span join
    it, and any other event in the span cancels it. The first failure after the span (or after a cancel)
    opens the next burst. Each uncancelled burst with at least ``min_fails`` failures gives one row:
    user_id, first_fail, last_fail, fails, message.

    A user's events are scanned in chunks of time. Within a chunk every non-failure ends a stretch of failures, and
    what follows starts afresh. Only a chunk's first stretch depends on earlier chunks: its first seconds may belong
    to the last burst of the chunk before. Each chunk is folded for every possible number of such seconds, over distinct
    seconds and not over rows; ``states_before`` chains the answers, and each stretch then gives its bursts on its own.
    """
    span = _seconds(within)
    length = max(BURST_CHUNK_S, span + 1)
    chunk, stretch = ["user_id", "at"], ["user_id", "at", "_stretch"]
    ev = _prepared(logins).withColumn("at", floor_div(F.col("epoch_s"), length))
    ended = F.sum(F.when(F.col("is_fail"), 0).otherwise(1)).over(Window.partitionBy(*chunk).orderBy("epoch_s", "seq").rowsBetween(
        Window.unboundedPreceding, 0))
    ev = ev.withColumn("_stretch", F.when(F.col("is_fail"), ended).otherwise(ended - 1))  # a non-failure belongs to what it ends
    seconds = ev.groupBy(*stretch, "is_fail", "epoch_s").agg(F.count(F.lit(1)).alias("_n"))
    stretches = seconds.groupBy(*stretch).agg(
        F.array_sort(F.collect_list(F.when(F.col("is_fail"), F.struct("epoch_s", "_n")))).alias("_ev"),
        F.min(F.when(~F.col("is_fail"), F.col("epoch_s"))).alias("_stop"))
    stretches = stretches.where((F.size("_ev") > 0) | (F.col("_stretch") == 0)).withColumn("_from", F.col("at") * length)
    chunks = join_on_keys(stretches, _taken_seconds(stretches, span, length).withColumn("_stretch", F.lit(0).cast("long")), stretch, "left")

    nothing = F.lit(None).cast("long")
    init = F.struct(F.array().cast("array<struct<t0:bigint,last:bigint,n:bigint>>").alias("done"),
                    (F.col("_from") + F.col("state") - 1 - span).alias("t0"), nothing.alias("last"), F.lit(0).cast("long").alias("n"))

    def closed(acc):
        burst = F.struct(acc["t0"].alias("t0"), acc["last"].alias("last"), acc["n"].alias("n"))
        return F.when(acc["t0"].isNotNull(), F.array_append(acc["done"], burst)).otherwise(acc["done"])

    def step(acc, e):
        t, joins = e["epoch_s"], F.coalesce(e["epoch_s"] <= acc["t0"] + span, F.lit(False))
        return F.struct(F.when(joins, acc["done"]).otherwise(closed(acc)).alias("done"), F.when(joins, acc["t0"]).otherwise(t).alias("t0"),
                        t.alias("last"), (F.when(joins, acc["n"]).otherwise(0) + e["_n"]).alias("n"))

    # A burst over a chunk's end comes in two pieces, one from each chunk. No other burst of the user begins with it.
    pieces = chunks.select(*stretch, "_from", "_stop", F.inline(F.aggregate("_ev", init, step, closed)))
    in_two = (F.col("t0") < F.col("_from")) | ((F.col("t0") + span >= F.col("_from") + length) & F.col("_stop").isNull())
    bursts = pieces.groupBy("user_id", "t0", F.when(~in_two, F.col("_stretch")).alias("_stretch")).agg(
        F.max("last").alias("last"), F.sum("n").alias("n"), F.max("_stop").alias("_stop"))
    cancelled = F.coalesce(F.col("_stop") <= F.col("t0") + span, F.lit(False))
    return bursts.where(~cancelled & (F.col("n") >= min_fails)).select(
        "user_id", _ts("t0").alias("first_fail"), _ts("last").alias("last_fail"), F.col("n").alias("fails"),
        F.format_string(f"login fail in {span}s for %d times.", F.col("n")).alias("message"))


def _taken_seconds(stretches: DataFrame, span: int, length: int) -> DataFrame:
    """How many first seconds of a chunk belong to a burst of the chunk before: user_id, at and state, where there are any."""
    ends = stretches.groupBy("user_id", "at", "_from").agg(
        F.max_by(F.struct("_stretch", "_ev", "_stop"), "_stretch").alias("_last"),
        F.min(F.when(F.col("_stretch") == 0, F.least(F.get("_ev", F.lit(0))["epoch_s"], "_stop"))).alias("_first"))
    to_the_end = F.col("_last._stop").isNull() & (F.try_element_at("_last._ev", F.lit(-1))["epoch_s"] >= F.col("_from") + length - span)
    ends = ends.where(to_the_end | (F.col("_first") < F.col("_from") + span))
    follows = F.coalesce(F.col("at") - F.lag("at").over(Window.partitionBy("user_id").orderBy("at")) == 1, F.lit(False))
    moves = F.expr(f"""transform(sequence(0, {span}), s -> if(_last._stop is not null, 0, cast(greatest(0, aggregate(
        _last._ev, _from - 1 + if(_follows and _last._stretch = 0, s, 0),
        (taken, e) -> if(e.epoch_s > taken, e.epoch_s + {span}, taken)) - _from - {length - 1}) as int)))""")
    ends = ends.withColumn("_follows", follows).withColumn("moves", moves)
    begun = states_before(ends.select("user_id", "at", "moves"), ["user_id"]).where("state > 0")
    following = ends.where("_follows").select("user_id", "at")
    return join_on_keys(following, begun, ["user_id", "at"])


def attack_bursts(logins: DataFrame, within="60 seconds", min_accounts: int = 5) -> DataFrame:
    """Bursts of failures from one address against many accounts.

    A span is every failure of an address in some [t, t + within]; it is an attack when it holds at least
    ``min_accounts`` accounts, and attacks that share a failure form one burst. Columns: ip, first_fail,
    last_fail, accounts, fails (copies count).

    An account is in the spans that start up to ``within`` before one of its failures. Adding 1 where that
    stretch begins and taking it off after its end gives the accounts of every span by a running sum, over at
    most a few rows per address and second however many failures a busy gateway sends.
    """
    span = _seconds(within)
    fails = (logins.where((F.col("event_type") == "fail") & F.col("ip").isNotNull())
             .groupBy("ip", "user_id", "epoch_s").agg(F.count(F.lit(1)).alias("_fails")))
    before = F.lag("epoch_s").over(Window.partitionBy("ip", "user_id").orderBy("epoch_s"))
    opens = F.greatest(F.col("epoch_s") - span, before + 1)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    steps = F.array(F.struct(opens.alias("_t"), one.alias("_step"), none.alias("_here")),
                    F.struct(F.col("epoch_s").alias("_t"), none.alias("_step"), one.alias("_here")),
                    F.struct((F.col("epoch_s") + 1).alias("_t"), (-one).alias("_step"), none.alias("_here")))
    by_time = Window.partitionBy("ip").orderBy("_t")
    seconds = (fails.select("ip", steps.alias("_steps")).select("ip", F.inline("_steps"))
               .groupBy("ip", "_t").agg(F.sum("_step").alias("_step"), F.max("_here").alias("_here"))
               .withColumn("_accounts", F.sum("_step").over(by_time)).where(F.col("_here") == 1))
    # Only spans that start at a failure matter: any other span lies within the one of its first failure.
    attack = F.when(F.col("_accounts") >= min_accounts, F.col("_t"))
    seen = by_time.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_time.rowsBetween(Window.unboundedPreceding, 0)
    linked = seconds.select("ip", "_t", attack.alias("_attack"), F.last(attack, ignorenulls=True).over(seen).alias("_previous"))
    starts = F.when(F.col("_attack").isNotNull() & (F.col("_previous").isNull() | (F.col("_t") > F.col("_previous") + span)),
                    F.col("_t"))
    inside = F.col("_attack").isNotNull() | (F.col("_t") <= F.col("_previous") + span)
    members = (linked.withColumn("_start", starts)
               .select("ip", F.col("_t").alias("epoch_s"), inside.alias("_inside"),
                       F.last("_start", ignorenulls=True).over(upto).alias("_burst")).where("_inside"))
    return (fails.join(members, ["ip", "epoch_s"]).groupBy("ip", "_burst")
            .agg(F.max("epoch_s").alias("_last"), F.count_distinct("user_id").alias("accounts"), F.sum("_fails").alias("fails"))
            .select("ip", _ts("_burst").alias("first_fail"), _ts("_last").alias("last_fail"), "accounts", "fails"))


def successes_after_failures(logins: DataFrame, within="2 seconds", min_fails: int = 2) -> DataFrame:
    """Successful logins directly after a run of failures from the same address.

    Each failure of the run is at most ``within`` earlier than the event that follows it. Copies of a row
    count once. Columns: user_id, seq, epoch_s, ip, first_fail (epoch seconds), fails.
    """
    span = _seconds(within)
    events = logins.select("user_id", "ip", "event_type", "epoch_s", "seq").dropDuplicates(["seq"])
    order, chunk = ["epoch_s", "seq"], floor_div(F.col("epoch_s"), TIME_CHUNK_S)
    events = neighbor(events, ["user_id"], order, chunk, ["event_type", "ip", "epoch_s"], "prev")
    follows = ((F.col("prev_event_type") == "fail") & (F.col("prev_ip") == F.col("ip"))
               & (F.col("epoch_s") - F.col("prev_epoch_s") <= span))
    events = events.withColumn("_break", F.when(follows, 0).otherwise(1).cast("long"))
    runs = running_sum(events, ["user_id"], chunk, order, "_break", "_run")
    # Only a failure is followed within a run, so a success can only be its last event.
    failed, success = F.col("event_type") == "fail", F.col("event_type") == "success"
    ended = runs.groupBy("user_id", "_run").agg(
        F.max(F.when(success, F.struct("seq", "epoch_s", "ip"))).alias("_end"),
        F.min(F.when(failed, F.col("epoch_s"))).alias("first_fail"), F.count_if(failed).alias("fails"))
    return ended.where(F.col("_end").isNotNull() & (F.col("fails") >= min_fails)).select("user_id", "_end.*", "first_fail", "fails")
