"""Operators on small hand-made inputs: window bounds, ties, lateness, caps and detectors.

Every input here is made up for the test.
"""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventlens.operators.clicks import blacklist_warnings, cap_clicks
from eventlens.operators.logins import (attack_bursts, fail_bursts, fail_pairs_by_arrival, fail_pairs_by_event_time,
                                        successes_after_failures)
from eventlens.operators.orders import match_create_to_pay, order_status_of
from eventlens.operators.payments import interval_join, payments_of, receipts_of, reconcile
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import prior_high_water, running_sum
from eventlens.operators.sequence import neighbor
from eventlens.operators.visitors import bitmap_unique_visitors, unique_visitors
from eventlens.operators.windows import sliding_counts, top_sliding_counts, tumbling_counts

T0 = 1_748_822_400  # 2025-06-02 00:00:00 UTC


def ts(s):
    return datetime.fromtimestamp(s, tz=timezone.utc).replace(tzinfo=None)


def events(spark, rows, schema="k string, t bigint"):
    return spark.createDataFrame(rows, schema).withColumn("ts", F.timestamp_seconds("t"))


def brute_sliding(rows, size, slide):
    out = {}
    for k, t in rows:
        w = t // slide + 1
        while w * slide - size <= t:
            if t < w * slide:
                out[(w * slide, k)] = out.get((w * slide, k), 0) + 1
            w += 1
    return out


@pytest.mark.parametrize("size,slide", [(3600, 300), (600, 5), (86400, 5), (7, 3), (600, 1)])
def test_sliding_counts_match_brute_force(spark, size, slide):
    rnd = random.Random(size * 31 + slide)
    rows = [(rnd.choice(["a", "b", None]), T0 + rnd.randint(0, 5 * 3600)) for _ in range(300)]
    rows += [("a", T0 + 3600), ("a", T0 + 3600)]
    got = sliding_counts(events(spark, rows), "ts", size, slide, keys=["k"]).collect()
    got = {(int(r["window_end"].replace(tzinfo=timezone.utc).timestamp()), r["k"]): r["count"] for r in got}
    assert got == brute_sliding(rows, size, slide)


@pytest.mark.parametrize("size,slide,n", [(600, 5, 3), (86400, 5, 1), (7, 3, 2)])
def test_top_sliding_counts_match_ranked_counts(spark, size, slide, n):
    rnd = random.Random(size)
    rows = [(rnd.choice("aaaabbbccdefghijklmnop"), T0 + rnd.randint(-1800, 1800)) for _ in range(200)]
    df = events(spark, rows)
    got = top_sliding_counts(df, "ts", size, slide, "k", n)
    want = top_n(sliding_counts(df, "ts", size, slide, keys=["k"]), n, "window_end", [F.desc("count"), F.asc("k")])
    want = want.select("window_end", "rank", "k", "count")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_event_at_window_end_is_not_in_that_window(spark):
    df = events(spark, [("a", T0 + 3600)])
    ends = {r["window_end"] for r in tumbling_counts(df, "ts", "1 hour").collect()}
    assert ends == {ts(T0 + 7200)}
    sliding = {r["window_end"] for r in sliding_counts(df, "ts", "1 hour", "5 minutes").collect()}
    assert ts(T0 + 3600) not in sliding and ts(T0 + 3900) in sliding and len(sliding) == 12


def test_top_n_ties_keep_smaller_key(spark):
    counts = spark.createDataFrame([("w", 3, 10), ("w", 1, 10), ("w", 2, 10), ("w", 4, 9)], "w string, k int, n int")
    ranked = top_n(counts, 2, "w", [F.desc("n"), F.asc("k")]).orderBy("rank").collect()
    assert [(r["k"], r["rank"]) for r in ranked] == [(1, 1), (2, 2)]


def test_lateness_counts_only_open_windows(spark):
    from eventlens.operators.lateness import first_open_window, late_for_all_windows, with_arrival_watermark
    rows = [(0, T0 + 1000), (1, T0 + 880), (2, T0 + 280)]  # on time, 2 min behind, 12 min behind
    df = spark.createDataFrame(rows, "seq long, t long").withColumn("ts", F.timestamp_seconds("t"))
    marked = with_arrival_watermark(df, "ts")
    late = marked.where(late_for_all_windows("ts", F.col("_prior_max_us"), "10 minutes", "5 seconds", "61 seconds"))
    assert [r["seq"] for r in late.collect()] == [2]
    first = first_open_window(F.col("_prior_max_us"), "5 seconds", "61 seconds")
    counts = sliding_counts(marked.where("seq = 1"), "ts", "10 minutes", "5 seconds", first_window=first).collect()
    ends = sorted(int(r["window_end"].replace(tzinfo=timezone.utc).timestamp()) for r in counts)
    # Watermark T0 + 1000 - 61 s: the first window still open ends at T0 + 940; the newest at 880 + 600.
    assert ends[0] == T0 + 940 and ends[-1] == T0 + 1480 and len(ends) == (1480 - 940) // 5 + 1


def test_bitmap_collision_counts_once(spark):
    from eventlens.functions.hashing import bitmap_offset
    df = spark.createDataFrame([(u, T0) for u in range(10, 60)], "user_id long, t long").withColumn("ts", F.timestamp_seconds("t"))
    offs = df.select("user_id", bitmap_offset(F.col("user_id"), 3).alias("o")).collect()
    a, b = next((x["user_id"], y["user_id"]) for x in offs for y in offs if x["user_id"] < y["user_id"] and x["o"] == y["o"])
    two = df.where(F.col("user_id").isin(a, b))
    assert bitmap_unique_visitors(two, "ts", "user_id", bits=3).first()["visitors"] == 1
    assert unique_visitors(two, "ts", "user_id").first()["visitors"] == 2


def test_bitmap_offset_formula(spark):
    from eventlens.functions.hashing import bitmap_offset
    def ref(u):
        h = 0
        for c in str(u):
            h = (h * 61 + ord(c)) % (1 << 29)
        return h
    ids = [0, 7, -12, 1000054, 9_223_372_036_854_775_807]
    got = spark.createDataFrame([(i,) for i in ids], "u long").select(bitmap_offset(F.col("u")).alias("o")).collect()
    assert [r["o"] for r in got] == [ref(i) for i in ids]


def clicks(spark, rows):
    return spark.createDataFrame(rows, "user_id long, ad_id long, province string, city string, epoch_s long, seq long")


@pytest.mark.parametrize("n,warnings", [(100, 0), (101, 1), (102, 1)])
def test_blacklist_counts(spark, n, warnings):
    df = clicks(spark, [(1, 9, "p", "c", T0 + i, i) for i in range(n)])
    assert blacklist_warnings(df).count() == warnings
    assert cap_clicks(df).count() == min(n, 100)


def test_cap_resets_at_local_midnight(spark):
    midnight = T0 + 16 * 3600  # 16:00 UTC is 00:00 at UTC+8
    rows = [(1, 9, "p", None, midnight - 75 + i, i) for i in range(150)]  # 75 clicks each side
    df = clicks(spark, rows)
    assert blacklist_warnings(df).count() == 0
    assert cap_clicks(df).count() == 150


def logins(spark, rows):
    return spark.createDataFrame([(1, "ip", kind, T0 + t, seq) for seq, (t, kind) in enumerate(rows)],
                                 "user_id long, ip string, event_type string, epoch_s long, seq long")


def spans(df):
    return sorted((int(r["first_fail"].replace(tzinfo=timezone.utc).timestamp()) - T0,
                   int(r["last_fail"].replace(tzinfo=timezone.utc).timestamp()) - T0) for r in df.collect())


def test_bursts_examples(spark):
    assert spans(fail_bursts(logins(spark, [(0, "fail"), (2, "fail"), (3, "fail"), (4, "fail")]))) == [(0, 2), (3, 4)]
    assert spans(fail_bursts(logins(spark, [(0, "fail"), (1, "fail"), (2, "success")]))) == []
    assert spans(fail_bursts(logins(spark, [(0, "fail"), (1, "fail"), (3, "success")]))) == [(0, 1)]


def brute_bursts(events, span=2):
    out, state = [], None
    for t, f in events:
        if state and t <= state[0] + span:
            if f:
                state = (state[0], t, state[2] + 1)
            else:
                state = None
            continue
        if state and state[2] >= 2:
            out.append((state[0], state[1], state[2]))
        state = (t, t, 1) if f else None
    if state and state[2] >= 2:
        out.append(state)
    return sorted(out)


def test_bursts_match_event_by_event_scan(spark):
    rnd = random.Random(7)
    rows, t = [], 0
    for _ in range(400):
        t += rnd.choice([0, 0, 1, 1, 2, 3, 5, 60])
        rows.append((t, rnd.choice(["fail", "fail", "fail", "success", None])))
    got = fail_bursts(logins(spark, rows), "2 seconds").collect()
    got = sorted((int(r["first_fail"].replace(tzinfo=timezone.utc).timestamp()) - T0,
                  int(r["last_fail"].replace(tzinfo=timezone.utc).timestamp()) - T0, r["fails"]) for r in got)
    assert got == brute_bursts([(t, k == "fail") for t, k in rows])


@pytest.mark.parametrize("seed,span", [(1, 2), (2, 7), (3, 300)])
def test_long_runs_of_failures(spark, seed, span):
    """Runs over many chunks, with every chunk's bursts depending on the one before."""
    rnd = random.Random(seed)
    rows, t = [], 0
    for _ in range(3000):
        t += rnd.choice([0, 1, 1, 1, span, span, span + 1] if rnd.random() < 0.02 else [0, 1, 1, span])
        rows.append((t, "fail" if rnd.random() < 0.999 else "success"))
    got = fail_bursts(logins(spark, rows), f"{span} seconds").collect()
    got = sorted((int(r["first_fail"].replace(tzinfo=timezone.utc).timestamp()) - T0,
                  int(r["last_fail"].replace(tzinfo=timezone.utc).timestamp()) - T0, r["fails"]) for r in got)
    assert got == brute_bursts([(t, k == "fail") for t, k in rows], span)


def test_a_user_who_fails_every_second_for_a_week(spark):
    fails = spark.range(7 * 86400).selectExpr("1L as user_id", "'ip' as ip", "'fail' as event_type", f"{T0} + id as epoch_s", "id as seq")
    bursts = fail_bursts(fails).select((F.unix_seconds("first_fail") - T0).alias("t"), "fails")
    assert bursts.agg(F.count("*"), F.expr("count_if(t % 3 = 0 and fails = 3)")).first() == (201600, 201600)


def test_pairs_boundaries(spark):
    assert fail_pairs_by_arrival(logins(spark, [(0, "fail"), (2, "fail")])).count() == 0
    assert fail_pairs_by_event_time(logins(spark, [(0, "fail"), (2, "fail")])).count() == 0
    late_second = logins(spark, [(10, "fail"), (0, "fail")])  # the failure at 0 arrives after the one at 10
    assert fail_pairs_by_arrival(late_second).count() == 1
    assert fail_pairs_by_event_time(late_second).count() == 0


def test_neighbor_across_chunks_matches_lag(spark):
    from pyspark.sql import Window
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 3), rnd.randint(0, 500), i // 3) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, t int, s int")
    got = neighbor(df, ["k"], ["t", "s"], F.floor(F.col("t") / 7), ["t", "s"], "prev")
    got = neighbor(got, ["k"], ["t", "s"], F.floor(F.col("t") / 7), ["t", "s"], "next")
    w = Window.partitionBy("k").orderBy("t", "s")
    ref = df.select("*", F.lag("t").over(w).alias("prev_t"), F.lag("s").over(w).alias("prev_s"),
                    F.lead("t").over(w).alias("next_t"), F.lead("s").over(w).alias("next_s"))
    cols = ["k", "t", "s", "prev_t", "prev_s", "next_t", "next_s"]
    assert got.select(cols).exceptAll(ref.select(cols)).count() == 0


def test_a_million_arrivals_are_not_one_task(spark):
    """Rows made up for this test."""
    df = prior_high_water(spark.range(1_000_000).select(F.col("id").alias("seq"), F.col("id").alias("t")), "t", "seq", "m")
    tasks = df.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.sum(F.col("t") - F.col("m")).alias("steps")).collect()
    assert sum(r.rows for r in tasks) == 1_000_000
    assert sum(r.steps for r in tasks) == 999_999
    assert max(r.rows for r in tasks) < 600_000


def test_prior_high_water_and_running_sum(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 1000)) for i in range(500)] + [(42, 5)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {(r["seq"], r["t"]): r["m"] for r in prior_high_water(df, "t", "seq", "m", bucket=37).collect()}
    for seq, t in rows:
        prior = [x for s, x in rows if s < seq]
        assert got[(seq, t)] == (max(prior) if prior else None)
    sums = running_sum(df.withColumn("g", F.col("seq") % 3).withColumn("one", F.lit(1)), ["g"], F.floor(F.col("t") / 50),
                       ["t", "seq"], "one", "n").collect()
    for r in sums:
        assert r["n"] == sum(1 for s, x in rows if s % 3 == r["g"] and (x, s) <= (r["t"], r["seq"]))


def orders(spark, rows):
    return spark.createDataFrame([(1, kind, "tx" if kind == "pay" else "", T0 + t, seq) for seq, (t, kind) in enumerate(rows)],
                                 "order_id long, event_type string, tx_id string, epoch_s long, seq long")


@pytest.mark.parametrize("gap,match,status", [(899, "matched", "paid"), (900, "timeout", "paid_late"), (0, "matched", "paid")])
def test_order_timeout_bounds(spark, gap, match, status):
    df = orders(spark, [(0, "create"), (gap, "pay")])
    assert match_create_to_pay(df).first()["status"] == match
    assert order_status_of(df).first()["status"] == status


def pay_receipt(spark, pays, receipts):
    p = spark.createDataFrame([(o, "pay", tx, T0 + t, s) for s, (o, tx, t) in enumerate(pays)],
                              "order_id long, event_type string, tx_id string, epoch_s long, seq long")
    r = spark.createDataFrame([(tx, "card", T0 + t, s) for s, (tx, t) in enumerate(receipts)],
                              "tx_id string, pay_channel string, epoch_s long, seq long")
    return payments_of(p), receipts_of(r)


def test_interval_join_bounds(spark):
    pays, recs = pay_receipt(spark, [(1, "a", 100)], [("a", 84), ("a", 85), ("a", 105), ("a", 106)])
    got = sorted(int(r["receipt_time"].replace(tzinfo=timezone.utc).timestamp()) - T0 for r in interval_join(pays, recs).collect())
    assert got == [85, 105]


def test_reconcile_bounds(spark):
    pays, recs = pay_receipt(spark, [(1, "a", 100), (2, "b", 100), (3, "c", 100), (4, "d", 100)],
                             [("a", 96), ("b", 97), ("c", 105), ("d", 106)])
    status = {r["tx_id"]: r["status"] for r in reconcile(pays, recs).where("status = 'matched'").collect()}
    assert status == {"b": "matched", "c": "matched"}
    pays, recs = pay_receipt(spark, [(1, "a", 0), (2, "a", 1)], [("a", 2)])
    rows = {(r["order_id"], r["status"]) for r in reconcile(pays, recs).collect()}
    assert rows == {(2, "matched"), (1, "unmatched_pay")}


def brute_reconcile(events, pw, rw):
    out, waiting = [], None
    for t, side, key in sorted(events):
        if waiting and (t - waiting[0]) > (pw if waiting[1] == 0 else rw):
            out.append(("unmatched", waiting[2]))
            waiting = None
        if waiting and waiting[1] != side:
            out.append(("matched", tuple(sorted((waiting[2], key)))))
            waiting = None
        else:
            if waiting:
                out.append(("unmatched", waiting[2]))
            waiting = (t, side, key)
    if waiting:
        out.append(("unmatched", waiting[2]))
    return sorted(out)


def copies(spark, pays, receipts):
    """Payments and receipts where some rows are delivered twice (same seq)."""
    p = [(o, "pay", tx, T0 + t, s) for s, (o, tx, t) in enumerate(pays)]
    r = [(tx, "card", T0 + t, s) for s, (tx, t) in enumerate(receipts)]
    p += [row for row in p if row[4] % 4 == 0] + [row for row in p if row[4] % 9 == 0]
    r += [row for row in r if row[3] % 3 == 0]
    return (payments_of(spark.createDataFrame(p, "order_id long, event_type string, tx_id string, epoch_s long, seq long")),
            receipts_of(spark.createDataFrame(r, "tx_id string, pay_channel string, epoch_s long, seq long")),
            p, r)


@pytest.mark.parametrize("pw,rw", [(5, 3), (None, None), (None, 2)])
@pytest.mark.parametrize("seed,chunk,until", [(11, 60, 60), (12, 7, 60), (13, 7, 300), (14, 1, 120)])
def test_reconcile_matches_event_by_event_scan(spark, pw, rw, seed, chunk, until):
    rnd = random.Random(seed)
    pays = [(i, "x" if i % 2 else "y", rnd.randint(0, until)) for i in range(until)]
    recs = [("x" if i % 2 else "y", rnd.randint(0, until)) for i in range(until)]
    p, r, prow, rrow = copies(spark, pays, recs)
    got = reconcile(p, r, pw and f"{pw} seconds", rw and f"{rw} seconds", chunk_seconds=chunk).collect()
    keyed = []
    for row in got:
        pk = ("p", row["pay_seq"]) if row["pay_seq"] is not None else None
        rk = ("r", row["receipt_seq"]) if row["receipt_seq"] is not None else None
        keyed.append((row["tx_id"], "matched", tuple(sorted((pk, rk)))) if row["status"] == "matched"
                     else (row["tx_id"], "unmatched", pk or rk))
    big = 10 ** 9
    expected = []
    for tx in ("x", "y"):
        evs = ([(t - T0, 0, ("p", s)) for (_, _, txid, t, s) in prow if txid == tx]
               + [(t - T0, 1, ("r", s)) for (txid, _, t, s) in rrow if txid == tx])
        expected += [(tx,) + e for e in brute_reconcile(evs, pw if pw is not None else big, rw if rw is not None else big)]
    assert sorted(keyed) == sorted(expected)


def test_order_match_across_hour_chunks(spark):
    df = orders(spark, [(3590, "create"), (3700, "pay"), (3595, "create"), (7300, "pay")])
    got = {(int(r["create_time"].replace(tzinfo=timezone.utc).timestamp()) - T0): r["status"]
           for r in match_create_to_pay(df).collect()}
    assert got == {3590: "matched", 3595: "matched"}
    # shorter chunks give the same result
    chunked = {(int(r["create_time"].replace(tzinfo=timezone.utc).timestamp()) - T0): r["status"]
               for r in match_create_to_pay(df, chunk_seconds=60).collect()}
    assert chunked == got
    late = orders(spark, [(3500, "create"), (7300, "pay")])
    assert match_create_to_pay(late).first()["status"] == "timeout"
    assert match_create_to_pay(late, chunk_seconds=60).first()["status"] == "timeout"


def _fails(ip, offsets):
    """Made-up failures of one account each, at seconds after T0."""
    return [(i, ip, "fail", T0 + s, i) for i, s in enumerate(offsets)]


def test_attack_needs_five_accounts_within_a_minute(spark):
    schema = "user_id bigint, ip string, event_type string, epoch_s bigint, seq bigint"
    rows = _fails("in", [0, 15, 30, 45, 60]) + _fails("out", [0, 15, 30, 45, 61])
    rows += _fails("long", [0, 1, 2, 3, 50, 51, 52, 53, 110]) + _fails("two", [0] * 5 + [61] * 5)
    rows += [(1, "same", "fail", T0 + s, s) for s in range(9)] + _fails(None, [0] * 6)
    got = {(r.ip, r.first_fail, r.last_fail, r.accounts, r.fails) for r in attack_bursts(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("in", ts(T0), ts(T0 + 60), 5, 5), ("long", ts(T0), ts(T0 + 110), 9, 9),
                   ("two", ts(T0), ts(T0), 5, 5), ("two", ts(T0 + 61), ts(T0 + 61), 5, 5)}


def test_success_after_failures_from_its_own_address(spark):
    # Made-up logins: (user, address, type, seconds).
    events = [(1, "a", "fail", 0), (1, "a", "fail", 3), (1, "a", "fail", 5), (1, "a", "success", 6),
              (2, "a", "fail", 0), (2, "b", "fail", 1), (2, "b", "success", 2),
              (3, "a", "fail", 0), (3, "a", "fail", 1), (3, "a", "logout", 1), (3, "a", "success", 2),
              (4, None, "fail", 0), (4, None, "fail", 1), (4, None, "success", 2)]
    rows = [(u, ip, kind, T0 + t, n) for n, (u, ip, kind, t) in enumerate(events)]
    logins = spark.createDataFrame(rows + rows[1:3], "user_id bigint, ip string, event_type string, epoch_s bigint, seq bigint")
    got = [tuple(r) for r in successes_after_failures(logins).collect()]
    assert got == [(1, 3, T0 + 6, "a", T0 + 3, 2)]
