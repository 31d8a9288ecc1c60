"""Stream jobs over small made-up landing folders: results equal the batch operators, batch by batch."""

from pyspark.sql import functions as F

from eventlens.operators.clicks import blacklist_warnings
from eventlens.operators.logins import fail_pairs_by_arrival
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming import jobs

T0 = 1_748_822_400  # 2025-06-02 00:00:00 UTC


def land(spark, folder, table, batches):
    """Write each list of rows as its own file, oldest first."""
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def test_late_row_counts_only_in_open_windows(spark, tmp_path):
    folder, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # made-up views: the second batch holds a row 2 hours behind, and one 10 minutes behind
    first = [(1, 10, 1, "pv", T0 + 3 * 3600 + 60, 0), (2, 10, 1, "pv", T0 + 3 * 3600 + 120, 1)]
    second = [(3, 11, 1, "pv", T0 + 3600 + 5, 2), (4, 11, 1, "pv", T0 + 3 * 3600 + 30, 3),
              (5, 12, 1, "cart", T0 + 4 * 3600, 4)]
    land(spark, folder, "user_behavior", [first, second])
    job = jobs.WindowCountsStream(spark, work, folder, "user_behavior", "epoch_s", [], "1 hour", "1 hour",
                                  keep=lambda df: df.where(F.col("behavior") == "pv"), count_col="views")
    job.run()
    got = {int(r["window_end"].timestamp()) - T0: r["views"] for r in job.result().collect()}
    # the view 2 hours behind falls in a window closed by the first batch; the other still counts
    assert got == {4 * 3600: 3}


def test_all_files_there_can_form_one_batch(spark, tmp_path):
    folder, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # made-up views: the earlier file holds the later views, so taken alone it would close the hour of the others
    rows = [(i, 10, 1, "pv", T0 + i * 1800, i) for i in range(8)]
    job = jobs.WindowCountsStream(spark, work, folder, "user_behavior", "epoch_s", [], "1 hour", "1 hour", count_col="views",
                                  files_per_batch=None)
    for files in ([rows[2:4], rows[:2]], [rows[6:], rows[4:6]]):
        land(spark, folder, "user_behavior", files)
        job.run()
    assert {int(r["window_end"].timestamp()) - T0: r["views"] for r in job.result().collect()} == {h * 3600: 2 for h in range(1, 5)}
    assert {r["batch"] for r in job.partials.read().select("batch").distinct().collect()} == {0, 1}


def test_blacklist_stream_corrects_warning_on_late_click(spark, tmp_path):
    folder, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # made-up click bot: 101 clicks, then a late click earlier than all of them
    bot = [(7, 3, "p", "c", T0 + 100 + i, i) for i in range(101)]
    late = [(7, 3, "p", "c", T0 + 50, 500)]
    land(spark, folder, "ad_clicks", [bot[:60], bot[60:], late])
    job = jobs.ClickCapStream(spark, work, folder, cap=100)
    job.run()
    batch = spark.createDataFrame(bot + late, SCHEMAS["ad_clicks"])
    want = blacklist_warnings(batch, 100).collect()
    got = job.result().collect()
    assert [(r["user_id"], r["warned_at"]) for r in got] == [(r["user_id"], r["warned_at"]) for r in want]
    assert job.outputs()["capped"].count() == 100


def test_arrival_pairs_across_batches(spark, tmp_path):
    folder, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # made-up logins: a failure pair split across two micro-batches
    rows = [(1, "ip", "fail", T0, 0), (1, "ip", "fail", T0 + 1, 1), (1, "ip", "success", T0 + 5, 2),
            (2, "ip", "fail", T0 + 9, 3), (2, "ip", "fail", T0 + 9, 3)]
    land(spark, folder, "logins", [rows[:1], rows[1:]])
    job = jobs.LoginPairsByArrivalStream(spark, work, folder)
    job.run()
    want = fail_pairs_by_arrival(spark.createDataFrame(rows, SCHEMAS["logins"]))
    got = job.result()
    assert got.count() == 2 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_match_stream_across_batches(spark, tmp_path):
    from eventlens.operators.orders import match_create_to_pay
    folder, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # made-up orders: order 1 pays in the next batch, order 2 never pays, order 3 pays at exactly 900 s
    rows = [(1, "create", "", T0, 0), (2, "create", None, T0 + 10, 1), (3, "create", "", T0 + 20, 2),
            (1, "pay", "t1", T0 + 300, 3), (3, "pay", "t3", T0 + 920, 4), (4, "create", "", T0 + 5000, 5)]
    land(spark, folder, "order_events", [rows[:3], rows[3:5], rows[5:]])
    job = jobs.OrderPayMatchStream(spark, work, folder)
    job.run()
    want = match_create_to_pay(spark.createDataFrame(rows, SCHEMAS["order_events"]))
    assert _same(job.result(), want)
    assert {r["order_id"] for r in job.matched.read().collect()} == {1}


def test_burst_stream_across_batches(spark, tmp_path):
    from eventlens.operators.logins import fail_bursts
    folder, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # made-up logins: a burst whose failures arrive in two batches, then much later activity
    rows = [(1, "ip", "fail", T0, 0), (1, "ip", "fail", T0 + 1, 1), (1, "ip", "fail", T0 + 2, 2),
            (1, "ip", "fail", T0 + 4, 3), (1, "ip", "fail", T0 + 5, 4), (2, "ip", "success", T0 + 100, 5)]
    land(spark, folder, "logins", [rows[:2], rows[2:5], rows[5:]])
    job = jobs.LoginBurstsStream(spark, work, folder)
    job.run()
    want = fail_bursts(spark.createDataFrame(rows, SCHEMAS["logins"]))
    assert want.count() == 2 and _same(job.result(), want)
    assert job.alerts.read().count() == 2


def test_receipt_pairs_stream_receipt_first(spark, tmp_path):
    from eventlens.operators.payments import interval_join, payments_of, receipts_of
    orders_dir, receipts_dir, work = str(tmp_path / "o"), str(tmp_path / "r"), str(tmp_path / "work")
    # made-up payments and receipts: the receipt of tx a lands a batch before its payment
    pays = [[(1, "pay", "b", T0 + 10, 0)], [(2, "pay", "a", T0 + 20, 1)]]
    recs = [[("a", "card", T0 + 18, 0), ("b", "card", T0 + 30, 1)], [("a", "card", T0 + 26, 2)]]
    land(spark, orders_dir, "order_events", pays)
    land(spark, receipts_dir, "receipts", recs)
    job = jobs.ReceiptPairsStream(spark, work, orders_dir, receipts_dir)
    job.run()
    want = interval_join(payments_of(spark.createDataFrame(pays[0] + pays[1], SCHEMAS["order_events"])),
                         receipts_of(spark.createDataFrame(recs[0] + recs[1], SCHEMAS["receipts"])))
    assert want.count() == 1 and _same(job.result(), want)


def test_visitor_store_keeps_its_state_over_a_restart(spark, tmp_path):
    from eventlens.operators.visitors import bitmap_unique_visitors
    folder, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # made-up views: shoppers return in later batches, also to an hour long past
    rows = [(i % 7 + i // 20, 10, 1, "pv" if i % 5 else "cart", T0 + (i * 997) % 9000, i) for i in range(60)]
    land(spark, folder, "user_behavior", [rows[:20], rows[20:40]])
    jobs.UniqueVisitorsStore(spark, work, folder).run()
    land(spark, folder, "user_behavior", [rows[40:], rows[:5]])
    job = jobs.UniqueVisitorsStore(spark, work, folder)
    job.run()
    views = spark.createDataFrame(rows, SCHEMAS["user_behavior"]).where("behavior = 'pv'").withColumn("ts", F.timestamp_seconds("epoch_s"))
    assert _same(job.result(), bitmap_unique_visitors(views, "ts", "user_id"))
    assert job.store.read().where("batch = 3").isEmpty()  # views that were all seen before change nothing


def test_the_number_of_page_counts_sets_the_number_of_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 100)
    job = jobs.AccessLogStream(spark, str(tmp_path / "work"), str(tmp_path / "landing"))
    # made-up counts: 500 URLs in one window, each in two micro-batches
    rows = spark.range(500).select(F.timestamp_seconds(F.lit(T0)).alias("window_end"), F.concat(F.lit("/"), "id").alias("url"), F.lit(2).alias("views"))
    for batch in range(2):
        job.partials.write(rows, batch)
    counts = job.final_counts()
    assert counts.rdd.getNumPartitions() == 11
    assert {(r.views, r.n) for r in counts.groupBy("views").agg(F.count("*").alias("n")).collect()} == {(4, 500)}
