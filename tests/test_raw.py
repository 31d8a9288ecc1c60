"""Raw text files to tables. All lines are made up for the test, some of them damaged on purpose."""

import re

import pytest
from pyspark.sql import functions as F

from eventlens.operators.payments import interval_join
from eventlens.plans import behavior
from eventlens.sources.lines import read_numbered_lines
from eventlens.sources.raw import LAYOUTS, load_sources

FILES = {
    "user_behavior": ["1,10,3,pv,1748822400\n2,,3,pv,1748822401\n\n", "1,11,3,pv,1748822402\r\n5,11,3,pv,1748822403\n"],
    "access_log": ["10.0.0.1 - - 02/06/2025:00:00:01 +0000 GET /é\nbroken\n"],
    "ad_clicks": ["1,2,p,,1748822400\n"],
    "logins": [],
    "order_events": ["7,pay,t1,1748822400\n7,pay,t1\n"],
    "receipts": ["t1,card,1748822401"],
}


@pytest.fixture()
def raw(tmp_path):
    for source, files in FILES.items():
        (tmp_path / "raw" / source).mkdir(parents=True)
        for i, text in enumerate(files):
            (tmp_path / "raw" / source / f"{i}.txt").write_bytes(text.encode())
    return str(tmp_path / "raw")


def test_load_sources(spark, raw, tmp_path):
    tables = str(tmp_path / "tables")
    report = {r.source: (r.lines, r.accepted, r.rejected) for r in load_sources(spark, raw, tables).collect()}
    assert report == {"user_behavior": (5, 2, 3), "access_log": (2, 1, 1), "ad_clicks": (1, 1, 0), "logins": (0, 0, 0),
                      "order_events": (2, 1, 1), "receipts": (1, 1, 0)}
    bad = spark.read.parquet(f"{tables}/user_behavior_quarantine.parquet").orderBy("seq").collect()
    assert [tuple(r) for r in bad] == [(1, "2,,3,pv,1748822401"), (2, ""), (3, "1,11,3,pv,1748822402\r")]
    assert spark.read.parquet(f"{tables}/access_requests.parquet").first().url == "/é"
    assert behavior.hourly_page_views(spark, tables).first().views == 2
    with pytest.raises(Exception, match="malformed line"):
        load_sources(spark, raw, str(tmp_path / "strict"), on_error="fail")
    assert set(LAYOUTS) == set(FILES)


def test_line_numbers_over_blocks(spark, tmp_path):
    (tmp_path / "many").mkdir()
    expected = []
    for name in ("a", "b"):
        lines = [f"{name}{i}" * (i % 40) for i in range(3000)]
        (tmp_path / "many" / name).write_text("\n".join(lines) + "\n")
        expected += lines
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000b")
    try:
        got = read_numbered_lines(spark, str(tmp_path / "many"), start=5)
        assert got.select("line").rdd.getNumPartitions() > 1
        assert [tuple(r) for r in got.orderBy("seq").collect()] == [(i + 5, line) for i, line in enumerate(expected)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_busy_transaction_is_joined_by_time(spark):
    seconds = spark.range(20000)
    pays = seconds.selectExpr("'t' AS tx_id", "id AS order_id", "id * 3 AS pay_s", "id AS pay_seq")
    receipts = seconds.selectExpr("'t' AS tx_id", "id * 3 AS receipt_s", "id AS receipt_seq", "'card' AS pay_channel")
    pairs = interval_join(pays, receipts, "-15 seconds", "5 seconds").select((F.col("receipt_seq") - F.col("pay_seq")).alias("d"))
    assert {r.d: r["count"] for r in pairs.groupBy("d").count().collect()} == {d: 20000 - abs(d) for d in range(-5, 2)}


def test_related_items_of_an_active_shopper(spark):
    rows = [(u, i, 1, "pv", 1748822400 + i, u * 100 + i) for u, n in ((1, 40), (2, 3), (3, 1)) for i in range(n)] * 2
    frame = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, epoch_s long, seq long")
    expected = [(i, r + 1, o, 2 if i < 3 and o < 3 else 1) for i in range(40)
                for r, o in enumerate(sorted((x for x in range(40) if x != i), key=lambda x: (-(i < 3 and x < 3), x))[:5])]
    for block in (256, 4):
        assert sorted(map(tuple, behavior.related_items_of(frame, block=block).collect())) == expected
    spread = behavior.related_items_of(frame, task_pairs=50)
    assert sorted(map(tuple, spread.collect())) == expected
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"RepartitionByExpression .*\], 16", plan)) == 3, plan  # 783 pairs
