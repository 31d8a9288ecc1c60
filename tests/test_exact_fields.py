"""Times and integers that are nearly right are rejected, and rows without a status are routed."""

from eventlens.operators.orders import match_create_to_pay
from eventlens.sources.access_log import parse_access_log
from eventlens.sources.lines import parse_lines
from eventlens.sources.sinks import route_outputs


def test_log_times_must_be_exact(spark):
    line = "10.0.0.1 - - {} +0000 GET /a"
    times = ["01/01/2024:10:20:59", "01/01/2024:10:20:60", "01/01/2024:10:20:59\n"]
    rows = spark.createDataFrame([(i, line.format(t)) for i, t in enumerate(times)], "seq long, line string")
    assert [r.rejected for r in parse_access_log(rows).orderBy("seq").collect()] == [False, True, True]


def test_integers_must_be_exact(spark):
    times = ["1704067200", "1704067200\r", "1704067200\n", "-9223372036854775808", "9223372036854775807"]
    rows = spark.createDataFrame([(i, f"7,10.0.0.1,fail,{t}") for i, t in enumerate(times)], "seq long, line string")
    assert [r.rejected for r in parse_lines(rows, "login").orderBy("seq").collect()] == [False, True, True, True, True]


def test_rows_without_status_go_to_the_default(spark, tmp_path):
    rows = spark.createDataFrame([(1, "paid"), (2, None), (3, "odd")], "id long, status string")
    paths = route_outputs(rows, {"paid": str(tmp_path / "paid")}, default=str(tmp_path / "rest"))
    assert {r.id for r in spark.read.parquet(paths["*"]).collect()} == {2, 3}


def test_busy_order_is_matched_across_hours(spark):
    rows = [(1, "create", t, t) for t in range(3000, 20_000)] + [(1, "pay", 10_000, 10_000_000), (1, "pay", 15_000, 15_000_000)]
    found = match_create_to_pay(spark.createDataFrame(rows, "order_id long, event_type string, epoch_s long, seq long"))
    # creates up to 10,000 within 900 s before it, the one at the same second included; likewise for 15,000
    assert found.where("status = 'matched'").count() == 2 * 900
    assert found.count() == 17_000
