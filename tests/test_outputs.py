"""Jobs written end to end and read back."""

from pyspark.sql import functions as F

from eventlens.outputs import write_order_timeouts, write_reconciliation, write_validated
from eventlens.plans import orders, payments
from eventlens.sources.sinks import labelled, route_outputs


def test_reconciliation_outputs_round_trip(spark, sf_dir, tmp_path):
    out = str(tmp_path / "out")
    write_reconciliation(spark, sf_dir, out)
    rec = payments.payment_reconciliation(spark, sf_dir)
    for status, name in [("matched", "matched_payments"), ("unmatched_pay", "unmatched_payments"),
                         ("unmatched_receipt", "unmatched_receipts")]:
        back = spark.read.parquet(f"{out}/{name}")
        want = rec.where(F.col("status") == status)
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_order_outputs_split_every_row_once(spark, sf_dir, tmp_path):
    out = str(tmp_path / "out")
    write_order_timeouts(spark, sf_dir, out)
    total = orders.order_status(spark, sf_dir).count()
    assert spark.read.parquet(f"{out}/orders_paid").count() + spark.read.parquet(f"{out}/orders_not_paid").count() == total


def test_validated_outputs_keep_every_row(spark, sf_dir, tmp_path):
    out = str(tmp_path / "out")
    write_validated(spark, sf_dir, out)
    raw = spark.read.parquet(f"{sf_dir}/logins.parquet").count()
    assert spark.read.parquet(f"{out}/logins_accepted").count() + spark.read.parquet(f"{out}/logins_quarantine").count() == raw


def test_labelled_lines_and_default_route(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    assert [r["value"] for r in labelled(df, "x").collect()] == ["x> n=1, s=a", "x> n=2, s=null"]
    written = route_outputs(df.withColumn("status", F.when(F.col("n") == 1, "one").otherwise("other")),
                            {"one": str(tmp_path / "one")}, default=str(tmp_path / "rest"))
    assert spark.read.parquet(written["one"]).count() == 1 and spark.read.parquet(written["*"]).count() == 1
