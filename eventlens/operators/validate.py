"""Row validation: every row kept, tagged ``ok`` or ``rejected`` with the first failing rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``status`` and ``reason``: the reason of the first rule whose condition holds, else ok."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(list(rules)):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return (df.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")))
            .select(*df.columns, "status", "reason"))


def missing(col: str) -> Column:
    return F.col(col).isNull()


def missing_text(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == "")


def split_valid(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (without the tags) and the quarantine (with its reason)."""
    ok = F.col("status") == "ok"
    return tagged.where(ok).drop("status", "reason"), tagged.where(~ok)
