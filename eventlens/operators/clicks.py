"""Click-fraud control: a daily cap per (user, ad) and one warning per group that exceeds it.

Clicks are grouped by user, ad and local calendar day and ordered by (time, seq). Ranking with
``row_number() <= cap`` lets Spark cut each group to ``cap`` rows inside every task before the shuffle,
so a click bot's thousands of clicks never travel whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import local_day, seconds_to_ts

CAP_MESSAGE = "Click ad over {cap} times today!!!"


def _ranked(clicks: DataFrame, keys, tz_hours: int) -> DataFrame:
    group = Window.partitionBy(*keys, "_day").orderBy("epoch_s", "seq")
    return (clicks.withColumn("_day", local_day(F.col("epoch_s"), tz_hours))
            .withColumn("_n", F.row_number().over(group)))


def cap_clicks(clicks: DataFrame, cap: int = 100, keys=("user_id", "ad_id"), tz_hours: int = 8) -> DataFrame:
    """The first ``cap`` clicks of every (keys, local day) group; the rest are dropped."""
    return _ranked(clicks, list(keys), tz_hours).where(F.col("_n") <= cap).drop("_day", "_n")


def blacklist_warnings(clicks: DataFrame, cap: int = 100, keys=("user_id", "ad_id"), tz_hours: int = 8) -> DataFrame:
    """One warning per (keys, local day) group with more than ``cap`` clicks, at its click number cap + 1."""
    ranked = _ranked(clicks, list(keys), tz_hours).where(F.col("_n") <= cap + 1).where(F.col("_n") == cap + 1)
    return ranked.select(*keys, F.col("_day").alias("day"), seconds_to_ts("epoch_s").alias("warned_at"),
                         F.lit(CAP_MESSAGE.format(cap=cap)).alias("message"))
