"""Marketing jobs: ad clicks per province, the click-fraud cap and blacklist, and channel counts.

Ad click times are epoch seconds and marketing event times epoch milliseconds, UTC. The local day of a
click is its date at UTC+8 (days start at 16:00 UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, floor_div, local_day, millis_to_ts, seconds_to_ts
from eventlens.operators.clicks import blacklist_warnings, cap_clicks
from eventlens.operators.filters import drop_events
from eventlens.operators.scan import running_sum
from eventlens.operators.windows import sliding_counts
from eventlens.sources.tables import read_table

PROVINCE_WINDOW, PROVINCE_SLIDE = "1 hour", "5 seconds"
CHANNEL_WINDOW, CHANNEL_SLIDE = "1 day", "5 seconds"
DAILY_CAP = 100
ATTRIBUTION_SPAN = "1 day"


def clicks_by_province_of(clicks: DataFrame) -> DataFrame:
    timed = clicks.withColumn("ts", seconds_to_ts("epoch_s"))
    return sliding_counts(timed, "ts", PROVINCE_WINDOW, PROVINCE_SLIDE, keys=["province"], count_col="clicks")


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw clicks per province in every sliding 1 h window advancing every 5 s."""
    return clicks_by_province_of(read_table(spark, base_dir, "ad_clicks"))


def capped_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks with each user's clicks on one ad capped at 100 per local day."""
    return cap_clicks(read_table(spark, base_dir, "ad_clicks"), DAILY_CAP)


def ad_click_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """One warning per user, ad and local day with more than 100 clicks."""
    return blacklist_warnings(read_table(spark, base_dir, "ad_clicks"), DAILY_CAP)


def capped_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks that pass the daily cap, per province and sliding hour."""
    return clicks_by_province_of(capped_ad_clicks(spark, base_dir))


def channel_counts_of(events: DataFrame) -> DataFrame:
    timed = drop_events(events, "behavior", "UNINSTALL").withColumn("ts", millis_to_ts("epoch_ms"))
    return sliding_counts(timed, "ts", CHANNEL_WINDOW, CHANNEL_SLIDE, keys=["channel", "behavior"],
                          count_col="events", with_start=True)


def channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events other than uninstalls per channel and behaviour, sliding 1 day every 5 s."""
    return channel_counts_of(read_table(spark, base_dir, "marketing_events"))


def conversion_of(events: DataFrame) -> DataFrame:
    """Per channel and local day: users who clicked, and those of them who purchased there later that day.

    Each user's day in a channel shrinks to its first click and last purchase before anything is counted.
    """
    kind, at = F.col("behavior"), F.col("epoch_ms")
    per_user = (events.where(F.col("user_id").isNotNull() & kind.isin("CLICK", "PURCHASE"))
                .groupBy("channel", local_day(floor_div(at, 1000)).alias("day"), "user_id")
                .agg(F.min(F.when(kind == "CLICK", at)).alias("_clicked"),
                     F.max(F.when(kind == "PURCHASE", at)).alias("_bought")))
    counted = (per_user.where(F.col("_clicked").isNotNull()).groupBy("channel", "day")
               .agg(F.count(F.lit(1)).alias("clickers"), F.count_if(F.col("_bought") > F.col("_clicked")).alias("buyers")))
    return counted.withColumn("conversion", F.col("buyers") / F.col("clickers"))


def channel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of app users who purchase after a click, per acquisition channel and local day."""
    return conversion_of(read_table(spark, base_dir, "marketing_events"))


def attribution_of(clicks: DataFrame, behavior: DataFrame, within=ATTRIBUTION_SPAN) -> DataFrame:
    """Clicks per ad, with the purchases credited to them and the buyers behind those purchases.

    A purchase is credited to the shopper's latest click up to its own time and less than ``within``
    before it. Clicks and purchases are scanned together, carrying the latest click forward, so no
    click is paired with more than the purchases it wins. Copies of a row count once.
    """
    span = duration_us(within) // 1_000_000
    click = F.struct("epoch_s", "seq", "ad_id")
    clicked = clicks.dropDuplicates(["seq"]).select("user_id", "epoch_s", click.alias("_click"), F.lit(False).alias("_buy"))
    bought = (behavior.where(F.col("behavior") == "buy").dropDuplicates(["seq"])
              .select("user_id", "epoch_s", F.lit(None).cast(clicked.schema["_click"].dataType).alias("_click"),
                      F.lit(True).alias("_buy")))
    scanned = running_sum(clicked.unionByName(bought), ["user_id"], floor_div(F.col("epoch_s"), 3600), ["epoch_s"],
                          "_click", "_latest", how="max")
    in_time = F.col("_latest.epoch_s") > F.col("epoch_s") - span
    ad = F.when(F.col("_buy"), F.when(in_time, F.col("_latest.ad_id"))).otherwise(F.col("_click.ad_id"))
    return (scanned.select(ad.alias("ad_id"), "_buy", "user_id").where(F.col("ad_id").isNotNull()).groupBy("ad_id")
            .agg(F.count_if(~F.col("_buy")).alias("clicks"), F.count_if("_buy").alias("purchases"),
                 F.count_distinct(F.when(F.col("_buy"), F.col("user_id"))).alias("buyers")))


def ad_purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ads lead to purchases: last click within a day, click floods capped first."""
    return attribution_of(capped_ad_clicks(spark, base_dir), read_table(spark, base_dir, "user_behavior"))


_PROVINCE_COUNTS = """
w AS (SELECT province, unnest(generate_series(epoch_s // 5 + 1, (epoch_s + 3600) // 5)) AS w FROM c)
SELECT make_timestamp(w * 5 * 1000000) AS window_end, province, count(*) AS clicks FROM w GROUP BY w, province
"""

AD_CLICKS_BY_PROVINCE_SQL = "WITH c AS (SELECT * FROM ad_clicks)," + _PROVINCE_COUNTS

_RANKED_CLICKS = """SELECT *, (epoch_s + 28800) // 86400 AS d,
       row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS n
FROM ad_clicks"""

CAPPED_AD_CLICKS_SQL = f"SELECT user_id, ad_id, province, city, epoch_s, seq FROM ({_RANKED_CLICKS}) WHERE n <= 100"

AD_CLICK_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day,
       make_timestamp(epoch_s * 1000000) AS warned_at, 'Click ad over 100 times today!!!' AS message
FROM ({_RANKED_CLICKS}) WHERE n = 101
"""

CAPPED_CLICKS_BY_PROVINCE_SQL = f"WITH c AS ({CAPPED_AD_CLICKS_SQL})," + _PROVINCE_COUNTS

CHANNEL_CONVERSION_SQL = """
WITH e AS (SELECT channel, user_id, behavior, epoch_ms AS t, (epoch_ms + 28800000) // 86400000 AS d
           FROM marketing_events WHERE user_id IS NOT NULL),
c AS (SELECT channel, d, user_id, min(t) AS t FROM e WHERE behavior = 'CLICK' GROUP BY ALL),
b AS (SELECT DISTINCT c.channel, c.d, c.user_id FROM c JOIN e ON e.user_id = c.user_id AND e.d = c.d
      AND e.channel IS NOT DISTINCT FROM c.channel AND e.behavior = 'PURCHASE' AND e.t > c.t)
SELECT c.channel, CAST(DATE '1970-01-01' + CAST(c.d AS INTEGER) AS DATE) AS day, count(*) AS clickers,
       count(b.user_id) AS buyers, count(b.user_id) / count(*) AS conversion
FROM c LEFT JOIN b ON b.user_id = c.user_id AND b.d = c.d AND b.channel IS NOT DISTINCT FROM c.channel
GROUP BY c.channel, c.d
"""

AD_PURCHASE_ATTRIBUTION_SQL = f"""
WITH c AS (SELECT DISTINCT user_id, ad_id, epoch_s AS t, seq FROM ({CAPPED_AD_CLICKS_SQL})),
p AS (SELECT DISTINCT user_id, epoch_s AS t, seq FROM user_behavior WHERE behavior = 'buy'),
m AS (SELECT p.seq, p.user_id, c.ad_id, row_number() OVER (PARTITION BY p.seq ORDER BY c.t DESC, c.seq DESC) AS n
      FROM p JOIN c ON c.user_id = p.user_id AND c.t <= p.t AND c.t > p.t - 86400),
won AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM m WHERE n = 1 GROUP BY ad_id),
seen AS (SELECT ad_id, count(*) AS clicks FROM c GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers FROM seen LEFT JOIN won USING (ad_id)
"""

CHANNEL_COUNTS_SQL = """
WITH c AS (SELECT * FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
w AS (SELECT channel, behavior, unnest(generate_series(epoch_ms // 5000 + 1, (epoch_ms + 86400000) // 5000)) AS w FROM c)
SELECT make_timestamp((w * 5000 - 86400000) * 1000) AS window_start, make_timestamp(w * 5000 * 1000) AS window_end,
       channel, behavior, count(*) AS events
FROM w GROUP BY w, channel, behavior
"""
