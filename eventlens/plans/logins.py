"""Failed-login alert jobs over the ``logins`` table (times in epoch seconds, UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div, seconds_to_ts
from eventlens.operators.logins import (attack_bursts, fail_bursts, fail_pairs_by_arrival, fail_pairs_by_event_time,
                                        successes_after_failures)
from eventlens.sources.tables import read_table

SPAN = "2 seconds"
AFTERMATH_S = 3600


def login_fail_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of two or more failures by one user within 2 s that no other login interrupts."""
    return fail_bursts(read_table(spark, base_dir, "logins"), SPAN)


def login_fail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A failure arriving right after another failure of the user with a time less than 2 s later."""
    return fail_pairs_by_arrival(read_table(spark, base_dir, "logins"), SPAN)


def login_fail_pairs_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two consecutive failures of a user in event-time order, less than 2 s apart."""
    return fail_pairs_by_event_time(read_table(spark, base_dir, "logins"), SPAN)


def login_attack_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses whose failed logins, on the site or in the app, hit 5 or more accounts within a minute."""
    both = read_table(spark, base_dir, "logins").unionByName(read_table(spark, base_dir, "app_logins"))
    return attack_bursts(both, "60 seconds", 5)


def takeovers_of(logins: DataFrame, behavior: DataFrame, clicks: DataFrame) -> DataFrame:
    """Logins that succeeded after a quick run of failures, with the account's purchases and ad clicks of the next hour.

    Activity is counted per account and second before the join, and each login meets only the two clock
    hours its next hour touches, so a login is paired with a bounded number of rows.
    """
    taken = successes_after_failures(logins, SPAN)
    hour = floor_div(F.col("epoch_s"), AFTERMATH_S)
    acts = (behavior.where(F.col("behavior") == "buy").select("user_id", "epoch_s", "seq", F.lit(True).alias("_buy"))
            .unionByName(clicks.select("user_id", "epoch_s", "seq", F.lit(False).alias("_buy"))).distinct()
            .groupBy("user_id", "epoch_s").agg(F.count_if("_buy").alias("_buys"), F.count_if(~F.col("_buy")).alias("_clicks"))
            .select("user_id", hour.alias("_hour"), F.col("epoch_s").alias("_at"), "_buys", "_clicks"))
    logged = taken.select("user_id", "seq", "epoch_s", F.explode(F.array(hour, hour + 1)).alias("_hour"))
    after = (F.col("_at") > F.col("epoch_s")) & (F.col("_at") <= F.col("epoch_s") + AFTERMATH_S)
    counted = (logged.join(acts, ["user_id", "_hour"]).where(after).groupBy("seq")
               .agg(F.sum("_buys").alias("_buys"), F.sum("_clicks").alias("_clicks")))
    return taken.join(counted, "seq", "left").select(
        "user_id", "seq", seconds_to_ts("epoch_s").alias("success_time"), "ip", seconds_to_ts("first_fail").alias("first_fail"),
        "fails", F.coalesce("_buys", F.lit(0)).alias("purchases"), F.coalesce("_clicks", F.lit(0)).alias("ad_clicks"))


def account_takeovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts probably taken over, and what they did in the hour after."""
    return takeovers_of(*(read_table(spark, base_dir, name) for name in ("logins", "user_behavior", "ad_clicks")))


_EVENTS = """SELECT user_id, epoch_s AS t, seq, coalesce(event_type = 'fail', false) AS f FROM logins"""

LOGIN_FAIL_PAIRS_SQL = f"""
WITH e AS (SELECT *, lag(f) OVER w AS pf, lag(t) OVER w AS pt FROM ({_EVENTS}) WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, make_timestamp(pt * 1000000) AS first_fail, make_timestamp(t * 1000000) AS last_fail, seq,
       'login fail 2 times in 2s' AS message
FROM e WHERE f AND pf AND t < pt + 2
"""

LOGIN_FAIL_PAIRS_EVENT_TIME_SQL = f"""
WITH e AS (SELECT *, lead(f) OVER w AS nf, lead(t) OVER w AS nt FROM ({_EVENTS})
           WINDOW w AS (PARTITION BY user_id ORDER BY t, seq))
SELECT user_id, make_timestamp(t * 1000000) AS first_fail, make_timestamp(nt * 1000000) AS last_fail, 'login fail' AS message
FROM e WHERE f AND nf AND nt < t + 2
"""

LOGIN_ATTACK_SOURCES_SQL = """
WITH f AS (SELECT ip, user_id, epoch_s AS t FROM (SELECT ip, user_id, event_type, epoch_s FROM logins
           UNION ALL SELECT ip, user_id, event_type, epoch_s FROM app_logins) WHERE event_type = 'fail' AND ip IS NOT NULL),
s AS (SELECT a.ip, a.t FROM (SELECT DISTINCT ip, t FROM f) a JOIN f b ON b.ip = a.ip AND b.t BETWEEN a.t AND a.t + 60
      GROUP BY a.ip, a.t HAVING count(DISTINCT b.user_id) >= 5),
g AS (SELECT ip, t, coalesce(t - lag(t) OVER (PARTITION BY ip ORDER BY t) > 60, true) AS fresh FROM s),
n AS (SELECT ip, t, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY ip ORDER BY t) AS burst FROM g),
b AS (SELECT ip, burst, min(t) AS lo, max(t) + 60 AS hi FROM n GROUP BY ip, burst)
SELECT b.ip, make_timestamp(min(f.t) * 1000000) AS first_fail, make_timestamp(max(f.t) * 1000000) AS last_fail,
       count(DISTINCT f.user_id) AS accounts, count(*) AS fails
FROM b JOIN f ON f.ip = b.ip AND f.t BETWEEN b.lo AND b.hi GROUP BY b.ip, b.burst
"""

# The run before a success starts after the last earlier event that breaks it.
ACCOUNT_TAKEOVERS_SQL = """
WITH n AS (SELECT *, row_number() OVER w AS i, lead(t) OVER w AS nt
           FROM (SELECT DISTINCT user_id, ip, event_type, epoch_s AS t, seq FROM logins)
           WINDOW w AS (PARTITION BY user_id ORDER BY t, seq)),
s AS (SELECT a.user_id, a.seq, a.t, a.ip, a.i,
             coalesce(max(b.i) FILTER (WHERE NOT coalesce(b.event_type = 'fail' AND b.ip = a.ip AND b.nt - b.t <= 2, false)), 0) AS j
      FROM n a LEFT JOIN n b ON b.user_id = a.user_id AND b.i < a.i
      WHERE a.event_type = 'success' AND a.ip IS NOT NULL GROUP BY ALL),
k AS (SELECT s.*, n.t AS first_fail FROM s JOIN n ON n.user_id = s.user_id AND n.i = s.j + 1 WHERE s.i - 1 - s.j >= 2),
p AS (SELECT k.seq, count(DISTINCT b.seq) AS c FROM k JOIN user_behavior b ON b.user_id = k.user_id AND b.behavior = 'buy'
      AND b.epoch_s > k.t AND b.epoch_s <= k.t + 3600 GROUP BY k.seq),
c AS (SELECT k.seq, count(DISTINCT b.seq) AS c FROM k JOIN ad_clicks b ON b.user_id = k.user_id
      AND b.epoch_s > k.t AND b.epoch_s <= k.t + 3600 GROUP BY k.seq)
SELECT k.user_id, k.seq, make_timestamp(k.t * 1000000) AS success_time, k.ip, make_timestamp(k.first_fail * 1000000) AS first_fail,
       k.i - 1 - k.j AS fails, coalesce(p.c, 0) AS purchases, coalesce(c.c, 0) AS ad_clicks
FROM k LEFT JOIN p ON p.seq = k.seq LEFT JOIN c ON c.seq = k.seq
"""

# A literal event-by-event scan of each user's logins, carrying the open burst as state.
LOGIN_FAIL_BURSTS_SQL = f"""
WITH RECURSIVE ev AS (
  SELECT user_id, t, f, row_number() OVER (PARTITION BY user_id ORDER BY t, seq) AS rn FROM ({_EVENTS})
),
scan AS (
  SELECT user_id, CAST(0 AS BIGINT) AS rn, false AS open, CAST(NULL AS BIGINT) AS t0, CAST(NULL AS BIGINT) AS last,
         CAST(0 AS BIGINT) AS n, CAST(NULL AS BIGINT) AS e_t0, CAST(NULL AS BIGINT) AS e_last, CAST(NULL AS BIGINT) AS e_n
  FROM (SELECT DISTINCT user_id FROM ev)
  UNION ALL
  SELECT s.user_id, e.rn, e.f,
         CASE WHEN s.open AND e.t <= s.t0 + 2 THEN s.t0 ELSE e.t END,
         e.t,
         CASE WHEN s.open AND e.t <= s.t0 + 2 THEN s.n + 1 ELSE 1 END,
         CASE WHEN s.open AND e.t > s.t0 + 2 THEN s.t0 END,
         CASE WHEN s.open AND e.t > s.t0 + 2 THEN s.last END,
         CASE WHEN s.open AND e.t > s.t0 + 2 THEN s.n END
  FROM scan s JOIN ev e ON e.user_id = s.user_id AND e.rn = s.rn + 1
),
closed AS (
  SELECT user_id, e_t0 AS t0, e_last AS last, e_n AS n FROM scan WHERE e_t0 IS NOT NULL
  UNION ALL
  SELECT user_id, t0, last, n FROM scan
  WHERE open AND rn = (SELECT max(rn) FROM ev WHERE ev.user_id = scan.user_id)
)
SELECT user_id, make_timestamp(t0 * 1000000) AS first_fail, make_timestamp(last * 1000000) AS last_fail, n AS fails,
       'login fail in 2s for ' || n || ' times.' AS message
FROM closed WHERE n >= 2
"""
