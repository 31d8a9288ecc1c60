"""Web traffic jobs over the access log: parsing, GET counts per URL, and the late-data leaderboard.

Windows are 10 minutes sliding every 5 seconds (120 per request). Lateness follows arrival order: a
request's watermark is the highest time among accepted requests that arrived before it, of any method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, ts_micros
from eventlens.operators.lateness import first_open_window, late_for_all_windows, with_arrival_watermark
from eventlens.operators.ranking import PAGE_LABEL, leaderboard_report, ranking_revisions
from eventlens.operators.windows import sliding_counts, top_sliding_counts, window_range
from eventlens.sources.access_log import parse_access_log
from eventlens.sources.tables import read_table

PAGE_WINDOW, PAGE_SLIDE = "10 minutes", "5 seconds"
HOT_PAGES_N = 3
FINAL_DELAY = "60 seconds"          # out-of-order allowance of the leaderboard without revisions
REVISED_DELAY = "1 second"          # out-of-order allowance of the revised leaderboard
ALLOWED_LATENESS = "60 seconds"     # how long a fired window still accepts late requests
REVISED_ALLOWANCE = "61 seconds"    # delay + allowed lateness


def ingest_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every access log line, parsed into a request or kept as a rejected raw line."""
    return parse_access_log(read_table(spark, base_dir, "access_log"))


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted requests only."""
    return ingest_access_log(spark, base_dir).where(~F.col("rejected")).drop("rejected", "line")


def _gets(df: DataFrame) -> DataFrame:
    return df.where(F.col("method") == "GET")


def url_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """GET requests per URL and sliding 10-minute window, every accepted request counting."""
    return sliding_counts(_gets(requests(spark, base_dir)), "ts", PAGE_WINDOW, PAGE_SLIDE, keys=["url"],
                          count_col="views")


def counts_with_lateness_of(reqs: DataFrame, allowance) -> DataFrame:
    """GETs per URL and window, each counting only in windows still open when it arrived."""
    marked = _gets(with_arrival_watermark(reqs, "ts"))
    first = first_open_window(F.col("_prior_max_us"), PAGE_SLIDE, allowance)
    return sliding_counts(marked, "ts", PAGE_WINDOW, PAGE_SLIDE, keys=["url"], count_col="views", first_window=first)


def url_view_counts_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final GET counts per URL and window under a 1 s delay and 60 s of allowed lateness."""
    return counts_with_lateness_of(requests(spark, base_dir), REVISED_ALLOWANCE)


def hot_pages_of(reqs: DataFrame, allowance) -> DataFrame:
    """The top 3 URLs per window, each GET counting only in windows still open when it arrived."""
    first = first_open_window(F.col("_prior_max_us"), PAGE_SLIDE, allowance)
    return top_sliding_counts(_gets(with_arrival_watermark(reqs, "ts")), "ts", PAGE_WINDOW, PAGE_SLIDE, "url", HOT_PAGES_N, "views", first)


def hot_pages_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 URLs per window with a 60 s out-of-order allowance and no revisions."""
    return hot_pages_of(requests(spark, base_dir), FINAL_DELAY)


def hot_pages_revised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 URLs per window after all revisions by requests up to 60 s past the window's close."""
    return hot_pages_of(requests(spark, base_dir), REVISED_ALLOWANCE)


def revisions_of(reqs: DataFrame) -> DataFrame:
    """Each ranking that a window ever had, from its close on, over accepted requests in arrival order.

    A request that arrives after a window's close and within the allowed lateness changes the window's counts, and where
    that alters the top 3, there is a new ranking. Windows that nothing closed before the log's end count as closed there.
    Columns: window_end, revision, seq (the late request), rank, url, views.
    """
    marked = _gets(with_arrival_watermark(reqs, "ts"))
    closed, final = (first_open_window(F.col("_prior_max_us"), PAGE_SLIDE, allowance) for allowance in (REVISED_DELAY, REVISED_ALLOWANCE))
    on_time = sliding_counts(marked, "ts", PAGE_WINDOW, PAGE_SLIDE, keys=["url"], count_col="views", first_window=closed)
    lo, hi = window_range(ts_micros("ts"), duration_us(PAGE_WINDOW), duration_us(PAGE_SLIDE))
    late = marked.select("seq", "url", F.greatest(lo, final).alias("_lo"), F.least(hi, closed - 1).alias("_hi")).where(
        F.col("_prior_max_us").isNotNull() & (F.col("_lo") <= F.col("_hi")))
    late = late.select("seq", "url", F.explode(F.sequence("_lo", "_hi")).alias("_w"))
    late = late.select("seq", "url", F.timestamp_micros(F.col("_w") * duration_us(PAGE_SLIDE)).alias("window_end"))
    so_far = F.count(F.lit(1)).over(Window.partitionBy("window_end", "url").orderBy("seq"))
    changes = late.withColumn("_more", so_far).join(on_time, ["window_end", "url"], "left")
    changes = changes.select("window_end", "seq", F.col("url").alias("key"), (F.coalesce("views", F.lit(0)) + F.col("_more")).alias("views"))
    first = hot_pages_of(reqs, REVISED_DELAY).withColumnRenamed("url", "key")
    return ranking_revisions(first, changes, HOT_PAGES_N).withColumnRenamed("key", "url")


def hot_pages_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ranking of the revised leaderboard, with the late request that caused it."""
    return revisions_of(requests(spark, base_dir))


def hot_pages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revised URL ranking as one printable leaderboard per window end."""
    return leaderboard_report(hot_pages_revised(spark, base_dir), "url", "views", PAGE_LABEL)


def late_requests_of(reqs: DataFrame, allowance=REVISED_ALLOWANCE) -> DataFrame:
    marked = _gets(with_arrival_watermark(reqs, "ts"))
    late = late_for_all_windows("ts", F.col("_prior_max_us"), PAGE_WINDOW, PAGE_SLIDE, allowance)
    return marked.where(late).select("seq", "ip", "user_id", "ts", "url")


def late_page_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """GET requests too late for every window they belong to (the side output of the revised leaderboard)."""
    return late_requests_of(requests(spark, base_dir))


INGEST_ACCESS_LOG_SQL = r"""
WITH s AS (SELECT seq, line, string_split(line, ' ') AS f FROM access_log),
p AS (SELECT *, CASE WHEN len(f) >= 7 AND regexp_matches(f[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                     THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts FROM s)
SELECT seq,
       CASE WHEN ts IS NOT NULL THEN f[1] END AS ip,
       CASE WHEN ts IS NOT NULL THEN f[2] END AS user_id,
       ts,
       CASE WHEN ts IS NOT NULL THEN f[6] END AS method,
       CASE WHEN ts IS NOT NULL THEN f[7] END AS url,
       ts IS NULL AS rejected,
       CASE WHEN ts IS NULL THEN line END AS line
FROM p
"""

_REQUESTS = f"SELECT seq, ip, user_id, ts, method, url FROM ({INGEST_ACCESS_LOG_SQL}) WHERE NOT rejected"

_MARKED = f"""SELECT *, epoch(ts)::BIGINT AS t,
       max(epoch(ts)::BIGINT) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
FROM ({_REQUESTS})"""


def _counts_sql(allowance_s: int | None) -> str:
    lo = "t // 5 + 1" if allowance_s is None else f"greatest(t // 5 + 1, coalesce((m - {allowance_s}) // 5 + 1, 0))"
    return f"""
WITH g AS (SELECT * FROM ({_MARKED}) WHERE method = 'GET'),
w AS (SELECT url, unnest(generate_series({lo}, (t + 600) // 5)) AS w FROM g)
SELECT make_timestamp(w * 5 * 1000000) AS window_end, url, count(*) AS views FROM w GROUP BY w, url
"""


URL_VIEW_COUNTS_SQL = _counts_sql(None)
URL_VIEW_COUNTS_WITH_LATENESS_SQL = _counts_sql(61)


def _top3_sql(counts_sql: str) -> str:
    return f"""
WITH c AS ({counts_sql}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, url) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, views FROM r WHERE rank <= 3
"""


HOT_PAGES_FINAL_SQL = _top3_sql(_counts_sql(60))
HOT_PAGES_REVISED_SQL = _top3_sql(_counts_sql(61))

HOT_PAGES_REPORT_SQL = f"""
WITH r AS ({HOT_PAGES_REVISED_SQL})
SELECT window_end,
       '窗口结束时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || rank || ':页面url = ' || url || chr(9) || '热门度 = ' || views || chr(10), '' ORDER BY rank)
       || repeat('=', 24) || chr(10) || chr(10) AS report
FROM r GROUP BY window_end
"""

LATE_PAGE_REQUESTS_SQL = f"""
SELECT seq, ip, user_id, ts, url FROM ({_MARKED})
WHERE method = 'GET' AND m IS NOT NULL AND m - 61 >= (t // 5) * 5 + 600
"""
