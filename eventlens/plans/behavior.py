"""Shopper behaviour jobs: hot items, hourly page views and unique visitors.

A view is a ``user_behavior`` row whose behaviour is exactly ``pv``. Times are epoch seconds, UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, floor_div, local_day, seconds_to_ts, ts_micros
from eventlens.operators.filters import keep_events
from eventlens.operators.ranking import ITEM_LABEL, leaderboard_report, top_n
from eventlens.operators.visitors import (approx_unique_visitors, bitmap_unique_visitors, running_bitmap_visitors,
                                          unique_visitors)
from eventlens.operators.windows import sliding_counts, tumbling_counts
from eventlens.sources.tables import read_table

HOT_ITEMS_N = 5
RELATED_ITEMS_N = 5
TASK_PAIRS = 1_000_000  # pairs of items that one task makes or counts
ITEM_WINDOW, ITEM_SLIDE = "1 hour", "5 minutes"
HOUR = "1 hour"


def views(behavior: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly 'pv', with event time ``ts``."""
    return keep_events(behavior, "behavior", "pv").withColumn("ts", seconds_to_ts("epoch_s"))


def item_view_counts_of(behavior: DataFrame, size=ITEM_WINDOW, slide=ITEM_SLIDE) -> DataFrame:
    """Views per (sliding window, item); views without an item are left out."""
    item_views = views(behavior).where(F.col("item_id").isNotNull())
    counts = sliding_counts(item_views, "ts", size, slide, keys=["item_id"], count_col="views", with_start=True)
    return counts


def hot_items_of(behavior: DataFrame, n: int = HOT_ITEMS_N, size=ITEM_WINDOW, slide=ITEM_SLIDE) -> DataFrame:
    """Top ``n`` items per window end by views, ties by item id."""
    counts = item_view_counts_of(behavior, size, slide).drop("window_start")
    ranked = top_n(counts, n, "window_end", [F.desc("views"), F.asc("item_id")])
    return ranked.select("window_end", "rank", "item_id", "views")


def item_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of every item in every sliding 1 h window advancing every 5 minutes."""
    return item_view_counts_of(read_table(spark, base_dir, "user_behavior"))


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 viewed items per sliding 1 h window advancing every 5 minutes."""
    return hot_items_of(read_table(spark, base_dir, "user_behavior"))


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hot-items ranking as one printable leaderboard per window end."""
    return leaderboard_report(hot_items(spark, base_dir), "item_id", "views", ITEM_LABEL)


def hot_items_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 viewed items of each category per sliding 1 h window advancing every 5 minutes.

    The category is the one on the view's own row; views without an item or a category are left out.
    """
    rows = views(read_table(spark, base_dir, "user_behavior")).where("item_id IS NOT NULL AND category_id IS NOT NULL")
    counts = sliding_counts(rows, "ts", ITEM_WINDOW, ITEM_SLIDE, keys=["category_id", "item_id"], count_col="views")
    ranked = top_n(counts, HOT_ITEMS_N, ["window_end", "category_id"], [F.desc("views"), F.asc("item_id")])
    return ranked.select("window_end", "category_id", "rank", "item_id", "views")


def related_items_of(behavior: DataFrame, n: int = RELATED_ITEMS_N, block: int = 256, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """For each item, the ``n`` items most often viewed in the same visit, a visit being one shopper's local day.

    Items of a visit are dealt into blocks of about ``block``, and every two blocks meet on their own. So a shopper who views
    very many items is spread over tasks, as a number of pairs that no visit can exceed. Pairs are counted once for both of
    their items. They are far more than the rows they come from, so the number of tasks follows the number of pairs, about
    ``task_pairs`` each. Columns: item_id, rank, related_item_id, visits.
    """
    visit = ["user_id", "_day"]
    seen = views(behavior).where("item_id IS NOT NULL").select("user_id", local_day(F.col("epoch_s")).alias("_day"), "item_id").distinct()
    sizes = seen.groupBy(*visit).agg(F.ceil(F.count(F.lit(1)) / block).cast("long").alias("_blocks"), F.count(F.lit(1)).alias("_n"))
    dealt = seen.join(sizes.where("_n > 1"), visit).withColumn("_own", F.pmod(F.xxhash64("item_id"), "_blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    left = dealt.select(*visit, F.col("_own").alias("_row"), others.alias("_column"), "item_id")
    right = dealt.select(*visit, others.alias("_row"), F.col("_own").alias("_column"), F.col("item_id").alias("related_item_id"))
    total = sizes.agg(F.sum(F.col("_n").cast("double") * (F.col("_n") - 1) / 2)).first()[0] or 0
    tasks, meeting, pair = int(total // task_pairs) + 1, [*visit, "_row", "_column"], ["item_id", "related_item_id"]
    pairs = left.repartition(tasks, *meeting).join(right.repartition(tasks, *meeting), meeting).where("item_id < related_item_id")
    counted = pairs.select(*pair).repartition(tasks, *pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("visits"))
    both = counted.select("visits", F.inline(F.array(
        F.struct("item_id", "related_item_id"), F.struct(F.col("related_item_id").alias("item_id"), F.col("item_id").alias("related_item_id")))))
    return top_n(both, n, "item_id", [F.desc("visits"), F.asc("related_item_id")]).select("item_id", "rank", "related_item_id", "visits")


def related_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 items most often viewed together with each item: an 'also viewed' list."""
    return related_items_of(read_table(spark, base_dir, "user_behavior"))


def hourly_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per tumbling hour over all shoppers and items."""
    return tumbling_counts(views(read_table(spark, base_dir, "user_behavior")), "ts", HOUR, count_col="views")


def salted_page_views_of(behavior: DataFrame, size=HOUR, salts: int = 64) -> DataFrame:
    """Hourly views in two stages: count per (hour, salt), then sum per hour.

    The salt is a hash of the arrival position, so one hot item or shopper is spread over ``salts``
    groups in the first stage; the result equals the one-stage count for any input.
    """
    size_us = duration_us(size)
    staged = views(behavior).select((floor_div(ts_micros("ts"), size_us) + 1).alias("_w"),
                                    F.pmod(F.xxhash64("seq", "user_id", "item_id"), F.lit(salts)).alias("_salt"))
    partial = staged.groupBy("_w", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    total = partial.groupBy("_w").agg(F.sum("_n").alias("views"))
    return total.select(F.timestamp_micros(F.col("_w") * F.lit(size_us)).alias("window_end"), "views")


def salted_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly views, computed so that no hot key can load one worker; equals hourly_page_views."""
    return salted_page_views_of(read_table(spark, base_dir, "user_behavior"))


def hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct viewers per tumbling hour."""
    return unique_visitors(views(read_table(spark, base_dir, "user_behavior")), "ts", "user_id", HOUR)


def unique_visitors_bitmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct 29-bit one-hash offsets of viewers per hour (collisions undercount)."""
    return bitmap_unique_visitors(views(read_table(spark, base_dir, "user_behavior")), "ts", "user_id", HOUR)


def running_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bitmap visitor count of the hour as it stands after each view, in (time, seq) order."""
    v = views(read_table(spark, base_dir, "user_behavior"))
    return running_bitmap_visitors(v, "ts", "user_id", "seq", HOUR, keep=("seq", "ts", "user_id"))


def unique_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct viewers per hour, within a few percent."""
    return approx_unique_visitors(views(read_table(spark, base_dir, "user_behavior")), "ts", "user_id", HOUR)


_VIEWS = "SELECT * FROM user_behavior WHERE behavior = 'pv'"

ITEM_VIEW_COUNTS_SQL = f"""
WITH v AS ({_VIEWS} AND item_id IS NOT NULL),
w AS (SELECT item_id, unnest(generate_series(epoch_s // 300 + 1, (epoch_s + 3600) // 300)) AS w FROM v)
SELECT make_timestamp((w * 300 - 3600) * 1000000) AS window_start, make_timestamp(w * 300 * 1000000) AS window_end,
       item_id, count(*) AS views
FROM w GROUP BY w, item_id
"""

HOT_ITEMS_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_SQL}),
r AS (SELECT window_end, item_id, views,
             row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, views FROM r WHERE rank <= 5
"""

HOT_ITEMS_BY_CATEGORY_SQL = f"""
WITH v AS ({_VIEWS} AND item_id IS NOT NULL AND category_id IS NOT NULL),
w AS (SELECT category_id, item_id, unnest(generate_series(epoch_s // 300 + 1, (epoch_s + 3600) // 300)) AS w FROM v),
c AS (SELECT w, category_id, item_id, count(*) AS views FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY w, category_id ORDER BY views DESC, item_id) AS rank FROM c)
SELECT make_timestamp(w * 300 * 1000000) AS window_end, category_id, CAST(rank AS INTEGER) AS rank, item_id, views
FROM r WHERE rank <= 5
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH r AS ({HOT_ITEMS_SQL})
SELECT window_end,
       '窗口结束时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || rank || ':商品ID = ' || item_id || chr(9) || '热门度 = ' || views || chr(10), '' ORDER BY rank)
       || repeat('=', 24) || chr(10) || chr(10) AS report
FROM r GROUP BY window_end
"""

HOURLY_PAGE_VIEWS_SQL = f"""
SELECT make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS views
FROM ({_VIEWS}) GROUP BY 1
"""

HOURLY_UNIQUE_VISITORS_SQL = f"""
SELECT make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end, count(DISTINCT user_id) AS visitors
FROM ({_VIEWS}) GROUP BY 1
"""

_OFFSET = ("list_reduce(list_prepend(CAST(0 AS BIGINT), [CAST(ascii(c) AS BIGINT) FOR c IN string_split(CAST(user_id AS VARCHAR), '')]),"
           " lambda h, c: (h * 61 + c) % 536870912)")

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end, count(DISTINCT {_OFFSET}) AS visitors
FROM ({_VIEWS}) GROUP BY 1
"""

RUNNING_UNIQUE_VISITORS_SQL = f"""
WITH v AS (SELECT seq, user_id, epoch_s, epoch_s // 3600 + 1 AS w, {_OFFSET} AS off FROM ({_VIEWS})),
m AS (SELECT *, row_number() OVER (PARTITION BY w, off ORDER BY epoch_s, seq) = 1 AS first_seen FROM v)
SELECT make_timestamp(w * 3600 * 1000000) AS window_end, seq, make_timestamp(epoch_s * 1000000) AS ts, user_id,
       count(*) FILTER (WHERE first_seen) OVER (PARTITION BY w ORDER BY epoch_s, seq
                                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visitors
FROM m
"""

RELATED_ITEMS_SQL = """
WITH v AS (SELECT DISTINCT user_id, (epoch_s + 28800) // 86400 AS day, item_id FROM user_behavior
           WHERE behavior = 'pv' AND item_id IS NOT NULL),
p AS (SELECT a.item_id, b.item_id AS related_item_id, count(*) AS visits FROM v a JOIN v b
      ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY visits DESC, related_item_id) AS rank FROM p)
SELECT item_id, CAST(rank AS INTEGER) AS rank, related_item_id, visits FROM r WHERE rank <= 5
"""
