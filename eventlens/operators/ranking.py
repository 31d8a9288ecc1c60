"""Top-N leaderboards per window and their printable text layout."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_text

# Text of the leaderboard layout: header "window end time:", the label for items ("item id") and for
# pages ("page url"), and the "popularity" term before each count.
REPORT_HEADER = "窗口结束时间："
ITEM_LABEL = "商品ID"
PAGE_LABEL = "页面url"
POPULARITY = "热门度"
REPORT_RULE = "=" * 24


def top_n(counts: DataFrame, n: int, by: str | Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..n per group, by ``order``; the order must be total so ranks are deterministic.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the shuffle, so each task sends
    at most n rows per group however many keys a group holds.
    """
    by = [by] if isinstance(by, str) else list(by)
    ranked = counts.withColumn(rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= n)


def ranking_revisions(first: DataFrame, changes: DataFrame, n: int) -> DataFrame:
    """Every ranking of a window: the first one, and a new one after each change that alters it.

    first: the top ``n`` at first, as window_end, rank, key and views. changes: window_end, seq, key and its views after the
    change; views only grow. Returns window_end, revision (0 is the first), seq (null for the first), rank, key and views;
    equal views rank by key.

    As views only grow, a key outside the top can only enter it by its own change. So ``n`` keys are all that is kept while
    the changes of a window pass by in order.
    """
    spark_type = dict(first.dtypes)["key"]
    start = F.lit(None).cast("long").alias("seq")
    begun = first.join(changes.select("window_end").distinct(), "window_end", "left_semi").select("window_end", start, "key", "views")
    ordered = (begun.unionByName(changes.select("window_end", "seq", "key", "views")).repartition("window_end")
               .sortWithinPartitions("window_end", F.asc_nulls_first("seq")))

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        window, revision, top = None, 0, {}
        for batch in batches:
            out = []
            for end, seq, key, views in zip(batch["window_end"], batch["seq"], batch["key"], batch["views"], strict=True):
                if end != window:
                    window, revision, top = end, 0, {}
                top[key] = views
                ranked = sorted(top.items(), key=lambda entry: (-entry[1], entry[0].encode() if isinstance(entry[0], str) else entry[0]))[:n]
                top = dict(ranked)
                if not pd.isna(seq) and key in top:
                    revision += 1
                    out += [(end, revision, seq, i + 1, *entry) for i, entry in enumerate(ranked)]
            yield pd.DataFrame(out, columns=["window_end", "revision", "seq", "rank", "key", "views"])

    later = ordered.mapInPandas(follow, f"window_end timestamp, revision int, seq long, rank int, key {spark_type}, views long")
    return first.select("window_end", F.lit(0).alias("revision"), start, "rank", "key", "views").unionByName(later)


def leaderboard_report(ranked: DataFrame, key: str, count: str, label: str, window_end: str = "window_end",
                       rank_col: str = "rank") -> DataFrame:
    """One text block per window end: a header with the end time, one ``NO<rank>:`` line per entry, a rule.

    A group holds at most N ranked rows, so collecting it is bounded.
    """
    entry = F.format_string(f"NO%d:{label} = %s\t{POPULARITY} = %d\n", F.col(rank_col), F.col(key).cast("string"),
                            F.col(count))
    grouped = ranked.groupBy(window_end).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), entry.alias("line")))).alias("_lines"))
    body = F.array_join(F.transform("_lines", lambda x: x["line"]), "")
    header = F.concat(F.lit(REPORT_HEADER), utc_text(F.col(window_end), "yyyy-MM-dd HH:mm:ss.S"), F.lit("\n"))
    return grouped.select(window_end, F.concat(header, body, F.lit(REPORT_RULE + "\n\n")).alias("report"))
