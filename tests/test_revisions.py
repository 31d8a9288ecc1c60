"""The history of URL rankings against a request-by-request replay. All requests are made up for the test."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from eventlens.plans import traffic
from eventlens.session import fresh_work_dir
from eventlens.streaming.jobs import AccessLogStream

T0 = 1_748_822_400


def made_up_requests(n=600):
    choose, t, rows = random.Random(4), 0, []
    for seq in range(n):
        t += choose.choice([0, 1, 2, 9])
        behind = choose.choice([0] * 9 + [3, 20, 55, 62, 400, 900])
        rows.append((seq, max(t - behind, 0), choose.choice(["GET"] * 9 + ["POST"]), choose.choice("aaabbbccdefghé")))
    return rows


def replay(rows):
    """Rankings as (window end, revision, seq, ((url, views), ...)), from one request after the other."""
    counts, high, closed, revision, found = defaultdict(Counter), None, set(), Counter(), []

    def ranking(end):
        return tuple(sorted(counts[end].items(), key=lambda e: (-e[1], e[0].encode()))[:3])

    def close(ends):
        for end in ends:
            closed.add(end)
            if counts[end]:
                found.append((end, 0, None, ranking(end)))

    for seq, t, method, url in rows:
        for end in range(t // 5 * 5 + 5, t + 601, 5) if method == "GET" else ():
            if end % 5 == 0 and (high is None or end > high - 61):
                before = ranking(end)
                counts[end][url] += 1
                if high is not None and end <= high - 1 and ranking(end) != before:
                    revision[end] += 1
                    found.append((end, revision[end], seq, ranking(end)))
        high = t if high is None else max(high, t)
        close([end for end in list(counts) if end <= high - 1 and end not in closed])
    close([end for end in list(counts) if end not in closed])
    return sorted(found, key=str)


def history(frame):
    rankings = defaultdict(dict)
    for r in frame.collect():
        end = int(r.window_end.replace(tzinfo=timezone.utc).timestamp()) - T0
        rankings[end, r.revision, r.seq][r.rank] = (r.url, r.views)
    return sorted(((*key, tuple(top[i] for i in sorted(top))) for key, top in rankings.items()), key=str)


def test_history_matches_replay(spark):
    rows = made_up_requests()
    reqs = spark.createDataFrame([(s, "ip", "-", t + T0, m, u) for s, t, m, u in rows], "seq long, ip string, user_id string, t long, method string, url string")
    got = history(traffic.revisions_of(reqs.withColumn("ts", F.timestamp_seconds("t")).drop("t").repartition(5)))
    assert any(revision > 1 for _, revision, _, _ in got)
    assert got == replay(rows)


def test_last_revision_is_the_final_ranking(spark, sf_dir):
    revisions = traffic.hot_pages_revisions(spark, sf_dir)
    last = revisions.groupBy("window_end").agg(F.max("revision").alias("revision"))
    last = revisions.join(last, ["window_end", "revision"]).select("window_end", "rank", "url", "views")
    final = traffic.hot_pages_revised(spark, sf_dir)
    assert last.exceptAll(final).isEmpty() and final.exceptAll(last).isEmpty()


def test_history_does_not_depend_on_batches(spark):
    rows, histories = made_up_requests(300), []
    for files in (1, 6):
        work = fresh_work_dir(spark, "revisions")
        for i in range(files):
            lines = [(s, f"10.0.0.1 - - {datetime.fromtimestamp(t + T0, timezone.utc):%d/%m/%Y:%H:%M:%S} +0000 {m} {u}")
                     for s, t, m, u in rows[i * len(rows) // files : (i + 1) * len(rows) // files]]
            spark.createDataFrame(lines, "seq long, line string").coalesce(1).write.mode("append").parquet(f"{work}/landing")
        job = AccessLogStream(spark, f"{work}/job", f"{work}/landing")
        job.run()
        histories.append(history(job.revision_history()))
    assert histories[0] == histories[1] == replay(rows)
