"""Stream jobs: each one drains landing folders through ``foreachBatch`` and keeps its results in
exactly-once tables under a work folder of its own.

Lateness follows arrival order. A row's watermark is the highest event time among rows that arrived
before it: earlier micro-batches (kept as one high-water value per batch) or lower seq in its own
batch. Rows are therefore dropped or counted exactly as in the batch jobs, however the input is split
into micro-batches. A window or an alert is emitted once no future row can change it. Future rows all
have time >= the current high water minus the allowance, so everything older than that is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.time import duration_us, floor_div, local_day, millis_to_ts, seconds_to_ts, ts_micros
from eventlens.operators.clicks import CAP_MESSAGE
from eventlens.operators.lateness import first_open_window, is_late_row, late_for_all_windows
from eventlens.operators.logins import fail_bursts, fail_pairs_by_arrival, fail_pairs_by_event_time
from eventlens.operators.orders import match_create_to_pay, STATUS_MESSAGES
from eventlens.operators.payments import interval_join, payments_of, receipts_of, reconcile
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import sliding_counts, window_range
from eventlens.plans.traffic import revisions_of
from eventlens.sources.access_log import parse_access_log
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.runner import run_batches, source, tagged_union, with_prior_max
from eventlens.streaming.state import BatchTable, HighWater

#: Partial counts that one task sums.
ROWS_PER_TASK = 1 << 19


class StreamJob:
    """Base: a work folder, named exactly-once tables, the high-water state and the run loop."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark, self.work = spark, work_dir.rstrip("/")
        self.high_water = HighWater(spark, f"{self.work}/state/high_water")

    def table(self, name: str, schema: T.StructType) -> BatchTable:
        return BatchTable(self.spark, f"{self.work}/{name}", schema)

    def stream(self) -> DataFrame:
        raise NotImplementedError

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self, available_now: bool = True):
        return run_batches(self.stream(), self.handle, f"{self.work}/checkpoint", available_now)

    def horizon_us(self, upto: int, allowance_us: int) -> int | None:
        hw = self.high_water.before(upto + 1)
        return None if hw is None else hw - allowance_us


class WindowCountsStream(StreamJob):
    """Counts per key and window, maintained as one slice of partial counts per micro-batch.

    A row counts in a window only while the window is open (end > watermark - lateness); partial
    counts from all batches sum to the final count.
    """

    def __init__(self, spark, work_dir, folder, table, time_col, keys, size, slide, lateness="0 seconds",
                 keep=None, count_col="count", with_start=False, distinct=None, files_per_batch=1):
        super().__init__(spark, work_dir)
        self.folder, self.table_name, self.keys = folder, table, list(keys)
        self.size, self.slide, self.lateness = size, slide, lateness
        self.time_col, self.keep, self.count_col = time_col, keep, count_col
        self.with_start, self.distinct, self.files = with_start, distinct, files_per_batch
        bounds = ([T.StructField("window_start", T.TimestampType())] if with_start else []) + [
            T.StructField("window_end", T.TimestampType())]
        key_fields = [SCHEMAS[table][k] for k in self.keys]
        if distinct:
            self.partials = self.table("partials", T.StructType(bounds + key_fields + [SCHEMAS[table][distinct]]))
        else:
            self.partials = self.table("partials", T.StructType(bounds + key_fields + [T.StructField(count_col, T.LongType())]))

    def stream(self):
        return source(self.spark, self.folder, self.table_name, self.files)

    def _ts(self):
        return millis_to_ts(self.time_col) if self.time_col == "epoch_ms" else seconds_to_ts(self.time_col)

    def counted(self, batch: DataFrame, batch_id: int) -> DataFrame:
        timed = batch.withColumn("ts", self._ts()).withColumn("_t", ts_micros("ts"))
        marked = with_prior_max(timed, self.high_water.before(batch_id), "_t")
        self.high_water.record(timed, "_t", batch_id)
        rows = self.keep(marked) if self.keep else marked
        return rows, first_open_window(F.col("_prior_max_us"), self.slide, self.lateness)

    def handle(self, batch, batch_id):
        rows, first = self.counted(batch, batch_id)
        if self.distinct:
            size_us, slide_us = duration_us(self.size), duration_us(self.slide)
            lo, hi = window_range(F.col("_t"), size_us, slide_us)
            lo = F.greatest(lo, first)
            pairs = (rows.select(*self.keys, self.distinct, lo.alias("_lo"), hi.alias("_hi"))
                     .where(F.col("_lo") <= F.col("_hi"))
                     .select(*self.keys, self.distinct, F.explode(F.sequence("_lo", "_hi")).alias("_w")).distinct())
            part = pairs.select(F.timestamp_micros(F.col("_w") * slide_us).alias("window_end"), *self.keys, self.distinct)
        else:
            part = sliding_counts(rows, "ts", self.size, self.slide, keys=self.keys, count_col=self.count_col,
                                  with_start=self.with_start, first_window=first)
        self.partials.write(part, batch_id)

    def result(self) -> DataFrame:
        bounds = (["window_start"] if self.with_start else []) + ["window_end"]
        rows = self.partials.read()
        if self.distinct:
            return rows.groupBy(*bounds, *self.keys).agg(F.count_distinct(self.distinct).alias(self.count_col))
        return rows.groupBy(*bounds, *self.keys).agg(F.sum(self.count_col).alias(self.count_col))


class HotItemsStream(WindowCountsStream):
    """Top-N items per sliding window; each window's ranking is emitted once, when it can no longer change."""

    def __init__(self, spark, work_dir, folder, n=5, lateness="0 seconds", files_per_batch=1):
        super().__init__(spark, work_dir, folder, "user_behavior", "epoch_s", ["item_id"], "1 hour", "5 minutes",
                         lateness, keep=lambda df: df.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull()),
                         count_col="views", files_per_batch=files_per_batch)
        self.n = n
        self.rankings = self.table("rankings", T.StructType([
            T.StructField("window_end", T.TimestampType()), T.StructField("rank", T.IntegerType()),
            T.StructField("item_id", T.LongType()), T.StructField("views", T.LongType())]))

    def _rank(self, counts: DataFrame) -> DataFrame:
        return top_n(counts, self.n, "window_end", [F.desc("views"), F.asc("item_id")]).select(
            "window_end", "rank", "item_id", "views")

    def handle(self, batch, batch_id):
        super().handle(batch, batch_id)
        allow = duration_us(self.lateness)
        old, new = self.horizon_us(batch_id - 1, allow), self.horizon_us(batch_id, allow)
        if new is None:
            return
        ends = F.unix_micros("window_end")
        closing = ends <= new if old is None else (ends > old) & (ends <= new)
        counts = self.partials.read(batch_id).where(closing).groupBy("window_end", "item_id").agg(
            F.sum("views").alias("views"))
        self.rankings.write(self._rank(counts), batch_id)

    def result(self) -> DataFrame:
        """Emitted rankings, plus the windows still open when the input ended, ranked as they stand."""
        emitted = self.rankings.read().drop("batch")
        still_open = super().result().join(emitted.select("window_end").distinct(), "window_end", "left_anti")
        return emitted.unionByName(self._rank(still_open))


class UniqueVisitorsStore(StreamJob):
    """The bitmap visitor count per hour, upserted into a keyed store after every micro-batch.

    Spark's own state holds the offsets seen in each hour and the hours' counts. So a batch only costs its own views, and
    gives the new count of the hours that it changed. Late views count for ever, so hours are never dropped from the state;
    for many shoppers, keep it on disk by Spark's RocksDB state store.
    """

    def __init__(self, spark, work_dir, folder, bits=29, files_per_batch=1):
        super().__init__(spark, work_dir)
        self.folder, self.bits, self.files = folder, bits, files_per_batch
        self.store = self.table("store", T.StructType([
            T.StructField("window_end", T.TimestampType()), T.StructField("visitors", T.LongType())]))

    def stream(self):
        hour = duration_us("1 hour") // 1_000_000
        seen = source(self.spark, self.folder, "user_behavior", self.files).where(F.col("behavior") == "pv").select(
            F.timestamp_seconds((floor_div(F.col("epoch_s"), hour) + 1) * hour).alias("window_end"),
            bitmap_offset(F.col("user_id"), self.bits).alias("_offset")).dropDuplicates()
        return seen.groupBy("window_end").agg(F.count(F.lit(1)).alias("visitors"))

    def run(self, available_now: bool = True):
        return run_batches(self.stream(), self.handle, f"{self.work}/checkpoint", available_now, output_mode="update")

    def handle(self, batch, batch_id):
        self.store.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.store.latest(["window_end"]).drop("batch")


ACCESS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ip", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("method", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("rejected", T.BooleanType()), T.StructField("line", T.StringType())])
LATE_SCHEMA = T.StructType([ACCESS_SCHEMA[c] for c in ("seq", "ip", "user_id", "ts", "url")])


class AccessLogStream(StreamJob):
    """Parses log lines as they land; optionally also keeps the URL leaderboard and its late side output.

    Outputs: ``requests`` (accepted), ``quarantine`` (rejected lines), ``late`` (GETs too late for every
    window), ``partials`` (per-batch GET counts per URL and window, late-aware) and ``revisions`` (every
    published top-N ranking, with the batch that published it).
    """

    WINDOW, SLIDE, DELAY, ALLOWANCE = "10 minutes", "5 seconds", "1 second", "61 seconds"

    def __init__(self, spark, work_dir, folder, leaderboard=True, n=3, files_per_batch=1):
        super().__init__(spark, work_dir)
        self.folder, self.leaderboard, self.n, self.files = folder, leaderboard, n, files_per_batch
        self.requests = self.table("requests", ACCESS_SCHEMA)
        self.quarantine = self.table("quarantine", ACCESS_SCHEMA)
        self.late = self.table("late", LATE_SCHEMA)
        self.partials = self.table("partials", T.StructType([
            T.StructField("window_end", T.TimestampType()), T.StructField("url", T.StringType()),
            T.StructField("views", T.LongType())]))
        self.revisions = self.table("revisions", T.StructType([
            T.StructField("window_end", T.TimestampType()), T.StructField("rank", T.IntegerType()),
            T.StructField("url", T.StringType()), T.StructField("views", T.LongType())]))

    def stream(self):
        return source(self.spark, self.folder, "access_log", self.files)

    def _rank(self, counts):
        return top_n(counts, self.n, "window_end", [F.desc("views"), F.asc("url")]).select("window_end", "rank", "url", "views")

    def handle(self, batch, batch_id):
        parsed = parse_access_log(batch)
        self.requests.write(parsed.where(~F.col("rejected")), batch_id)
        self.quarantine.write(parsed.where(F.col("rejected")), batch_id)
        if not self.leaderboard:
            return
        accepted = parsed.where(~F.col("rejected")).withColumn("_t", ts_micros("ts"))
        marked = with_prior_max(accepted, self.high_water.before(batch_id), "_t")
        self.high_water.record(accepted, "_t", batch_id)
        gets = marked.where(F.col("method") == "GET")
        late = late_for_all_windows("ts", F.col("_prior_max_us"), self.WINDOW, self.SLIDE, self.ALLOWANCE)
        self.late.write(gets.where(late).select("seq", "ip", "user_id", "ts", "url"), batch_id)
        first = first_open_window(F.col("_prior_max_us"), self.SLIDE, self.ALLOWANCE)
        part = sliding_counts(gets, "ts", self.WINDOW, self.SLIDE, keys=["url"], count_col="views", first_window=first)
        self.partials.write(part, batch_id)
        # Publish windows that fired in this batch, and fired windows whose counts this batch changed.
        delay = duration_us(self.DELAY)
        old, new = self.horizon_us(batch_id - 1, delay), self.horizon_us(batch_id, delay)
        if new is None:
            return
        ends = F.unix_micros("window_end")
        fired_now = ends <= new if old is None else (ends > old) & (ends <= new)
        changed = self.partials.read(batch_id).where(F.col("batch") == batch_id).where(ends <= new).select("window_end")
        newly = self.partials.read(batch_id).where(fired_now).select("window_end")
        touched = changed.union(newly).distinct()
        self.revisions.write(self._rank(self._counts(batch_id, touched)), batch_id)

    def _counts(self, upto: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """GETs per URL and window, of the windows in ``among`` when given.

        Partial counts compress so well that a small file holds millions, so their number sets the number of tasks.
        """
        rows = self.partials.read(upto)
        tasks = rows.count() // ROWS_PER_TASK + 1
        rows = rows if among is None else rows.join(among, "window_end", "left_semi")
        return rows.repartition(tasks, "window_end", "url").groupBy("window_end", "url").agg(F.sum("views").alias("views"))

    def parsed(self) -> DataFrame:
        return self.requests.read().unionByName(self.quarantine.read()).drop("batch")

    def final_counts(self) -> DataFrame:
        return self._counts()

    def final_rankings(self) -> DataFrame:
        """The last ranking of every window: final counts ranked (equal to the last revision once closed)."""
        return self._rank(self.final_counts())

    def revision_history(self) -> DataFrame:
        """Every ranking after every late request that altered one, however the log was cut into batches."""
        return revisions_of(self.requests.read().drop("batch"))


ORDER_STATE = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("_c", T.LongType()),
                            T.StructField("_p", T.LongType())])


class OrderStatusStream(StreamJob):
    """Per-order first create and first pay, kept as versions of the touched orders; status derived on read."""

    def __init__(self, spark, work_dir, folder, within="15 minutes", files_per_batch=1):
        super().__init__(spark, work_dir)
        self.folder, self.limit, self.files = folder, duration_us(within) // 1_000_000, files_per_batch
        self.state = self.table("status", ORDER_STATE)

    def stream(self):
        return source(self.spark, self.folder, "order_events", self.files)

    def handle(self, batch, batch_id):
        firsts = (batch.where(F.col("event_type").isin("create", "pay")).groupBy("order_id")
                  .agg(F.min(F.when(F.col("event_type") == "create", F.col("epoch_s"))).alias("_c"),
                       F.min(F.when(F.col("event_type") == "pay", F.col("epoch_s"))).alias("_p")))
        old = self.state.latest(["order_id"], batch_id - 1, among=firsts.select("order_id")).drop("batch")
        merged = firsts.unionByName(old).groupBy("order_id").agg(F.min("_c").alias("_c"), F.min("_p").alias("_p"))
        self.state.write(merged, batch_id)

    def result(self) -> DataFrame:
        rows = self.state.latest(["order_id"]).drop("batch")
        status = (F.when(F.col("_c").isNull(), F.lit("pay_without_create")).when(F.col("_p").isNull(), F.lit("timeout"))
                  .when(F.col("_p") < F.col("_c") + self.limit, F.lit("paid")).otherwise(F.lit("paid_late")))
        message = F.create_map(*[F.lit(x) for kv in STATUS_MESSAGES.items() for x in kv])[status]
        return rows.select("order_id", F.timestamp_seconds("_c").alias("create_time"),
                           F.timestamp_seconds("_p").alias("pay_time"), status.alias("status"), message.alias("message"))


EVENT_SCHEMA = T.StructType([
    T.StructField("tx_id", T.StringType()), T.StructField("order_id", T.LongType()), T.StructField("pay_s", T.LongType()),
    T.StructField("pay_seq", T.LongType()), T.StructField("receipt_s", T.LongType()),
    T.StructField("receipt_seq", T.LongType()), T.StructField("pay_channel", T.StringType()),
    T.StructField("_src", T.IntegerType())])
RECON_SCHEMA = T.StructType([
    T.StructField("tx_id", T.StringType()), T.StructField("order_id", T.LongType()),
    T.StructField("pay_time", T.TimestampType()), T.StructField("pay_seq", T.LongType()),
    T.StructField("receipt_time", T.TimestampType()), T.StructField("receipt_seq", T.LongType()),
    T.StructField("pay_channel", T.StringType()), T.StructField("status", T.StringType())])


class ReconciliationStream(StreamJob):
    """Payments and receipts from two streams, reconciled per tx_id.

    Each batch appends its events to a history and re-runs the reconciliation for the tx_ids it
    touched, writing their rows as a new version; a tx_id's newest version is its current result, so a
    late event corrects the rows of its own tx_id only.
    """

    def __init__(self, spark, work_dir, orders_folder, receipts_folder, pay_wait="5 seconds", receipt_wait="3 seconds",
                 files_per_batch=1):
        super().__init__(spark, work_dir)
        self.orders_folder, self.receipts_folder, self.files = orders_folder, receipts_folder, files_per_batch
        self.pay_wait, self.receipt_wait = pay_wait, receipt_wait
        self.history = self.table("events", EVENT_SCHEMA)
        self.versions = self.table("reconciliation", RECON_SCHEMA)

    def stream(self):
        pays = payments_of(source(self.spark, self.orders_folder, "order_events", self.files))
        receipts = receipts_of(source(self.spark, self.receipts_folder, "receipts", self.files))
        return tagged_union(pays, receipts)

    def handle(self, batch, batch_id):
        self.history.write(batch, batch_id)
        touched = batch.select("tx_id").distinct()
        hist = self.history.read(batch_id).join(touched, "tx_id", "left_semi")
        pays = hist.where(F.col("_src") == 0).select("tx_id", "order_id", "pay_s", "pay_seq")
        recs = hist.where(F.col("_src") == 1).select("tx_id", "receipt_s", "receipt_seq", "pay_channel")
        self.versions.write(reconcile(pays, recs, self.pay_wait, self.receipt_wait), batch_id)

    def result(self) -> DataFrame:
        return self.versions.latest(["tx_id"]).drop("batch")

    def outputs(self) -> dict[str, DataFrame]:
        """The current matched pairs, unmatched payments and unmatched receipts, as three outputs."""
        current = self.result()
        return {status: current.where(F.col("status") == status)
                for status in ("matched", "unmatched_pay", "unmatched_receipt")}


class ClickCapStream(StreamJob):
    """The daily click cap and blacklist over a stream of ad clicks; no click is ever dropped for lateness.

    State per (user, ad, local day) is its first cap + 1 clicks in (time, seq) order: no later click can
    change the warning without displacing one of them, so the state stays bounded however many clicks a
    bot sends. A batch re-ranks its clicks against that state, and each group that holds a click number
    cap + 1 gets a (possibly corrected) warning version. Passing clicks are an append-only output, so they
    follow arrival: a click passes while fewer than ``cap`` clicks of its group have passed, and the
    passed count per group is kept as versions too.
    """

    KEYS = ["user_id", "ad_id", "day"]

    def __init__(self, spark, work_dir, folder, cap=100, tz_hours=8, files_per_batch=1):
        super().__init__(spark, work_dir)
        self.folder, self.cap, self.tz, self.files = folder, cap, tz_hours, files_per_batch
        self.state = self.table("state", T.StructType([
            T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType()),
            T.StructField("day", T.DateType()), T.StructField("epoch_s", T.LongType()), T.StructField("seq", T.LongType())]))
        self.capped = self.table("capped", SCHEMAS["ad_clicks"])
        self.passed = self.table("passed", T.StructType([
            T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType()),
            T.StructField("day", T.DateType()), T.StructField("n", T.LongType())]))
        self.warnings = self.table("warnings", T.StructType([
            T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType()), T.StructField("day", T.DateType()),
            T.StructField("warned_at", T.TimestampType()), T.StructField("message", T.StringType())]))

    def stream(self):
        return source(self.spark, self.folder, "ad_clicks", self.files)

    def handle(self, batch, batch_id):
        clicks = batch.withColumn("day", local_day(F.col("epoch_s"), self.tz)).withColumn("_new", F.lit(True))
        touched = clicks.select(*self.KEYS).distinct()
        old = self.state.latest(self.KEYS, batch_id - 1, among=touched).drop("batch").withColumn("_new", F.lit(False))
        combined = clicks.unionByName(old, allowMissingColumns=True)
        ranked = combined.withColumn("_n", F.row_number().over(
            Window.partitionBy(*self.KEYS).orderBy("epoch_s", "seq", F.desc("_new"))))
        ranked = ranked.where(F.col("_n") <= self.cap + 1)
        self.state.write(ranked.select(*self.KEYS, "epoch_s", "seq"), batch_id)
        before = self.passed.latest(self.KEYS, batch_id - 1, among=touched).drop("batch")
        arrival = Window.partitionBy(*self.KEYS).orderBy("seq")
        offered = (clicks.join(before, self.KEYS, "left")
                   .withColumn("_k", F.coalesce(F.col("n"), F.lit(0)) + F.row_number().over(arrival)))
        passing = offered.where(F.col("_k") <= self.cap)
        self.capped.write(passing.select(*SCHEMAS["ad_clicks"].fieldNames()), batch_id)
        self.passed.write(offered.groupBy(*self.KEYS).agg(F.least(F.max("_k"), F.lit(self.cap)).alias("n")), batch_id)
        self.warnings.write(ranked.where(F.col("_n") == self.cap + 1).select(
            *self.KEYS, F.timestamp_seconds("epoch_s").alias("warned_at"),
            F.lit(CAP_MESSAGE.format(cap=self.cap)).alias("message")), batch_id)

    def result(self) -> DataFrame:
        return self.warnings.latest(self.KEYS).drop("batch")

    def outputs(self) -> dict[str, DataFrame]:
        """Passing clicks (appended as they arrive) and the current warnings."""
        return {"capped": self.capped.read().drop("batch"), "warnings": self.result()}


LOGIN_EVENTS = T.StructType([SCHEMAS["logins"][c] for c in ("user_id", "event_type", "epoch_s", "seq")])
PAIR_ALERTS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("first_fail", T.TimestampType()),
    T.StructField("last_fail", T.TimestampType()), T.StructField("seq", T.LongType()), T.StructField("message", T.StringType())])


class LoginPairsByArrivalStream(StreamJob):
    """Arrival-order failure pairs; the state is each user's last arrived event."""

    def __init__(self, spark, work_dir, folder, within="2 seconds", files_per_batch=1):
        super().__init__(spark, work_dir)
        self.folder, self.within, self.files = folder, within, files_per_batch
        self.last = self.table("last_event", LOGIN_EVENTS)
        self.alerts = self.table("alerts", PAIR_ALERTS)

    def stream(self):
        return source(self.spark, self.folder, "logins", self.files)

    def handle(self, batch, batch_id):
        ev = batch.select("user_id", "event_type", "epoch_s", "seq")
        old = self.last.latest(["user_id"], batch_id - 1, among=ev.select("user_id").distinct()).drop("batch")
        combined = ev.unionByName(old)
        self.alerts.write(fail_pairs_by_arrival(combined, self.within), batch_id)
        newest = combined.groupBy("user_id").agg(F.max_by(F.struct("event_type", "epoch_s", "seq"), "seq").alias("e"))
        self.last.write(newest.select("user_id", "e.event_type", "e.epoch_s", "e.seq"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")


class _AcceptedHistory(StreamJob):
    """Keeps the rows that are not late (time >= earlier-arrived high water - allowance) as a history."""

    TABLE = "logins"
    COLUMNS = ("user_id", "event_type", "epoch_s", "seq")

    def __init__(self, spark, work_dir, folder, allowance, files_per_batch=1):
        super().__init__(spark, work_dir)
        self.folder, self.allowance, self.files = folder, allowance, files_per_batch
        self.history = self.table("accepted", T.StructType([SCHEMAS[self.TABLE][c] for c in self.COLUMNS]))

    def stream(self):
        return source(self.spark, self.folder, self.TABLE, self.files)

    def accept(self, batch, batch_id):
        timed = batch.withColumn("ts", F.timestamp_seconds("epoch_s")).withColumn("_t", ts_micros("ts"))
        marked = with_prior_max(timed, self.high_water.before(batch_id), "_t")
        self.high_water.record(timed, "_t", batch_id)
        self.history.write(marked.where(~is_late_row("ts", F.col("_prior_max_us"), self.allowance)), batch_id)
        allow = duration_us(self.allowance)
        return self.horizon_us(batch_id - 1, allow), self.horizon_us(batch_id, allow)


def _between(col_us, old, new):
    """old <= col < new, in microseconds; no lower bound when old is None."""
    cond = col_us < F.lit(new)
    return cond if old is None else cond & (col_us >= F.lit(old))


class LoginPairsByEventTimeStream(_AcceptedHistory):
    """Event-time failure pairs with an out-of-order allowance; a pair is emitted once its second
    failure is older than the horizon, when nothing can arrive between the two any more."""

    def __init__(self, spark, work_dir, folder, within="2 seconds", allowance="3 seconds", files_per_batch=1):
        super().__init__(spark, work_dir, folder, allowance, files_per_batch)
        self.within = within
        self.alerts = self.table("alerts", T.StructType([f for f in PAIR_ALERTS.fields if f.name != "seq"]))
        self.horizon_log = self.table("horizon", T.StructType([T.StructField("h", T.LongType())]))

    def _pairs_since(self, rows, old):
        if old is not None:
            rows = rows.where(F.col("epoch_s") * 1_000_000 >= F.lit(old - duration_us(self.within)))
        return fail_pairs_by_event_time(rows, self.within)

    def handle(self, batch, batch_id):
        old, new = self.accept(batch, batch_id)
        if new is None:
            return
        pairs = self._pairs_since(self.history.read(batch_id).drop("batch"), old)
        self.alerts.write(pairs.where(_between(F.unix_micros("last_fail"), old, new)), batch_id)

    def result(self) -> DataFrame:
        last = self.high_water.before(1 << 62)
        emitted = self.alerts.read().drop("batch")
        if last is None:
            return emitted
        h = last - duration_us(self.allowance)
        rest = self._pairs_since(self.history.read().drop("batch"), h).where(F.unix_micros("last_fail") >= F.lit(h))
        return emitted.unionByName(rest)


class LoginBurstsStream(_AcceptedHistory):
    """Failure bursts with an out-of-order allowance; a burst is emitted once its whole span is older
    than the horizon. The bursts of users with failures near the horizon are recomputed from their
    accepted history, since a burst's start depends on the run of failures before it."""

    def __init__(self, spark, work_dir, folder, within="2 seconds", allowance="3 seconds", files_per_batch=1):
        super().__init__(spark, work_dir, folder, allowance, files_per_batch)
        self.within = within
        self.alerts = self.table("alerts", T.StructType([
            T.StructField("user_id", T.LongType()), T.StructField("first_fail", T.TimestampType()),
            T.StructField("last_fail", T.TimestampType()), T.StructField("fails", T.LongType()),
            T.StructField("message", T.StringType())]))

    def _bursts(self, history, since_us):
        if since_us is not None:
            active = history.where((F.col("event_type") == "fail")
                                   & (F.col("epoch_s") * 1_000_000 >= F.lit(since_us - duration_us(self.within))))
            history = history.join(active.select("user_id").distinct(), "user_id", "left_semi")
        return fail_bursts(history, self.within)

    def handle(self, batch, batch_id):
        old, new = self.accept(batch, batch_id)
        if new is None:
            return
        span_end = F.unix_micros("first_fail") + F.lit(duration_us(self.within))
        bursts = self._bursts(self.history.read(batch_id).drop("batch"), old)
        self.alerts.write(bursts.where(_between(span_end, old, new)), batch_id)

    def result(self) -> DataFrame:
        last = self.high_water.before(1 << 62)
        emitted = self.alerts.read().drop("batch")
        if last is None:
            return emitted
        h = last - duration_us(self.allowance)
        span_end = F.unix_micros("first_fail") + F.lit(duration_us(self.within))
        return emitted.unionByName(self._bursts(self.history.read().drop("batch"), h).where(span_end >= F.lit(h)))


MATCH_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("create_time", T.TimestampType()),
    T.StructField("pay_time", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType())])


class OrderPayMatchStream(_AcceptedHistory):
    """Create-to-pay matching; a create is decided once the horizon reaches create + within, then
    written once to ``matched`` or ``timeouts`` and never revised."""

    TABLE = "order_events"
    COLUMNS = ("order_id", "event_type", "epoch_s", "seq")

    def __init__(self, spark, work_dir, folder, within="15 minutes", allowance="0 seconds", files_per_batch=1):
        super().__init__(spark, work_dir, folder, allowance, files_per_batch)
        self.within = within
        self.matched = self.table("matched", MATCH_SCHEMA)
        self.timeouts = self.table("timeouts", MATCH_SCHEMA)

    def _decided(self, history, old, new):
        deadline = F.col("epoch_s") * 1_000_000 + F.lit(duration_us(self.within))
        due = deadline <= F.lit(new) if new is not None else F.lit(True)
        if old is not None:
            due = due & (deadline > F.lit(old))
        orders = history.where((F.col("event_type") == "create") & due).select("order_id").distinct()
        result = match_create_to_pay(history.join(orders, "order_id", "left_semi"), self.within)
        deadline_ts = F.unix_micros("create_time") + F.lit(duration_us(self.within))
        keep = deadline_ts <= F.lit(new) if new is not None else F.lit(True)
        return result.where(keep if old is None else keep & (deadline_ts > F.lit(old)))

    def handle(self, batch, batch_id):
        old, new = self.accept(batch, batch_id)
        if new is None:
            return
        decided = self._decided(self.history.read(batch_id).drop("batch"), old, new)
        self.matched.write(decided.where(F.col("status") == "matched"), batch_id)
        self.timeouts.write(decided.where(F.col("status") == "timeout"), batch_id)

    def result(self) -> DataFrame:
        done = self.matched.read().unionByName(self.timeouts.read()).drop("batch")
        last = self.high_water.before(1 << 62)
        if last is None:
            return done
        rest = self._decided(self.history.read().drop("batch"), last - duration_us(self.allowance), None)
        return done.unionByName(rest)


class ReceiptPairsStream(StreamJob):
    """The payment-to-receipt interval join over two streams, dropping rows late within their own table.

    New payments join every receipt so far, and earlier payments join the new receipts, so each pair
    is written exactly once, in the batch where its later side arrives.
    """

    def __init__(self, spark, work_dir, orders_folder, receipts_folder, allowance="0 seconds",
                 lower="-15 seconds", upper="5 seconds", files_per_batch=1):
        super().__init__(spark, work_dir)
        self.orders_folder, self.receipts_folder, self.files = orders_folder, receipts_folder, files_per_batch
        self.allowance, self.lower, self.upper = allowance, lower, upper
        self.hw_receipts = HighWater(spark, f"{self.work}/state/high_water_receipts")
        self.pays = self.table("pays", T.StructType([EVENT_SCHEMA[c] for c in ("tx_id", "order_id", "pay_s", "pay_seq")]))
        self.receipts = self.table("receipts", T.StructType([EVENT_SCHEMA[c] for c in ("tx_id", "receipt_s", "receipt_seq", "pay_channel")]))
        self.pairs = self.table("pairs", T.StructType([RECON_SCHEMA[c] for c in
                                                       ("tx_id", "order_id", "pay_time", "pay_seq", "receipt_time",
                                                        "receipt_seq", "pay_channel")]))

    def stream(self):
        return tagged_union(source(self.spark, self.orders_folder, "order_events", self.files),
                            source(self.spark, self.receipts_folder, "receipts", self.files))

    def _accepted(self, rows, hw, batch_id):
        timed = rows.withColumn("ts", F.timestamp_seconds("epoch_s")).withColumn("_t", ts_micros("ts"))
        marked = with_prior_max(timed, hw.before(batch_id), "_t")
        hw.record(timed, "_t", batch_id)
        return marked.where(~is_late_row("ts", F.col("_prior_max_us"), self.allowance))

    def handle(self, batch, batch_id):
        orders = self._accepted(batch.where(F.col("_src") == 0), self.high_water, batch_id)
        receipts = self._accepted(batch.where(F.col("_src") == 1), self.hw_receipts, batch_id)
        self.pays.write(payments_of(orders), batch_id)
        self.receipts.write(receipts_of(receipts), batch_id)
        new_pays = self.pays.read(batch_id).where(F.col("batch") == batch_id).drop("batch")
        new_receipts = self.receipts.read(batch_id).where(F.col("batch") == batch_id).drop("batch")
        pairs = interval_join(new_pays, self.receipts.read(batch_id).drop("batch"), self.lower, self.upper).unionByName(
            interval_join(self.pays.read(batch_id - 1).drop("batch"), new_receipts, self.lower, self.upper))
        self.pairs.write(pairs, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("batch")
