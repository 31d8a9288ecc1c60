"""Language-model scores of texts: context-tree weighting over bytes, beside a smoothed word-frequency baseline."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import crc32_mod, read, saved, with_computed
from eventlens.llm.words import NOT_SPACE, find_words, hash_slices, mix, packs

#: Bytes of context, unless asked for others, and the most that a key of 64 bits has room for.
DEPTH, MOST = 5, 7
#: Grams are weighed in groups of about GROUP_KEYS; those that have their SHARED nearest bytes in common stay together.
SHARED = 2
GROUP_KEYS = 100_000
#: Keys that a task holds before it passes their counts on, and keys of one table that is sent to all tasks.
HELD_KEYS = 600_000
TABLE_KEYS = 1 << 22
#: Counts of about so many of the most frequent words are sent to all tasks; the other words are joined.
FREQUENT_WORDS = 1 << 20
#: Stands for the end of a text among the words.
END = int(mix(np.array([1], np.uint64)).view(np.int64)[0])
SMOOTHING = 0.1


def grams(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """For each byte its context, nearest byte first, and the byte itself, as one number. Before a text there are zeros."""
    keys = data.astype(np.uint64)
    begin, end = offsets[:-1], offsets[1:]
    for back in range(1, depth + 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back]
        for i in range(back):
            before[(begin + i)[begin + i < end]] = 0
        keys |= before << np.uint64(8 * (MOST + 1 - back))
    return keys


def count_keys(docs: DataFrame, depth: int) -> DataFrame:
    """How often each word hash (is_word) and each gram occurs in the rows with ``learn``; grams of other rows count 0."""
    def merged(held: list) -> tuple[np.ndarray, np.ndarray]:
        keys, where = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return keys, np.bincount(where, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {True: [], False: []}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for is_word, parts in held.items():
                if parts:
                    keys, counts = merged(parts)
                    for at in range(0, len(keys), 100_000):
                        part = slice(at, at + 100_000)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[part]), is_word)), pa.array(
                            keys[part].view(np.int64)), pa.array(counts[part])], ["is_word", "key", "n"])
                parts.clear()

        for rows, data, offsets in packs(batches):
            learn = np.asarray(rows["learn"].to_numpy(zero_copy_only=False), bool)
            keys, of_learned = grams(data, offsets, depth), np.repeat(learn, np.diff(offsets))
            held[False].append(_counted(keys[of_learned]))
            unseen = np.unique(keys[~of_learned])
            held[False].append((unseen, np.zeros(len(unseen))))
            start, end, owner = find_words(data, offsets, NOT_SPACE)
            mine = learn[owner]
            held[True].append(_counted(hash_slices(data, start[mine], end[mine])))
            if learn.any():
                held[True].append((np.array([END]).view(np.uint64), np.array([learn.sum()])))
            for parts in held.values():
                if sum(len(k) for k, _ in parts) > HELD_KEYS:
                    parts[:] = [merged(parts)]
            if sum(len(parts[0][0]) for parts in held.values()) > HELD_KEYS:
                yield from passed_on()
        yield from passed_on()

    counted = docs.select("text", "learn").mapInArrow(run, "is_word boolean, key long, n long")
    return counted.groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 8, brought back to x."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - sum(np.log(x + i) for i in range(8))


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weigh(keys: np.ndarray, counts: np.ndarray, upper: list[pd.DataFrame] | None, longest: int) -> pd.DataFrame:
    """Weigh contexts from the longest up; grams that share their SHARED nearest bytes have to come together.

    A byte is eight binary choices, each with a node in every context. Without ``upper``: the counts and log probability
    that each node SHARED bytes deep adds to the node one byte shorter. With the nodes of the shorter contexts, the longest
    first: the natural log probability of each gram.
    """
    byte = (keys & np.uint64(255)).astype(np.int64)
    total, nodes = np.zeros(len(keys)), []
    for bit in range(8):
        one = byte >> (7 - bit) & 1
        choice = 1 << bit | byte >> (8 - bit)
        chance = below = first = None
        for depth in range(longest, SHARED - 1, -1):
            _, at, node = np.unique(_node(keys, choice, depth), return_index=True, return_inverse=True)
            ones, both = np.bincount(node, counts * one), np.bincount(node, counts)
            own = _kt(both - ones, ones)
            estimate = (np.where(one, ones[node], (both - ones)[node]) + 0.5) / (both[node] + 1)
            if depth == longest:
                weighted, chance = own, estimate
            else:
                weighted = np.logaddexp(own, np.bincount(node[first], below, len(at))) - np.log(2)
                stop = np.exp(own - np.log(2) - weighted)[node]
                chance = stop * estimate + (1 - stop) * chance
            below, first = weighted, at
        if upper is None:
            nodes.append(pd.DataFrame({"node": _node(keys, choice, SHARED - 1)[first].view(np.int64), "zeros": both - ones,
                                       "ones": ones, "below": below}))
            continue
        for depth, table in zip(range(SHARED - 1, -1, -1), upper, strict=True):
            top = table.loc[_node(keys, choice, depth).view(np.int64)]
            stop = top["stop"].to_numpy()
            chance = stop * np.where(one, top["one"], 1 - top["one"]) + (1 - stop) * chance
        total += np.log(chance)
    return pd.concat(nodes) if upper is None else pd.DataFrame({"key": keys.view(np.int64), "chance": total})


def _node(keys: np.ndarray, choice: np.ndarray, depth: int) -> np.ndarray:
    """The node of a choice in the context of the ``depth`` nearest bytes, as one number."""
    context = keys >> np.uint64(8 * (MOST - depth + 1)) if depth else np.zeros(len(keys), np.uint64)
    return context << np.uint64(8) | choice.astype(np.uint64)


def short_contexts(nodes: pd.DataFrame) -> list[pd.DataFrame]:
    """The estimate of a one, and the weight, of each node with fewer than SHARED bytes of context, the longest first."""
    upper = []
    for _ in range(SHARED):
        nodes = nodes.groupby("node").sum()
        own = _kt(nodes["zeros"], nodes["ones"])
        both = np.logaddexp(own, nodes["below"])
        upper.append(pd.DataFrame({"one": (nodes["ones"] + 0.5) / (nodes["zeros"] + nodes["ones"] + 1), "stop": np.exp(own - both)}))
        node = nodes.index.to_numpy()
        nodes = nodes.assign(below=both - np.log(2), node=node >> 16 << 8 | node & 255).reset_index(drop=True)
    return upper


def fit_contexts(counts: DataFrame, depth: int) -> DataFrame:
    """The log probability of each gram (key, n), its last byte after the others, with all context lengths mixed."""
    def groups(upper: list[pd.DataFrame] | None):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            return weigh(rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy(float), upper, depth)
        return run

    nearest = F.xxhash64(F.shiftrightunsigned("key", 8 * (MOST + 1 - SHARED)))
    nearest = counts.groupBy(F.pmod(nearest, F.lit(counts.count() // GROUP_KEYS + 1)).alias("nearest"))
    nodes = nearest.applyInPandas(groups(None), "node long, zeros double, ones double, below double")
    nodes = nodes.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")])
    return nearest.applyInPandas(groups(short_contexts(nodes.toPandas())), "key long, chance double")


class Lookup:
    """Values by 64-bit key in tables of one slot for each hash; keys that lose their slot go to a next, smaller table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        while len(keys):
            bits = max(4, (len(keys) * 3 // 2).bit_length())
            slot = self._slot(keys, len(self.levels), bits)
            # free slots hold a key that is only looked for in its own slot, which isn't free
            held, found = np.full(1 << bits, keys[0]), np.zeros(1 << bits, values.dtype)
            held[slot] = keys
            won = held[slot] == keys
            found[slot[won]] = values[won]
            self.levels.append((bits, held, found))
            keys, values = keys[~won], values[~won]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15 + (level << 32)) >> np.uint64(64 - bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray, default: float) -> np.ndarray:
        result, open_ = np.full(len(keys), default), None
        for level, (bits, held, found) in enumerate(self.levels):
            own = keys if open_ is None else keys[open_]
            slot = self._slot(own, level, bits)
            hit = held[slot] == own
            result[np.flatnonzero(hit) if open_ is None else open_[hit]] = found[slot[hit]]
            open_ = np.flatnonzero(~hit) if open_ is None else open_[~hit]
            if not len(open_):
                break
        return result


def _table(spark: SparkSession, rows: DataFrame, value: str):
    rows = rows.select("key", F.col(value).cast("float")).toArrow()
    return spark.sparkContext.broadcast(Lookup(rows["key"].to_numpy().view(np.uint64), rows[value].to_numpy()))


def _per_text(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0.0, np.cumsum(values)][begin])


def score_texts(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Score all texts with models learned from the rows whose boolean ``learn`` is true (null: false).

    Adds n_tokens (words and one end), n_known (those that the learned rows have), train_tokens, base_score (log10
    probability by smoothed word frequency) and score (log10 probability of the text's bytes by the context tree). A
    null or empty text has only its end as a token, and a score of 0. Repeated rows count as often as they occur. Columns
    of these names are replaced. ``depth`` is the number of bytes of context, 2 to 7. Gram tables over TABLE_KEYS are sent in parts, each with its own pass over the texts.
    """
    if not SHARED <= depth <= MOST:
        raise ValueError(f"contexts have {SHARED} to {MOST} bytes")
    spark = docs.sparkSession
    docs = docs.withColumn("learn", F.coalesce("learn", F.lit(False)))
    counts = saved(count_keys(docs, depth))
    words, seen = counts.where("is_word").select("key", "n"), counts.where("not is_word").select("key", "n")
    sizes = words.groupBy(F.length(F.bin("n")).alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("n"))
    sizes = sizes.toPandas().sort_values("size", ascending=False)
    total, distinct = int(sizes["n"].sum()), int(sizes["words"].sum())
    frequent = sizes["size"][sizes["words"].cumsum() <= FREQUENT_WORDS].min()
    is_frequent = F.length(F.bin("n")) >= F.lit(99 if np.isnan(frequent) else int(frequent))
    table = _table(spark, words.where(is_frequent), "n")

    def by_words(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        start, end, owner = find_words(data, offsets, NOT_SPACE)
        hashes = hash_slices(data, start, end)
        count = table.value(hashes, 0.0)
        known, begin = count > 0, np.searchsorted(owner, np.arange(len(offsets)))
        rare = np.searchsorted(owner[~known], np.arange(len(offsets)))
        return [np.diff(begin) + 1, _per_text(known, begin).astype(np.int64),
                _per_text(np.where(known, np.log10(count + SMOOTHING), 0.0), begin),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~known].view(np.int64)))]

    chances = saved(fit_contexts(seen, depth))
    parts = max(1, -(-chances.count() // TABLE_KEYS))
    first, *others = [_by_bytes(_table(spark, chances.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part), "chance"), depth)
                      for part in range(parts)]
    # One Python worker for both models: each has its own copy of the tables.
    scored = with_computed(docs, "n_tokens long, n_known long, base_score double, _rare array<long>, score double",
                           lambda *rows: [*by_words(*rows), first(*rows)])
    for more in others:
        scored = with_computed(scored, "score double", lambda rows, *texts, more=more: [rows["score"].to_numpy() + more(rows, *texts)])
    scored = saved(scored.drop("text").withColumn("_row", F.monotonically_increasing_id()))

    end = words.where(F.col("key") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rare = scored.select("_row", F.explode("_rare").alias("key")).join(words.where(~is_frequent), "key", "left")
    rare = rare.groupBy("_row").agg(F.count("n").alias("_more"), F.sum(
        F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_rest"))
    whole = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.join(rare, "_row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("_more", F.lit(0)) + int(end > 0),
        "train_tokens": F.lit(total).cast("long"),
        "base_score": F.col("base_score") + F.coalesce("_rest", F.lit(0.0)) + float(np.log10(end + SMOOTHING))
        - F.col("n_tokens") * whole}).drop("_row", "_rare", "_more", "_rest")


def _by_bytes(table, depth: int):
    def compute(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _per_text(table.value(grams(data, offsets, depth), 0.0) / np.log(10), offsets)

    return compute


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Word and byte model scores of every document, learned from nine tenths of them."""
    docs = read(spark, folder, "documents", "doc_id", "text").withColumn("held_out", crc32_mod("doc_id", 10) == 0)
    return score_texts(docs.withColumn("learn", ~F.col("held_out"))).drop("learn")
