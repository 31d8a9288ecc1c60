"""Mix sources to target weights: equal blocks of words go to sources, then to shards, by highest quotients."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.frames import read, saved

WORD = r"[^ \t\n\x0B\f\r]+"


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Split total by weight; nobody gets more than most times its size, and what is over goes to the others by weight."""
    caps, targets = most * sizes, np.zeros(len(sizes))
    is_open = caps > 0
    while is_open.any():
        part = (total - targets[~is_open].sum()) * weights / weights[is_open].sum()
        over = is_open & (part > caps)
        if not over.any():
            targets[is_open] = part[is_open]
            break
        targets[over] = caps[over]
        is_open &= ~over
    return targets


def highest_quotients(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: the seats go to the highest of votes / 1, votes / 3, votes / 5, ...; ties to the first.

    The lowest quotient that wins is found by bisection, so no list of quotients is built.
    """
    votes = np.asarray(votes, float)
    won = np.zeros(len(votes), np.int64)
    if seats <= 0 or votes.sum() <= 0:
        return won
    low, high = 0.0, 2 * votes.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if np.floor(votes / middle + 0.5).sum() >= seats:
            low = middle
        else:
            high = middle
    won = np.floor(votes / low + 0.5).astype(np.int64)
    last = np.where(won > 0, votes / np.maximum(2 * won - 1, 1), np.inf)
    surplus = np.lexsort((-np.arange(len(votes)), np.round(last / last.min(), 12)))[: won.sum() - seats]
    won[surplus] -= 1
    return won


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
                block_words: int = 16, shard_docs: int = 4096, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    weights: of the sources in order of their names (null last), repeating. total: the mix's size as a share of all
    words. most: how often a source may be repeated. Each source is dealt into shards of about shard_docs documents in
    a seeded order; a shard's words form one row of blocks, and evenly spread blocks from a seeded start fill its quota.

    Adds size, source_size, target (of the source) and taken. Null texts have size 0; a table without words gets
    targets of 0. Input columns named like the new ones, or starting with ``_mix``, are replaced or dropped.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = docs.drop("source_size", "target", "taken", "blocks", *[c for c in docs.columns if c.startswith("_mix")])
    docs = docs.withColumn("size", size)
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = saved(docs.groupBy("source", F.pmod(key, F.lit(1 << 20)).alias("_mix_part"))
                  .agg(F.sum("size").alias("size"), F.count("*").alias("docs")))

    def targets(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", key=lambda s: s.map(lambda x: (x is None, (x or "").encode())))
        share = np.resize(np.array(weights, float), len(rows))
        words = total * rows["size"].sum()
        target = share_out(rows["size"].to_numpy(float), share, words, most)
        blocks = highest_quotients(target, round(target.sum() / block_words))
        return pd.DataFrame({"source": rows["source"], "source_size": rows["size"], "target": target, "blocks": blocks,
                             "_mix_shards": -(-rows["docs"] // shard_docs)})

    sources = saved(sized.groupBy("source").agg(F.sum("size").alias("size"), F.sum("docs").alias("docs"))
                    .groupBy().applyInPandas(
        targets, "source string, source_size long, target double, blocks long, _mix_shards long"))

    def quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_mix_shard")
        blocks = -(-rows["size"] // block_words)
        quota = np.minimum(highest_quotients(rows["size"], int(rows["blocks"].iloc[0])), blocks * int(most))
        return pd.DataFrame({"source": rows["source"], "_mix_shard": rows["_mix_shard"],
                             "_mix_blocks": blocks, "_mix_quota": quota})

    shard = F.pmod(F.col("_mix_part"), F.col("_mix_shards"))
    of_source = sources.withColumnRenamed("source", "_mix_source")
    parts = sized.join(of_source, F.col("source").eqNullSafe(F.col("_mix_source")))
    shards = saved(parts.groupBy("source", shard.alias("_mix_shard"))
                   .agg(F.sum("size").alias("size"), F.first("blocks").alias("blocks"))
                   .groupBy("source").applyInPandas(
        quotas, "source string, _mix_shard long, _mix_blocks long, _mix_quota long"))
    shards = shards.withColumnRenamed("source", "_mix_owner").withColumnRenamed("_mix_shard", "_mix_of")

    placed = docs.withColumns({"_mix_key": key, "_mix_part": F.pmod(key, F.lit(1 << 20))})
    placed = placed.join(of_source, F.col("source").eqNullSafe(F.col("_mix_source"))).withColumn("_mix_shard", shard)
    placed = placed.join(shards, F.col("source").eqNullSafe(F.col("_mix_owner"))
                         & (F.col("_mix_shard") == F.col("_mix_of")))
    in_order = Window.partitionBy("source", "_mix_shard").orderBy("_mix_key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = placed.withColumn("_mix_end", F.sum("size").over(in_order))

    def taken_before(at: Column) -> Column:
        """Words taken from the first words of a shard: whole rounds, then evenly spread blocks."""
        blocks, block = F.greatest("_mix_blocks", F.lit(1)), F.floor(at / block_words)
        rest, start = F.col("_mix_quota") % blocks, F.pmod(F.xxhash64("_mix_shard", F.lit(seed)), blocks)
        chosen = lambda k: F.floor((k * rest + start) / blocks)
        return (F.floor(F.col("_mix_quota") / blocks) * at + chosen(block) * block_words
                + (at - block * block_words) * (chosen(block + 1) - chosen(block)))

    taken = taken_before(F.col("_mix_end")) - taken_before(F.col("_mix_end") - F.col("size"))
    placed = placed.withColumn("taken", taken.cast("long"))
    return placed.drop("blocks", *[c for c in placed.columns if c.startswith("_mix")])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of one and a half times all documents takes from each of them."""
    return mix_sources(read(spark, folder, "documents", "doc_id", "source", "text")).drop("text", "source")
