"""Near-duplicate documents by SimHash fingerprints that differ in few bits, found by a generalised pigeonhole principle.

The 64 bits are cut into partitions. If each partition i has a threshold t_i and the t_i + 1 sum up to more than the bits
allowed to differ, then two fingerprints within those bits differ by at most t_i bits in some partition i. So only
fingerprints that nearly agree in a partition are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import read, saved, with_computed
from eventlens.llm.graph import components

SEED = 42
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16
#: Most fingerprints of a group that are compared with each other.
CROWD = 1 << 14
#: Sending one row costs about as much as comparing so many pairs.
ROW_COST = 300


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of all runs of ``size`` words, ASCII letters in lower case: each bit is what most of their hashes have."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(size, len(words)) - 1
    runs, ones = len(words) - last, np.zeros(64, np.int64)
    for at in range(0, runs, BLOCK):
        to = min(at + BLOCK, runs)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
            starts[at:to].tolist(), ends[at + last : to + last].tolist(), strict=True)), np.uint64, to - at)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and the mean product of each two of 65 signs: 1 or -1 for each bit, and always 1."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 65))
        for rows in batches:
            bits = np.unpackbits(rows.column("print").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            signs = np.c_[bits * 2.0 - 1, np.ones(len(bits))]
            total += signs.T @ signs
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = prints.mapInArrow(sums, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.array([r.total for r in cells.orderBy("cell").collect()])
    return (int(total[-1]), (total / total[-1]).reshape(65, 65)) if len(total) and total[-1] else (0, np.eye(65))


def group_bits(products: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` of nearly equal size, so that bits which go together are in one part."""
    ties = np.abs(products[:64, :64] - np.outer(products[64, :64], products[64, :64]))
    left, groups = list(range(64)), []
    for i in range(parts):
        group: list[int] = []
        while len(group) < (64 + i) // parts:
            group.append(max(left, key=lambda b: (ties[b, group or left].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def close_share(products: np.ndarray, bits: list[int], within: int) -> float:
    """The estimated share of pairs that differ by at most ``within`` of these bits.

    The products give mean and variance of the number of differing bits over all pairs. A beta-binomial distribution with
    the same two stands for the real one: bits that go together spread it, which makes close pairs more common.
    """
    n, sure = len(bits), products[64, bits] ** 2
    mean = min(max((1 - sure).sum() / 2, 1e-6), n - 1e-6)
    variance = (products[np.ix_(bits, bits)] ** 2 - np.outer(sure, sure)).sum() / 4
    tied = min(max((variance * n / (mean * (n - mean)) - 1) / max(n - 1, 1), 1e-6), 0.999)
    a, b = (x / n * (1 / tied - 1) for x in (mean, n - mean))

    def log_beta(x: float, y: float) -> float:
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    return sum(math.comb(n, k) * math.exp(log_beta(k + a, n - k + b) - log_beta(a, b)) for k in range(within + 1))


def allocate(costs: list[dict[int, float]], needed: int) -> tuple[float, list[int]]:
    """The cheapest choice of one threshold per partition whose values plus 1 sum up to at least ``needed``.

    costs: for each partition its possible thresholds and what they cost; -1 leaves a partition out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for have, (cost, chosen) in best.items():
            for threshold, more in options.items():
                total = min(have + threshold + 1, needed)
                step[total] = min(step.get(total, (math.inf, [])), (cost + more, [*chosen, threshold]))
        best = step
    return best.get(needed, (math.inf, []))


def plan_probes(n: int, products: np.ndarray, bits: int) -> list[tuple[list[int], int]]:
    """Partitions, as lists of bits, and the flips to probe in each, so that no pair within ``bits`` is missed.

    Fingerprints that differ by 2 r bits of a partition have a value in common within r flips of each, so thresholds are even.
    For every number of partitions the thresholds are allocated by the rows that they send and the pairs that they compare.
    """
    plans = []
    for parts in range(1, bits + 2):
        groups, costs = group_bits(products, parts), []
        for group in groups:
            rows = [sum(math.comb(len(group), k) for k in range(flips + 1)) for flips in range(bits // 2 + 1)]
            costs.append({-1: 0.0} | {2 * flips: ROW_COST * r + n * r * close_share(products, group, 2 * flips) / 2
                                      for flips, r in enumerate(rows)})
        cost, thresholds = allocate(costs, bits + 1)
        plans.append((cost, [(g, t // 2) for g, t in zip(groups, thresholds, strict=True) if t >= 0]))
    return min(plans)[1]


def _masks(bits: list[int], flips: int) -> np.ndarray:
    """All numbers with at most ``flips`` of these bits set, and no others."""
    return np.array([sum(1 << b for b in some) for k in range(flips + 1) for some in combinations(bits, k)], np.uint64)


def join_close(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever chains of points within ``bits`` join. One point is reached once, so links are fewer than points."""
    if len(points) <= 1024:  # most groups hold no close points at all
        points = points[(np.bitwise_count(points[:, None] ^ points) <= bits).sum(axis=1) > 1]
    near, far, left = [points[:0]], [points[:0]], points
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            n = max(1, (1 << 20) // len(left))
            some, reached = reached[:n], reached[n:]
            close = np.bitwise_count(some[:, None] ^ left) <= bits
            hit = close.any(axis=0)
            near.append(some[close.argmax(axis=0)[hit]])
            far.append(left[hit])
            reached, left = np.r_[reached, left[hit]], left[~hit]
    return np.concatenate(near), np.concatenate(far)


def _spread(masks: list[tuple[np.uint64, np.ndarray]]):
    """Rows (part, value, print): each fingerprint's bits under each mask, with each of the flips."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, len(rows), 1024):
                points = rows.column("print")[at : at + 1024].to_numpy().view(np.uint64)
                for part, (mask, flips) in enumerate(masks):
                    values = (points & mask)[:, None] ^ flips
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(values.size, part, np.int32)), pa.array(values.ravel().view(np.int64)),
                        pa.array(np.repeat(points, len(flips)).view(np.int64))], ["part", "value", "print"])

    return run


def link_fingerprints(prints: DataFrame, bits: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between fingerprints that join all that chains within ``bits`` differing bits join; bits is even.

    prints: distinct fingerprints in a column ``print``. Those that nearly agree in a partition form a group and are compared
    there. Members of groups over ``crowd`` are instead grouped by every value within half of the bits: two fingerprints are
    close exactly when they share one. Such a group needs no comparison and can't be large, whatever the crowd's size.
    """
    if bits % 2:
        raise ValueError("an even number of bits may differ")
    probes = [(np.uint64(sum(1 << b for b in group)), _masks(group, flips)) for group, flips in plan_probes(*moments(prints), bits)]
    schema, key = "part int, value long, print long", ["part", "value"]
    found = saved(prints.mapInArrow(_spread(probes), schema))
    sizes = saved(found.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"))
    groups = found.join(sizes.where(F.col("n") <= crowd), key).groupBy(key).agg(F.collect_list("print").alias("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            links = [join_close(group.values.to_numpy().view(np.uint64), bits) for group in rows.column("prints")]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*links, strict=True)],
                                                 ["a", "b"])

    crowded = found.join(sizes.where(F.col("n") > crowd), key).select("print").distinct()
    halves = crowded.mapInArrow(_spread([(np.uint64(2**64 - 1), _masks(list(range(64)), bits // 2))]), schema)
    halves = halves.groupBy("value").agg(F.min("print").alias("a"), F.collect_list("print").alias("prints")).where("size(prints) > 1")
    return groups.select("prints").mapInArrow(compare, "a long, b long").unionAll(
        halves.select("a", F.explode("prints").alias("b")).where("a <> b")).distinct()


def group_by_fingerprint(docs: DataFrame, size: int = 5, bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints of ``size``-word runs differ by at most ``bits`` bits, or are joined by such ones.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the group, for every row. Null and
    empty texts have the fingerprint 0 and are grouped like others. Null ids stay null and name no group, but their texts
    link others. Repeated rows are all returned; other columns are left out.
    """
    def compute(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        return [np.array([fingerprint(data[a:b].tobytes(), size) for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
                         np.uint64).view(np.int64)]

    marked = saved(with_computed(docs.select("doc_id", "text"), "print long", compute).select("doc_id", "print"))
    classes = saved(marked.groupBy("print").agg(F.min("doc_id").alias("first")))
    joined = components(link_fingerprints(classes.select("print"), bits)).withColumnRenamed("id", "print")
    classes = classes.join(joined, "print", "left").withColumn("component", F.coalesce("component", "print"))
    lowest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(lowest, "component").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 4-word shingles differ by at most 4 bits."""
    return group_by_fingerprint(read(spark, folder, "documents", "doc_id", "text"), size=4)
