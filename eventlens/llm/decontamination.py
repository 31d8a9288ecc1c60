"""Find benchmark passages in documents: a set join of word windows on their rarest shingle, then word for word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import read, with_computed
from eventlens.llm.words import LETTERS, find_words, hash_slices, mix, text_bytes

#: Benchmark text that one index holds; more text is searched for in further passes over the same rows.
INDEX_BYTES = 32 << 20
SHINGLE = 3

FOUND = "n_words long, _hits array<int>, _items array<string>"


def _runs(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n words from each position on, and the positions where n words are left in the text."""
    count = max(len(words) - n + 1, 0)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total = mix(total * np.uint64(3) + words[i : i + count])
    at = np.flatnonzero(owner[:count] == owner[n - 1 : n - 1 + count])
    return total[at], at


@dataclass
class Passages:
    """Distinct windows of benchmark words, each found by its rarest shingle.

    keys: sorted shingle hashes; for each the window it leads to, the shingle's place in it and its words.
    """

    keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str]

    @classmethod
    def build(cls, names: list[str], texts: pa.Array, window: int) -> Passages:
        data, offsets = text_bytes(texts)
        begin, end, owner = find_words(data, offsets, LETTERS)
        words = hash_slices(data, begin, end)
        per_item = np.bincount(owner, minlength=len(names))
        found: list[tuple[np.ndarray, ...]] = []
        for size in range(1, window + 1):
            fits = np.ones(len(names), bool) if size == window else per_item == size
            whole, at = _runs(words, owner, size)
            mine = fits[owner[at]]
            whole, at = whole[mine], at[mine]
            if not len(at):
                continue
            k = min(SHINGLE, size)
            parts, places = _runs(words, owner, k)
            _, which, counts = np.unique(parts, return_inverse=True, return_counts=True)
            part = np.zeros(len(words), np.uint64)
            rarity = np.zeros(len(words), np.int64)
            part[places], rarity[places] = parts, counts[which]
            shifts = at[:, None] + np.arange(size - k + 1)
            rarest = np.argmin(rarity[shifts], axis=1)
            found.append((whole, at, np.full(len(at), size), np.full(len(at), k), part[at + rarest], rarest, owner[at]))
        if not found:
            none = np.zeros(0, np.int64)
            return cls({}, words, none, none, np.zeros(1, np.int64), none, names)
        whole, at, size, k, part, place, item = map(np.concatenate, zip(*found, strict=True))
        _, first, same = np.unique(whole, return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([same, item], 1), axis=0)
        keys = {}
        for n in np.unique(k[first]):
            own = np.flatnonzero(k[first] == n)
            own = own[np.argsort(part[first][own], kind="stable")]
            keys[int(n)] = part[first][own], own, place[first][own]
        return cls(keys, words, at[first], size[first], np.searchsorted(pairs[:, 0], np.arange(len(first) + 1)),
                   pairs[:, 1], names)

    def search(self, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start in words and number of each window that occurs in full inside one text."""
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, (keys, to, place) in self.keys.items():
            parts, at = _runs(words, owner, n)
            low = np.searchsorted(keys, parts)
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == parts)
            low, at = low[hit], at[hit]
            many = np.searchsorted(keys, parts[hit], "right") - low
            which = np.repeat(low - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
            start, window = np.repeat(at, many) - place[which], to[which]
            last = start + self.sizes[window] - 1
            inside = (start >= 0) & (last < len(words))
            inside[inside] = owner[start[inside]] == owner[last[inside]]
            start, window = start[inside], window[inside]
            for i in range(int(self.sizes.max())):
                more = i < self.sizes[window]
                equal = ~more
                equal[more] = words[start[more] + i] == self.words[self.starts[window[more]] + i]
                start, window = start[equal], window[equal]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def _mark(passages, letters, earlier: bool):
    """Add the words hit and the items found to what earlier passes found in the same rows."""
    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        index: Passages = passages.value
        begin, end, owner = find_words(data, offsets, letters)
        words = hash_slices(data, begin, end)
        start, window = index.search(words, owner)
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + index.sizes[window], -1)
        hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
        first_word = np.searchsorted(owner, np.arange(len(rows) + 1))
        place = (hit - first_word[owner[hit]]).astype(np.int32)
        hits = np.split(place, np.searchsorted(owner[hit], np.arange(1, len(rows))))
        items: list[set[str]] = [set() for _ in range(len(rows))]
        for text, found in np.unique(np.stack([owner[start], window], 1), axis=0):
            items[text].update(index.names[i] for i in index.items[index.first_item[found] : index.first_item[found + 1]])
        if earlier:
            hits = [np.union1d(a, b) for a, b in zip(hits, rows.column("_hits").to_pylist(), strict=True)]
            items = [a.union(b) for a, b in zip(items, rows.column("_items").to_pylist(), strict=True)]
        return [np.diff(first_word), pa.array(hits, pa.list_(pa.int32())),
                pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

    return compute


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark each document that holds ``window`` consecutive words of a benchmark item, or all words of a shorter one.

    Words are runs of digits, letters and non-ASCII characters; ASCII case doesn't matter. Each window is looked up by
    its rarest shingle, has to lie inside one document, and is then compared word by word. The benchmark is cut into
    indexes of at most INDEX_BYTES of text; every index is sent to all tasks and searched in turn.

    Adds n_words, n_hit (words inside a window found), items (their ids as sorted text; a null id is empty) and
    contaminated. Null and empty texts have no words; an empty benchmark finds nothing. Input columns of these names
    are replaced; repeated rows are judged one by one.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = -(-size // INDEX_BYTES) or 1
    for i in range(n):
        block = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).toArrow()
        passages = spark.sparkContext.broadcast(Passages.build(
            block["item_id"].to_pylist(), block["text"].combine_chunks(), window))
        docs = with_computed(docs, FOUND, _mark(passages, LETTERS, i > 0))
    return docs.withColumns({"n_hit": F.size("_hits").cast("long"), "items": F.col("_items"),
                             "contaminated": F.size("_hits") > 0}).drop("_hits", "_items")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark found in each document."""
    found = find_benchmark_passages(read(spark, folder, "documents", "doc_id", "text"),
                                    read(spark, folder, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
