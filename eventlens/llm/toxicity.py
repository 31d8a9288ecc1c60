"""Toxicity of texts: a factorization machine over hashed terms, so that pairs of terms count besides each term."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import crc32_mod, lowest_hashes, read, with_computed
from eventlens.llm.words import LETTERS, find_words, hash_slices

#: Terms are counted in this many slots.
SLOTS = 1 << 18
#: Words also count by their first bytes, which inflected and compound words share.
STEM_BYTES = 6
#: A term counts as often as it occurs in a text, up to this.
MOST_TIMES = 8
#: Labelled rows used for fitting; which ones are used depends on their ids only.
FIT_ROWS = 20_000


def term_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slots of each text's distinct terms, text by text; how much each counts; where each text begins among them."""
    start, end, owner = find_words(data, offsets, LETTERS)
    whole = hash_slices(data, start, end)
    stem = hash_slices(data, start, np.minimum(end, start + STEM_BYTES))
    long_ = end - start > STEM_BYTES
    terms = np.r_[whole, stem[long_] ^ np.uint64(1)] % np.uint64(SLOTS)
    pairs, times = np.unique(np.r_[owner, owner[long_]].astype(np.uint64) * np.uint64(SLOTS) + terms, return_counts=True)
    return ((pairs % np.uint64(SLOTS)).astype(np.int32), np.minimum(times, MOST_TIMES).astype(np.float32),
            np.searchsorted(pairs, np.arange(len(offsets), dtype=np.uint64) * np.uint64(SLOTS)))


def _sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sums of the rows between one begin and the next; empty ranges give 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[begin[1:]] - total[begin[:-1]]


def calibrate(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift of log-odds that fit the labels best, held near 1 and 0 (Newton's method)."""
    at, x = np.array([1.0, 0.0]), np.stack([np.clip(odds, -15, 15), np.ones(len(odds))], axis=1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - labels) + (at - [1, 0]) * 0.1
        at = at - np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 0.1 * np.eye(2), slope).clip(-2, 2)
    return max(float(at[0]), 0.05), float(at[1])


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, slots: np.ndarray, values: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Log-odds: the bias, each term's weight, and the product of factors of each pair of terms."""
        v = self.factors[slots] * values[:, None]
        pairs = (_sums(v, begin) ** 2 - _sums(v**2, begin)).sum(axis=1) / 2
        return self.bias + _sums(self.weights[slots] * values, begin) + pairs

    @classmethod
    def fit(cls, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 4, rounds: int = 6,
            step: float = 0.05, decay: float = 3e-2, least: int = 10, seed: int = 7) -> FactorizationMachine:
        """Logistic loss, small batches in a seeded order, steps that shrink for slots seen often (AdaGrad).

        texts: slots and values of each. Slots of fewer than ``least`` texts keep a weight of 0. Every fifth text is
        left out of this and then sets the scale and the bias, so that scores are shares of toxic texts among new ones.
        """
        random = np.random.default_rng(seed)
        rate = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
        model = cls(float(np.log(rate / (1 - rate))), np.zeros(SLOTS), np.zeros((SLOTS, size)))
        if not 0 < labels.sum() < len(labels):
            return model
        common = np.bincount(np.concatenate([slots for slots, _ in texts]), minlength=SLOTS) >= least
        model.factors[common] = random.normal(0, 0.01, (common.sum(), size))
        texts = [(slots[common[slots]], values[common[slots]]) for slots, values in texts]
        aside = np.arange(0, len(texts), 5)
        fitted = np.setdiff1d(np.arange(len(texts)), aside)
        seen_w, seen_v = np.full(SLOTS, 1e-2), np.full((SLOTS, size), 1e-2)
        for _ in range(rounds):
            for batch in np.array_split(random.permutation(fitted), -(-len(fitted) // 32)):
                slots, values = (np.concatenate([texts[i][k] for i in batch]) for k in (0, 1))
                counts = np.array([len(texts[i][0]) for i in batch])
                begin = np.r_[0, np.cumsum(counts)]
                error = 1 / (1 + np.exp(-np.clip(model.score(slots, values, begin), -30, 30))) - labels[batch]
                each, v = np.repeat(error, counts) * values, model.factors[slots] * values[:, None]
                others = np.repeat(_sums(v, begin), counts, axis=0) - v
                used, where = np.unique(slots, return_inverse=True)
                grad = np.stack([np.bincount(where, x, len(used)) for x in (each, *(each[:, None] * others).T)], axis=1)
                grad_w = grad[:, 0] / len(batch) + decay * model.weights[used]
                grad_v = grad[:, 1:] / len(batch) + decay * model.factors[used]
                seen_w[used] += grad_w**2
                seen_v[used] += grad_v**2
                model.weights[used] -= step * grad_w / np.sqrt(seen_w[used])
                model.factors[used] -= step / 10 * grad_v / np.sqrt(seen_v[used])
                model.bias -= step * error.mean()
        slots, values = (np.concatenate([texts[i][k] for i in aside]) for k in (0, 1))
        odds = model.score(slots, values, np.r_[0, np.cumsum([len(texts[i][0]) for i in aside])])
        scale, shift = calibrate(odds, labels[aside])
        model.bias = scale * model.bias + shift
        model.weights *= scale
        model.factors *= np.sqrt(scale)
        model.weights, model.factors = model.weights.astype(np.float32), model.factors.astype(np.float32)
        return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on the texts of at most ``rows`` labels, chosen by a hash of their doc_id. Labels with a null are left out.

    The chosen ids go to the texts, not the other way round, and only terms leave a task. Of a repeated doc_id every text
    counts. Without rows of both labels the model gives every text the share of toxic rows.
    """
    def slots(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        found, values, begin = term_slots(data, offsets)
        return [pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(x)) for x in (found, values)]

    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("double"))
    chosen = F.broadcast(lowest_hashes(known, "doc_id", rows, known.count()))
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").withColumn("place", F.xxhash64("doc_id", "text"))
    terms = with_computed(texts, "slots array<int>, counts array<float>", slots).drop("text").toArrow().sort_by("place")
    return FactorizationMachine.fit([(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(
        terms["slots"], terms["counts"], strict=True)], terms["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3) -> DataFrame:
    """Add score, from 0 to 1, and predicted, 1 from the threshold on. Null and empty texts get the score of no terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        score = 1 / (1 + np.exp(-np.clip(shared.value.score(*term_slots(data, offsets)), -30, 30)))
        return [score.astype(float), (score >= threshold).astype(np.int32)]

    return with_computed(docs, "score double, predicted int", compute)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read(spark, folder, "documents", "doc_id", "text").withColumn("held_out", crc32_mod("doc_id", 4) == 2)
    labels = read(spark, folder, "labels", "doc_id", "toxic").where(crc32_mod("doc_id", 4) != 2)
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).drop("text")
