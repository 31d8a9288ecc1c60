"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry, in exact integers."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import read, saved

#: Components become whole multiples of 1 / SCALE.
SCALE = 4096


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as float64 limbs, lowest first: x = sum of limb i times 2 ** (bits * i). The last limb has the sign."""
    limbs = []
    while x.size and (x.min() < -(1 << bits) or x.max() >= 1 << bits):
        limbs.append((x & ((1 << bits) - 1)).astype(float))
        x = x >> bits
    return [*limbs, x.astype(float)]


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x @ y.T of int64 matrices by float64 matrix products; exact as long as the results fit int64.

    Limbs are so narrow that every sum of limb products stays below 2 ** 53, where float64 still holds each whole number.
    """
    bits = (52 - max(x.shape[1], 1).bit_length()) // 2
    total = np.zeros((len(x), len(y)), np.int64)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(_limbs(y, bits)):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each point and its squared distance."""
    own = np.einsum("ij,ij->i", entries, entries)
    far = own - 2 * exact_products(points, entries)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(points)), best] + np.einsum("ij,ij->i", points, points)


def _whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as int32 bytes, without those that hold a null or no finite number; size is -1 where they don't fit."""
    for rows in batches:
        rows = rows.filter(rows.column("embedding").is_valid())
        lists = rows.column("embedding")
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        begin = np.r_[0, np.cumsum(sizes)]
        with np.errstate(invalid="ignore", over="ignore"):
            whole = np.floor(values * SCALE)
        # Squared distances of whole vectors have to stay below 2 ** 63, so larger vectors get narrower bounds.
        bound = np.minimum(np.sqrt(2.0**60 / np.maximum(sizes, 1)), 2.0**31 - 1)

        def none(bad: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(bad)][begin]) == 0

        kept, fits = none(~np.isfinite(values)), none(~(np.abs(whole) < np.repeat(bound, sizes)))
        data = np.where(np.isfinite(whole), np.clip(whole, -(2**31), 2**31 - 1), 0).astype("<i4").tobytes()
        vectors = [data[4 * a : 4 * b] for a, b in zip(begin[:-1], begin[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(vectors, pa.binary()),
                                          pa.array(np.where(fits, sizes, -1))],
                                         ["vec_id", "label", "vector", "size"]).filter(pa.array(kept))


def _parts(rows: pa.RecordBatch, size: int, parts: int) -> np.ndarray:
    """Vectors of one size as an array of (part, row, position), padded with zeros to equal parts."""
    data = b"".join(rows.column("vector").to_pylist())
    vectors = np.frombuffer(data, "<i4").reshape(len(rows), size).astype(np.int64)
    return np.pad(vectors, ((0, 0), (0, -size % parts))).reshape(len(rows), parts, -(-size // parts)).transpose(1, 0, 2)


def _first_vectors(vectors: DataFrame, n: int) -> list[bytes]:
    """The vectors of the n lowest ids. Each task sends n rows at most; of vectors with one id the lowest bytes count."""
    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, bytes] = {}
        for rows in batches:
            for number, vector in zip(rows.column("vec_id").to_pylist(), rows.column("vector").to_pylist(), strict=True):
                key = (number is None, number or 0)
                if key in held:
                    held[key] = min(held[key], vector)
                elif len(held) < n or key < max(held):
                    held[key] = vector
                    if len(held) > n:
                        del held[max(held)]
        yield pa.RecordBatch.from_arrays([pa.array([None if k[0] else k[1] for k in held], pa.int64()),
                                          pa.array(held.values(), pa.binary())], ["vec_id", "vector"])

    few = vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(lowest, "vec_id long, vector binary")
    few = few.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(F.asc_nulls_last("vec_id")).limit(n)
    return [bytes(r.vector) for r in few.collect()]


def fit_codebooks(vectors: DataFrame, size: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks as an array of (part, entry, position), from all vectors: columns vec_id and vector.

    They begin as the parts of the vectors with the lowest ids. Each round, tasks sum up their own vectors by nearest entry,
    Spark adds these sums, and the driver receives one row for each entry.
    """
    first = _first_vectors(vectors, entries)
    books = _parts(pa.record_batch([pa.array(first, pa.binary())], ["vector"]), size, parts)
    width = books.shape[2]
    names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]
    for _ in range(rounds if first else 0):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], width + 1), np.int64)
            for rows in batches:
                for part, points in enumerate(_parts(rows, size, parts)):
                    np.add.at(total[part], nearest(points, books[part])[0], np.pad(points, ((0, 0), (1, 0)), constant_values=1))
            part, entry = np.nonzero(total[:, :, 0])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, *total[part, entry].T)], names)

        found = vectors.select("vector").mapInArrow(sums, ", ".join(f"{name} long" for name in names))
        books = books.copy()
        for row in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names[2:]]).collect():
            books[row.part, row.entry] = [total // row.n for total in row[3:]]
    return books


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by ``parts`` codebooks of ``entries`` entries each; also returns the codebooks.

    Takes vec_id, embedding and label, other columns are left out. Returns vec_id, label, code (two hex digits a part) and
    error (squared distance to the coded vector). Rows whose vector is null, or holds a null or no finite number, are left
    out. Repeated rows are all coded. A vector whose size is not that of the lowest vec_id, or whose numbers are too large
    for exact sums, stays without code and error. Sizes that ``parts`` doesn't divide are padded with zeros; null ids come last.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits a part, so entries are 1 to 256")
    given = vectors.select("vec_id", "embedding", "label")
    kinds = {f.name: f.dataType.simpleString() for f in given.schema}
    whole = saved(given.mapInArrow(_whole_vectors, f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector binary, size long"))
    order = F.struct(F.col("vec_id").isNull(), "vec_id", "size")
    size = whole.where("size >= 0").agg(F.min_by("size", order)).first()[0] or 0
    books = fit_codebooks(whole.where(F.col("size") == size), size, parts, entries, rounds)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            fits = np.equal(rows.column("size").to_numpy(), size)
            best, far = zip(*[nearest(points, book) for points, book in zip(
                _parts(rows.filter(pa.array(fits)), size, parts), books, strict=True)], strict=True) if fits.any() else ([], [])
            codes, errors = np.full(len(rows), None, object), np.zeros(len(rows), np.int64)
            if fits.any():
                text = np.stack(best, axis=1).astype(np.uint8).tobytes().hex()
                codes[fits] = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                errors[fits] = np.sum(far, axis=0)
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(codes, pa.string()),
                                              pa.array(errors, mask=~fits)], ["vec_id", "label", "code", "error"])

    return whole.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings in 8 parts of 16 entries, with the error of each label and a digest of the codebooks."""
    coded, books = compress_vectors(read(spark, folder, "embeddings", "vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = saved(coded)
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, coded["label"].eqNullSafe(labels["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
