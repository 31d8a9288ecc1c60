"""Personal data and secrets in texts: exact patterns first, then spans that boosted trees pick from wide candidates."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import read, with_computed
from eventlens.llm.trees import Trees, fit_trees

Span = tuple[str, int, int]

#: Kinds with an exact pattern, in the order of results.
KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Long runs of digits or of key characters; most are harmless.
CANDIDATE = re.compile(r"[A-Za-z0-9_+/=-]{16,}|[0-9(][0-9 ()./-]{6,}[0-9]")
SECRET_NAME = re.compile(r"(?i)(token|secret|passw(or)?d|api[_-]?key|key)\W{0,6}$")
#: The trees see a candidate's features in steps of this size, so that alike candidates can be counted together. The last
#: three tell its context.
STEPS = np.array([8, 1 / 16, 1 / 16, 1 / 16, 1 / 16, 1 / 4, 1 / 16, 1, 1, 1])
CONTEXT = slice(7, 10)
#: The share of right redactions that the threshold has to reach.
PRECISION = 0.95


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost emails. They are looked for at each @, so that long words without one cost nothing."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        local = LOCAL_PART.match(text[free:at][::-1])
        domain = DOMAIN.match(text, at + 1) if local else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", at - local.end(), free))
        at = text.find("@", free)
    return found


def exact_spans(text: str) -> list[Span]:
    """Emails, ip addresses, card numbers and phone numbers that pass their checks, by kind and start."""
    found = emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if len(m[0]) < 40 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def candidates(text: str, known: list[Span]) -> tuple[list[tuple[int, int]], list[list[float]]]:
    """Candidates that no exact span touches, and their features of format and of context."""
    taken = sorted((a, b) for _, a, b in known)
    spans, rows, i = [], [], 0
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if i < len(taken) and taken[i][0] < b:
            continue
        part, before = text[a : min(b, a + 200)], text[max(0, a - 24) : a]
        n, counts = len(part), Counter(part)
        digits, hexes = sum(counts[c] for c in "0123456789"), sum(counts[c] for c in "0123456789abcdefABCDEF")
        upper = sum(c.isupper() for c in part)
        switches = len(re.findall(r"[0-9][A-Za-z]|[A-Za-z](?=[0-9])", part))
        entropy = -sum(k / n * np.log2(k / n) for k in counts.values())
        spans.append((a, b))
        rows.append([min(b - a, 200), digits / n, hexes / n, upper / n, switches / n, entropy, counts[" "] / n,
                     bool(SECRET_NAME.search(before)), before[-1:] in ("\"", "'"), bool(re.search(r"[=:]\s*[\"']?$", before))])
    return spans, rows


def named_secrets(rows: np.ndarray) -> np.ndarray:
    """Whether the text itself calls a candidate a secret, as in ``token = "..."``."""
    return (rows[:, 7] > 0) & (rows[:, 9] > 0) & (rows[:, 5] > 2.5)


def coarse(rows: np.ndarray) -> np.ndarray:
    return np.floor(rows / STEPS)


@dataclass
class Redactor:
    """Picks the candidates that the text names as secrets, and those that the trees tell by their form."""

    trees: Trees
    threshold: float

    def picks(self, rows: np.ndarray) -> np.ndarray:
        return named_secrets(rows) | (self.trees.chance(coarse(rows)) >= self.threshold)

    def spans(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text its exact spans, and those that the trees add."""
        exact = [exact_spans(t) if any(c in t for c in "@0123456789") else [] for t in texts]
        wide = [candidates(t, known) for t, known in zip(texts, exact, strict=True)]
        rows = [r for _, own in wide for r in own]
        chosen = iter(self.picks(np.array(rows, float)) if rows else [])
        return [(known, [("secret", a, b) for a, b in spans if next(chosen)])
                for known, (spans, _) in zip(exact, wide, strict=True)]


def count_candidates(docs: DataFrame) -> DataFrame:
    """Candidates of all texts by their coarse features: steps, secret (whether named as one) and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [r for t in batch["text"].to_pylist() for r in candidates(t, exact_spans(t))[1]]
            rows = np.array(own, float).reshape(-1, len(STEPS))
            kinds, n = np.unique(np.c_[coarse(rows), named_secrets(rows)], axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(list(kinds[:, :-1]), pa.list_(pa.float64())), pa.array(kinds[:, -1] > 0),
                                              pa.array(n, pa.int64())], ["steps", "secret", "n"])

    counts = docs.where("text is not null").select("text").mapInArrow(count, "steps array<double>, secret boolean, n long")
    return counts.groupBy("steps", "secret").agg(F.sum("n").alias("n"))


def fit_redactor(docs: DataFrame) -> Redactor:
    """Learn which candidates are secrets from those that the text itself names as such, as in ``token = "..."``.

    Every candidate of every text counts, for the trees and for the threshold that gives the wanted precision. Those with the
    same coarse features are one row with their number as its weight, so what is fitted stays small however many texts there
    are. Each candidate also counts without its context, so that the format alone can tell a secret.
    """
    table = count_candidates(docs).orderBy("steps", "secret").toArrow()
    steps = np.array(table["steps"].to_pylist(), float).reshape(-1, len(STEPS))
    plain = steps.copy()
    plain[:, CONTEXT] = 0
    rows = np.concatenate([steps, plain])
    labels, n = (np.tile(table[c].to_numpy(), 2) for c in ("secret", "n"))
    trees = fit_trees(docs.sparkSession, rows, labels, weights=n)
    chance, level = np.unique(-trees.chance(rows).round(6), return_inverse=True)
    right = np.cumsum(np.bincount(level, n * labels)) / np.cumsum(np.bincount(level, n))
    good = np.flatnonzero(right >= PRECISION)
    return Redactor(trees, max(0.5, float(-chance[good[-1]]) - 1e-6) if len(good) else 2.0)


def find_personal_data(docs: DataFrame, redactor: Redactor) -> DataFrame:
    """Add ``exact`` and ``added``: arrays of kind, start and end (code points, end exclusive) in the whole ``text``.

    Null and empty texts have none. Columns of these names are replaced; repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(redactor)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(rows: pa.RecordBatch, *_) -> list:
        found = shared.value.spans([t or "" for t in rows["text"].to_pylist()])
        return [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in own[i]] for own in found], kind)
                for i in (0, 1)]

    spans = "array<struct<kind: string, start: int, end: int>>"
    return with_computed(docs, f"exact {spans}, added {spans}", compute)


def redact(docs: DataFrame, redactor: Redactor) -> DataFrame:
    """Replace each span found in ``text`` by its kind in angle brackets; of overlapping ones the first, longest wins."""
    shared = docs.sparkSession.sparkContext.broadcast(redactor)

    def compute(rows: pa.RecordBatch, *_) -> list:
        texts = rows["text"].to_pylist()
        result = []
        for text, (exact, added) in zip(texts, shared.value.spans([t or "" for t in texts]), strict=True):
            parts, at = [], 0
            for kind, a, b in sorted(exact + added, key=lambda s: (s[1], -s[2])):
                if a >= at:
                    parts += [text[at:a], f"<{kind}>"]
                at = max(at, b)
            result.append(text if not parts else "".join(parts) + text[at:])
        return [pa.array(result, pa.string())]

    columns = docs.columns
    return with_computed(docs, "text string", compute).select(*[f"`{c}`" for c in columns])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    found = find_personal_data(docs, fit_redactor(docs))
    return found.select("doc_id", *[_count(kind) for kind in KINDS], F.sha2(_joined(F.col("exact")), 256).alias(
        "base_sha256"), _joined(F.concat("exact", "added")).alias("spans"))
