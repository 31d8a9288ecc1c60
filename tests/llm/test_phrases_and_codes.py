"""Collocations, fingerprint groups and vector codes against plain Python versions, on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from eventlens.llm.fingerprints import group_by_fingerprint, join_close, link_fingerprints, plan_probes
from eventlens.llm.graph import components
from eventlens.llm.vector_codes import compress_vectors, exact_products


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Texts of few words, so that phrases repeat, with punctuation, copies, null and empty texts; made up for these tests."""
    choose = random.Random(3)
    words = ["sea", "Sea", "salt", "wind,", "É", "to", "to\tto", "be.", "or\nnot", "end!", "a;b"]
    texts = [" ".join(choose.choices(words, k=choose.randint(1, 90))) for _ in range(60)]
    return [*texts, texts[0], texts[0], "sea salt " * 2000, "", None, " \t", "?!"]


def collocations_of(rows, least, most, best):
    counts, n, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k] for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if a >= f[q[i : i + k]]}
        scored = [(*min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))), a, p)
                  for p, a in frequent.items() if p not in inside]
        scored.sort(key=lambda s: (-s[0], -s[2], " ".join(s[3]).encode()))
        found += [(lang, i + 1, " ".join(p), a, f[p[:k]], f[p[k:]], n[lang], score) for i, (score, k, a, p) in enumerate(scored[:best])]
    return sorted(found)


def groups_of(prints, bits):
    label = list(range(len(prints)))
    for _ in prints:
        label = [min(label[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= bits) for x in prints]
    return label


def test_fingerprint_groups(spark):
    texts, size = made_up_texts(), 4
    texts += [texts[5].replace("salt", "sand", 1), "one", "one two three"]
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    expected = [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, groups_of(prints, 4), strict=True))]
    assert sorted(map(tuple, group_by_fingerprint(docs, size).collect())) == expected
    assert group_by_fingerprint(docs.where("false"), size).count() == 0
    assert {r.component_id for r in group_by_fingerprint(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()} == {None}


@pytest.mark.parametrize("crowd", [1 << 14, 2])
def test_close_fingerprints_are_joined(spark, crowd):
    """Clusters around a few points, bits that go together, and single points; made up for this test."""
    choose = random.Random(1)
    centers = [choose.getrandbits(64) for _ in range(8)]
    points = {c ^ sum(1 << b for b in choose.sample(range(64), choose.randint(0, 5))) for c in centers for _ in range(25)}
    points = sorted(points | {choose.getrandbits(40) for _ in range(40)} | {0, 2**64 - 1})
    signed = [(p - 2**64 if p >> 63 else p,) for p in points]
    found = components(link_fingerprints(spark.createDataFrame(signed, "print long"), 4, crowd)).collect()
    component = {r.id: r.component for r in found}
    by_label, by_component = defaultdict(set), defaultdict(set)
    for (p,), label in zip(signed, groups_of(points, 4), strict=True):
        by_label[label].add(p)
        by_component[component.get(p, p)].add(p)
    assert sorted(map(sorted, by_label.values())) == sorted(map(sorted, by_component.values()))


@pytest.mark.parametrize("n", [10, 10**7, 10**10, 10**13])
def test_no_close_pair_escapes_the_probes(n):
    probes = plan_probes(n, np.eye(65), 4)
    assert sum(2 * flips + 1 for _, flips in probes) > 4
    assert len({b for bits, _ in probes for b in bits}) == sum(len(bits) for bits, _ in probes)


def test_join_close_reaches_each_point_once():
    points = np.array([(1 << i) - 1 for i in range(0, 64, 3)], np.uint64)
    near, far = join_close(points, 4)
    assert len(set(far.tolist())) == len(far) == len(points) - 1
    assert (np.bitwise_count(near ^ far) <= 4).all()


def test_products_are_exact():
    choose = np.random.default_rng(0)
    for high in (10, 2**20, 2**28):
        x, y = (choose.integers(-high, high, (50, 8)) for _ in range(2))
        assert (exact_products(x, y) == x @ y.T).all()


def codes_of(rows, parts, entries, rounds):
    whole = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    first = [v for _, v in sorted({i: v for i, v in reversed(whole)}.items())[:entries]]
    width, codes, errors, books = len(first[0]) // parts, defaultdict(str), Counter(), []
    for p in range(parts):
        cut = slice(p * width, (p + 1) * width)
        book = [v[cut] for v in first]
        for turn in range(rounds + 1):
            far = [[sum((a - b) ** 2 for a, b in zip(v[cut], e, strict=True)) for e in book] for _, v in whole]
            best = [d.index(min(d)) for d in far]
            for e in range(len(book)) if turn < rounds else ():
                own = [v[cut] for (_, v), b in zip(whole, best, strict=True) if b == e]
                book[e] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else book[e]
        for row, (b, d) in enumerate(zip(best, far, strict=True)):
            codes[row] += f"{b:02x}"
            errors[row] += d[b]
        books += [x for e in book for x in e]
    return sorted((i, codes[row], errors[row]) for row, (i, _) in enumerate(whole)), books


def test_vector_codes(spark):
    choose = random.Random(2)
    rows = [(i, [choose.choice([-1, 1, 300]) * choose.random() for _ in range(8)]) for i in range(60)]
    rows += [rows[3], rows[3], (60, [0.0] * 8), (61, None), (62, [1.0] * 7 + [None]), (63, [1.0] * 7 + [math.inf]), (64, [math.nan] * 8)]
    vectors = spark.createDataFrame([(*row, row[0] % 3 or None, "x") for row in rows], "vec_id long, embedding array<double>, label int, code string")
    coded, books = compress_vectors(vectors.repartition(5), parts=4, entries=6, rounds=3)
    expected, book = codes_of(rows, 4, 6, 3)
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == expected
    assert books.ravel().tolist() == book


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0]), (3, [1e30, 0.0, 0.0]), (None, [1.0, 2.0, 3.5]), (4, [])]
    vectors = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, label int")
    coded = {r.vec_id: (r.code, r.error) for r in compress_vectors(vectors, parts=2, entries=2, rounds=0)[0].collect()}
    assert coded == {1: ("0000", 0), 2: (None, None), 3: (None, None), None: ("0001", 0), 4: (None, None)}
    assert compress_vectors(vectors.where("false"))[0].count() == 0
