"""Each text operator against a plain Python version, on small made-up rows with nulls, repeats and odd texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.llm.byte_model import score_texts
from eventlens.llm.decontamination import find_benchmark_passages
from eventlens.llm.mixing import highest_quotients, mix_sources, share_out
from eventlens.llm.near_duplicates import band_count, group_near_duplicates
from eventlens.llm.personal_data import exact_spans
from eventlens.llm.quality_rules import apply_quality_rules
from eventlens.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, source string, kept string"


def made_up_texts() -> list[str | None]:
    """Texts of a small vocabulary with copies, near copies and shared passages, made up for these tests."""
    choose = random.Random(5)
    words = ["ant", "Bee", "cow", "dög", "eel", "fox.", "gnu", "hen", "ibis", "jay", "kid", "lynx", "mole", "newt\n", "owl", "pig"]
    texts = [" ".join(choose.choices(words, k=choose.randint(3, 260))) for _ in range(30)]
    near = texts[4].split(" ")
    for _ in range(12):
        copy = near[:]
        copy[choose.randrange(len(copy))] = "zebra"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0], texts[1][:150] + " end " + texts[2], "pig pig " * 90, "", None, " \t\n", "one", "one two"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "other") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, empty):
    for row in apply_quality_rules(docs).collect():
        words, windows, covered = words_of(row.text), Counter(), set()
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        windows.update(runs)
        for i, run in enumerate(runs):
            covered |= {i, i + 1, i + 2} if windows[run] > 1 else set()
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert not (row.kept and row.base_failed)
    assert apply_quality_rules(empty).count() == 0


def test_different_words_never_repeat(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.col("id")), lambda i: F.concat(F.lit("w"), i)), " ")
    docs = spark.createDataFrame([(2_000_000,), (70,)], "id long").withColumn("text", text)
    assert [r.n_repeat_words for r in apply_quality_rules(docs).select("n_repeat_words").collect()] == [0, 0]


def test_long_lines_may_mention_a_notice(spark):
    story = " ".join(f"word{i}" for i in range(90)) + "."
    notice = "We use cookies to make this site better for all of our readers."
    texts = [f"{story} Then the baker gave out cookies.", f"{story}\n{notice}", f"{notice} See our privacy policy."]
    rows = apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [(r.kept, r.cleaned) for r in rows.collect()] == [(True, texts[0]), (True, story), (False, "")]


def test_repeats_are_removed(docs, empty):
    seen, expected = set(), {}
    for row in docs.orderBy("doc_id").collect():
        text = (row.text or "").encode()
        gone = [False] * len(text)
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(text[i : i + 100])
        expected[row.doc_id] = bytes(c for c, g in zip(text, gone, strict=True) if not g)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()} == expected
    assert remove_repeats(empty).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, size, percent):
    sets = {}
    for row in docs.collect():
        words = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(row.text)]
        sets[row.doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = group_near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {i: (root[i], len(sets[i])) for i in sets}


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_few_pairs_share_no_band(percent):
    assert (1 - (percent / 100) ** 4) ** band_count(percent) <= 1e-5


def test_benchmark_passages(spark, docs, empty):
    texts = made_up_texts()
    long_ = next(i for i, text in enumerate(texts) if len(text.split()) > 60)
    items = [("a", " ".join(texts[long_].split()[5:25])), ("b", "ONE"), ("c", None), ("d", "not in any text"), ("b", "ONE")]
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    by_id = {r.doc_id: r for r in found}
    assert "a" in by_id[long_]["items"] and by_id[long_].n_hit >= 20
    assert [i for i, r in by_id.items() if "b" in r["items"]] == [len(texts) - 2, len(texts) - 1]
    none = find_benchmark_passages(docs, spark.createDataFrame([], "item_id string, text string"))
    assert none.where("contaminated").count() == 0
    assert find_benchmark_passages(empty, spark.createDataFrame(items, "item_id string, text string")).count() == 0


def test_mix_meets_its_targets(docs, empty):
    rows = mix_sources(docs).toPandas()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    # a block of 16 words may fall to another source, and a shard's last block, taken twice, may be nearly empty
    assert ((by_source["taken"] - by_source["target"]).abs() <= 3 * 16).all()
    assert abs(by_source["target"].sum() - 1.5 * rows["size"].sum()) < 1e-6
    assert mix_sources(empty).count() == 0


def test_highest_quotients():
    import numpy as np
    for votes, seats in [([53, 24, 23], 7), ([10, 10, 10], 4), ([1, 0, 99], 10), ([5], 3)]:
        won = [0] * len(votes)
        for _ in range(seats):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
            won[best] += 1
        assert highest_quotients(np.array(votes), seats).tolist() == won
    assert share_out(np.array([10.0, 100.0]), np.array([5.0, 1.0]), 90.0, 2.0).tolist() == [20.0, 70.0]


def test_text_scores(docs, empty):
    rows = score_texts(docs.withColumn("learn", F.col("doc_id") % 3 != 0)).collect()
    counts = Counter(w.lower() for r in docs.collect() if r.doc_id % 3 for w in [*words_of(r.text), "<END>"])
    assert {r.train_tokens for r in rows} == {sum(counts.values())}
    assert all(r.score <= 0 and r.base_score < 0 for r in rows)
    assert score_texts(empty.withColumn("learn", F.lit(True))).count() == 0


def test_scores_follow_long_contexts(spark):
    choose = random.Random(8)
    texts = [" ".join(f"{d}-----{d}" for d in choose.choices("123456789", k=50)) for _ in range(20)] + ["3-----3", "3-----4"]
    table = spark.createDataFrame([(i, t, i < 20) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    scores = {r.doc_id: r.score for r in score_texts(table, depth=7).collect()}
    assert scores[20] > scores[21] + 1


def test_exact_personal_data():
    # made up for this test; the numbers belong to nobody
    text = "x.y@mail.example.com 10.0.0.300 10.0.0.1 4111 1111 1111 1111 4111111111111112 +1 (555) 010-0000 @@"
    assert [(k, text[a:b]) for k, a, b in exact_spans(text)] == [
        ("email", "x.y@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-0000")]
    assert [k for k, *_ in exact_spans("card 4111-1111-1111-1111.")] == ["card"]
