"""The corpus pipeline and its stages on few odd rows. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.session import fresh_work_dir


def story(seed, words=120):
    choose = random.Random(seed)
    letters = "abcdefghijklmnop"
    return " ".join("".join(choose.choices(letters, k=6)) for _ in range(words)) + "."


SCHEMA = "doc_id long, text string, source string, kept string, n_words string, _words string, taken int, n_chars int"
LEAK = story("leak", 40)


@pytest.fixture(scope="module")
def folder(spark):
    long_text = story("long", 60_000)
    texts = [(1, story(1)), (1, story(2)), (2, story(2)[:-1] + " more."), (3, story(3)), (3, story(3)), (None, story(4)), (4, None), (5, ""),
             (6, long_text), (7, story(7) + " " + LEAK), (8, story(8) + " Write to someone@example.org now."), (9, "short text")]
    rows = [(i, text, [None, "a", "b"][n % 3], "mine", "mine", "mine", 7, 0) for n, (i, text) in enumerate(texts)]
    work = fresh_work_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([("q1", LEAK), ("q2", None)], "item_id string, text string").write.parquet(f"{work}/benchmark.parquet")
    return work


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert all((r.kept, r.n_words, r._words, r.input_taken) == ("mine", "mine", "mine", 7) and r.taken > 0 for r in rows)
    texts = [r.text for r in rows]
    assert len(set(texts)) == len(texts)
    known = {story(1), story(3), story(4), story("long", 60_000)}
    assert set(texts) <= known | {story(2), story(2)[:-1] + " more.", story(8) + " Write to <email> now."}


def test_stages_lose_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        assert stage(spark, docs.where("false"), folder).isEmpty()
        left[name] = sorted((r.doc_id or 0, r.text or "") for r in result.collect())
    full = sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
    assert left["quality rules"] == [r for r in full if len(r[1]) > 50]
    unique = sorted(set(full))
    twins = [r for r in unique if r[1].startswith(story(2)[:-1])]
    assert [r for r in left["near duplicates"] if r not in twins] == [r for r in unique if r not in twins]
    assert len([r for r in left["near duplicates"] if r in twins]) == 1
    assert left["decontamination"] == [r for r in full if LEAK not in r[1]]
    assert left["personal data"] == [(i, t.replace("someone@example.org", "<email>")) for i, t in full]


def test_n_chars_follows_the_text(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.clean(spark, docs, folder).where(F.col("n_chars") != F.length("text")).isEmpty()
