"""From raw documents to a training mix, in five stages. Each works on all that the one before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontamination import find_benchmark_passages
from eventlens.llm.frames import read
from eventlens.llm.mixing import mix_sources
from eventlens.llm.near_duplicates import group_near_duplicates
from eventlens.llm.personal_data import fit_redactor, redact
from eventlens.llm.quality_rules import apply_quality_rules
from eventlens.session import fresh_work_dir


#: Columns that the stages work with. All others pass through them under names of their own.
WORKED_ON = ("doc_id", "text", "source")


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """``work`` on the documents, with their columns as they were and the ``added`` ones of its result.

    No column of the input can clash with one that ``work`` makes. An input column named like an added one gets ``input_``
    before its name.
    """
    others = {c: f"_other_{i}" for i, c in enumerate(docs.columns) if c not in WORKED_ON}
    done = work(docs.select(*[F.col(f"`{c}`").alias(others.get(c, c)) for c in docs.columns]))
    taken = {name.lower() for name in added}
    return done.select(*[F.col(others.get(c, c)).alias(f"input_{c}" if c.lower() in taken else c) for c in docs.columns], *added)


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules, without the lines that fail.

    Null and empty texts go, as do all of under 50 words. Repeated rows are judged alike. n_chars, where there is one, follows
    the text.
    """
    ruled = _apart(docs, lambda own: apply_quality_rules(own).where("kept").withColumn("text", F.col("cleaned")))
    return ruled.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else ruled


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word runs.

    A document is known by its id and text together, so texts that share an id, or have none, are told apart. Of repeated rows one
    stays. Null and empty texts are like no other and stay, once for each id.
    """
    def single(own: DataFrame) -> DataFrame:
        own = own.withColumn("_key", F.xxhash64("doc_id", F.col("text").isNull(), "text"))
        kept = group_near_duplicates(own.select(F.col("_key").alias("doc_id"), "text")).where("kept").select(
            F.col("doc_id").alias("_key")).distinct()
        return own.join(kept, "_key").dropDuplicates(["_key"])

    return _apart(docs, single)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item. Null and empty texts hold none; repeated rows go alike."""
    benchmark = read(spark, folder, "benchmark", "item_id", "text")
    return _apart(docs, lambda own: find_benchmark_passages(own, benchmark).where("not contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by their kind. Every row stays; null and empty texts stay as they are."""
    return _apart(docs, lambda own: redact(own, fit_redactor(own)))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Say how many words of each document the mix takes, and leave out documents of which it takes none.

    Adds size, source_size, target and taken. Null and empty texts have no words and go. A null source is one of its own.
    """
    return _apart(docs, lambda own: mix_sources(own).where("taken > 0"), "size", "source_size", "target", "taken")


STAGES = [("quality rules", clean), ("near duplicates", drop_near_duplicates), ("decontamination", drop_benchmark_leaks),
          ("personal data", redact_personal_data), ("source mix", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; each result is written to the shared work folder."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
