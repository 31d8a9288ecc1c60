"""Line-first cleaning: drop bad lines by rule, then reject documents that lose too much of their text.

Everything is a column expression over one row, so documents are never shuffled or exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import let, read

WORD = r"[^ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"
#: Separators of menus and tables, runs of symbols, and shouting.
NOISE = r"\s[|»›•·]\s|[#*$%&<>]{2,}|!!"
SENTENCE_END = r"""[.!?…:;。！？।]["'”’»)\]]*\s*$"""
#: Wording of notices that sites put around an article.
BOILERPLATE = (r"(?i)\b(all rights reserved|licensed under|terms of (use|service)|privacy policy|cookie(s| policy)\b"
               r"|sign up for our newsletter|enable javascript|skip to (main )?content|share (this|on)\b)")
#: Words of a line that one such wording accounts for; a notice has it in every sentence or so.
BOILERPLATE_WORDS = 10
#: A line without an end of sentence passes from this many words on.
LONG_LINE_WORDS = 10


def _symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more.

    A window's hash gives up as many low bits as its position needs. Sorting these numbers puts equal windows side
    by side and keeps their positions, at the cost of sorting plain integers. The few windows found so are compared
    again by their whole hashes, since in a text of millions of words different ones share a shortened hash.
    """
    whole = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def masked(mask: Column) -> Column:
        key = lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(mask)
        keys = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                           lambda word, i: key(word, i).bitwiseOR(i.cast("long")))
        return let(F.sort_array(keys), twice(mask))

    def twice(mask: Column):
        same = lambda a, b: a.bitwiseXOR(b) < -mask
        positive = lambda a, b: F.coalesce(same(a, b) & (a.bitwiseXOR(b) >= 0), F.lit(False))
        return lambda keys: let(F.sort_array(F.transform(
            F.filter(keys, lambda k, i: positive(k, F.get(keys, i - 1)) | positive(k, F.get(keys, i + 1))),
            lambda k: F.struct(whole(k.bitwiseAND(-mask - 1).cast("int")).alias("hash"), k.bitwiseAND(-mask - 1).alias("at")))),
            confirmed)

    def confirmed(found: Column) -> Column:
        equal = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
        return let(F.sort_array(F.transform(
            F.filter(found, lambda w, i: equal(w, F.get(found, i - 1)) | equal(w, F.get(found, i + 1))), lambda w: w["at"])), covered)

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    return let(-F.pow(F.lit(2), F.length(F.bin(F.size(words)))).cast("long"), masked)


def good_line(line: Column) -> Column:
    """Whether a line reads like running text. Lines that fail are menus, tables, noise, shouting or notices.

    A long line that only mentions a notice's wording passes: more than half of its words have to belong to notices.
    """
    def judge(n: Column) -> Column:
        sentence = (n >= LONG_LINE_WORDS) | F.right(line, F.lit(6)).rlike(SENTENCE_END)
        notices = F.regexp_count(line, F.lit(BOILERPLATE)) * BOILERPLATE_WORDS
        return sentence & (F.regexp_count(line, F.lit(NOISE)) * 4 <= n) & (notices * 2 <= n)

    return let(F.regexp_count(line, F.lit(WORD)), judge)


def apply_quality_rules(docs: DataFrame, min_kept: float = 0.5) -> DataFrame:
    """Add measures, the cleaned text and the verdict to each document.

    cleaned: the good lines of ``text``, joined by line breaks; null for a null text.
    kept: false with fewer than 50 words, with more than half of all words in repeated 3-word windows, or if
    the good lines hold less than min_kept of the text's characters in words. A null or empty text isn't kept.
    Input columns named like the new ones are replaced; all others, nulls and repeated rows pass through.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def lined(lines: Column) -> Column:
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                        F.array_join(F.filter(lines, good_line), "\n").alias("good"))

    rows = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    rows = rows.withColumns({"n_words": F.size("_words").cast("long"),
                             "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                             "n_symbols": _symbols(text).cast("long")})
    rows = rows.withColumn("n_repeat_words", let(F.col("_words"), _repeated_words)).drop("_words").withColumn(
        "_lines", let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lined))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    left = F.length(F.regexp_replace("_lines.good", r"[ \t\n\x0B\f\r]+", ""))
    return rows.withColumns({
        "n_dup_lines": F.col("_lines.n_dup_lines"), "base_failed": failed,
        "kept": ~failed & (left >= F.col("word_chars") * min_kept),
        "cleaned": F.when(F.col("text").isNotNull(), F.col("_lines.good"))}).drop("_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_quality_rules(read(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
