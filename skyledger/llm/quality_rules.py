"""Line-first cleaning: bad lines are removed, and a document that loses too much text is rejected.

A line fails when it does not read like prose (no closing punctuation, or runs of
symbols after many words), when it is navigation (words between separators), or
when it is boilerplate (a stock phrase in a short line, or a repeat of an earlier
line). Everything is a column expression over one row; nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import SPACES, let, read_documents, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50

WORD = r"[^\x20\x09-\x0D]+"
CLOSING = r"[.!?:;…。！？)\]\"'”’»]"
SYMBOL_RUN = r"[^\p{L}\p{N}\s]{2,}"
SEPARATOR = r"(?:^|\s)[|>»›·•/]+(?=\s|$)"
# Phrases that mark page furniture when they stand in a short line.
PHRASES = (
    "all rights reserved",
    "accept cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "log in",
    "privacy policy",
    "read more",
    "share this",
    "sign up",
    "subscribe to our",
    "terms of service",
    "terms of use",
)
SHORT_LINE_CHARS = 200


def line_failure(line: Column) -> Column:
    """The name of the first rule that a line with text breaks, or null; the cheap rules come first."""
    last = F.right(F.rtrim(F.translate(line, "\t\r", "  ")), F.lit(1))
    lower = F.lower(line)
    stock = reduce(or_, [lower.contains(phrase) for phrase in PHRASES])

    def by_counts(words: Column) -> Column:
        return F.when(5 * F.regexp_count(line, F.lit(SEPARATOR)) >= words, F.lit("navigation")).when(
            4 * F.regexp_count(line, F.lit(SYMBOL_RUN)) >= words, F.lit("symbols")
        )

    return (
        F.when(~last.rlike(CLOSING), F.lit("unfinished"))
        .when((F.length(line) <= SHORT_LINE_CHARS) & stock, F.lit("boilerplate"))
        .otherwise(let(F.regexp_count(line, F.lit(WORD)), by_counts))
    )


def clean_lines(text: Column) -> Column:
    """The lines of a text that pass every rule, in order; repeats of an earlier line are dropped."""
    lines = F.filter(F.array_distinct(F.split(text, "\n")), lambda line: F.length(F.trim(line)) > 0)
    return F.filter(lines, lambda line: line_failure(line).isNull())


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in the text.

    A window's position takes the low bits of its 64-bit hash, so one sort of whole
    numbers brings equal windows together. A marked window then counts the words up
    to the next marked one, three at most.
    """

    def marked(ordered: Column, low: Column) -> Column:
        equal = lambda window, k: F.get(ordered, k).bitwiseXOR(window).between(F.lit(0), low)
        twice = F.filter(ordered, lambda window, k: equal(window, k - 1) | equal(window, k + 1))
        return F.sort_array(F.transform(twice, lambda window: window.bitwiseAND(low)))

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def windows(low: Column) -> Column:
        placed = F.transform(
            F.sequence(F.lit(0).cast("long"), F.size(words) - F.lit(3).cast("long")),
            lambda i: F.xxhash64(*[F.get(words, (i + k).cast("int")) for k in range(3)]).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i),
        )
        return let(F.sort_array(placed), lambda ordered: marked(ordered, low))

    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(F.size(words))).cast("int")) - 1
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(let(low, windows), covered))


def judge_documents(docs: DataFrame, max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """Counts, cleaned text and verdict for every row of `docs` (doc_id, text).

    base_failed marks texts of fewer than 50 words or with more than half of their
    words in repeated windows. kept is false for those, and for documents whose
    clean lines hold less than the allowed share of the text. A null or empty text
    has no words and is rejected. Repeated rows are judged alike; other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        let(words_of(text), counted).alias("counts"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.array_join(clean_lines(text), "\n").alias("clean_text"),
    )
    clean_chars = F.char_length(F.regexp_replace("clean_text", SPACES, ""))
    rows = rows.select("doc_id", "counts.*", "n_symbols", "n_dup_lines", "clean_text", clean_chars.cast("long").alias("clean_chars"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = 100 * F.col("clean_chars") >= (100 - max_lost_percent) * F.col("word_chars")
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdicts for all stored documents."""
    return judge_documents(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_chars"
    )
