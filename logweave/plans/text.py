"""Text corpus jobs: line matches, word counts, line lengths.

Words are single-space tokens with trailing empty tokens dropped
(``functions.text.words``): case, punctuation, tabs and Unicode forms are
kept, an empty line is the word ``''`` and a line of spaces has no word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import utf16_length, words
from logweave.operators.relational import approx_distinct, count_by_key, count_matching, top_k
from logweave.sources.tables import TEXT_LINES, read_table
from logweave.session import job, work_dir


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_LINES)


@job
def line_match_counts(spark: SparkSession, folder: str,
                      needle_a: str = "a", needle_b: str = "b") -> DataFrame:
    """Lines containing ``needle_a`` and lines containing ``needle_b``, in one scan."""
    lines = text_lines(spark, folder).select("value")
    return count_matching(lines, "value", {"lines_with_a": needle_a, "lines_with_b": needle_b})


def word_rows(lines: DataFrame) -> DataFrame:
    """One row per word occurrence."""
    return lines.select(F.explode(words("value")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences per word; partial counts are combined in each task before the shuffle."""
    return count_by_key(word_rows(lines), "word", "total")


@job
def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the whole corpus as one batch."""
    return count_words(text_lines(spark, folder).select("value"))


@job
def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word."""
    counts = word_counts(spark, folder)
    return top_k(counts, k, [F.desc("total"), F.asc("word")], "rank").select("rank", "word", "total")


@job
def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the number of distinct words (see ``operators.relational.approx_distinct``)."""
    w = word_rows(text_lines(spark, folder).select("value"))
    return w.agg(approx_distinct("word").alias("distinct_words"))


@job
def line_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: line count and min, max and mean UTF-16 line length."""
    lines = text_lines(spark, folder).select("file_name", utf16_length("value").alias("_len"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("_len").alias("min_length"),
        F.max("_len").alias("max_length"), F.avg("_len").alias("avg_length"))


# -------------------------------------------------------------- search index


def write_search_index(lines: DataFrame, out: str) -> None:
    """Store for each word and file how often the word occurs there, and its weight.

    ``weight`` is the occurrences times the log of how rare the word is among the files. The rows are
    sorted and dealt by word, then file, so a lookup reads only the few files whose range holds its words,
    and a word found everywhere is spread over several.
    """
    counts = (lines.select("file_name", F.explode(words("value")).alias("word")).where(F.col("word") != "")
              .groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("occurrences")))
    files = lines.agg(F.count_distinct("file_name").alias("files")).first()["files"]
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_holding"))
    weight = F.col("occurrences") * F.log(F.lit(files) / F.col("_holding"))
    (counts.join(holding, "word").select("word", "file_name", "occurrences", weight.alias("weight"))
     .repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name")
     .write.mode("errorifexists").parquet(out))


def search_files(spark: SparkSession, index: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` files of a stored index that match the words of ``query`` best: file_name, score."""
    asked = [w for w in query.split(" ") if w]
    found = spark.read.parquet(index).where(F.col("word").isin(asked))
    scores = found.groupBy("file_name").agg(F.sum("weight").alias("score"))
    return top_k(scores, k, [F.desc("score"), F.asc("file_name")])


@job
def text_search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Search index over the text files, stored at ``out`` and read back.

    Without ``out`` a fresh work folder is used; an existing one is never overwritten. See ``search_files`` for lookups.
    """
    out = out or work_dir(spark, "text_search_index")
    write_search_index(text_lines(spark, folder).select("file_name", "value"), out)
    return spark.read.parquet(out)
