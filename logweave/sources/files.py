"""Batch readers for raw files: text lines, whole documents and the lookup file.

They return the same columns as the stored tables, so every job runs
unchanged on files as they are delivered.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files at ``path`` (a file, folder or glob): file_name, file_time, value.

    Large files are split across tasks; line numbers are not available in this form.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"), "value")


def whole_documents(spark: SparkSession, path: str, column: str = "xml") -> DataFrame:
    """One row per file with its whole text: file_name, file_time and ``column``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"), F.col("value").alias(column))


def xml_elements(spark: SparkSession, path: str, tag: str) -> DataFrame:
    """One row per element ``tag`` at any depth of the XML files at ``path``: file_name, file_time, element.

    The files are cut at the opening tags by the text reader, so one very large file is read by many
    tasks, and a file may hold any number of documents. ``element`` is the element's own
    text, null where it does not end before the next one begins (a truncated file). Suited to exports of flat
    records: elements of this name must not hold each other, nor be quoted in comments or CDATA sections.
    """
    attributes = r"""(?:\s+[^\s=<>/]+\s*=\s*(?:"[^"<]*"|'[^'<]*'))*\s*"""
    pieces = spark.read.text(path, lineSep=f"<{tag}").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"), "value")
    whole = F.regexp_extract("value", rf"(?s)\A{attributes}(?:/>|>.*?</{re.escape(tag)}\s*>)", 0)
    return (pieces.where(F.col("value").rlike(rf"\A{attributes}/?>|\A\s+[^\s<>]+=[^<]*\z"))
            .select("file_name", "file_time", F.when(whole != "", F.concat(F.lit(f"<{tag}"), whole)).alias("element")))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of small files with their 1-based line numbers: file_name, line_no, value.

    Each file is read whole and its lines numbered in order, so this suits
    reference files such as the model lookup, whose line order decides which
    of two entries wins. A final line break does not start an extra line.
    """
    docs = whole_documents(spark, path, "_text")
    body = F.regexp_replace("_text", r"\r?\n\z", "")
    return (docs.select("file_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("_i", "value"))
            .select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "value"))
