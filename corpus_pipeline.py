"""From raw documents to a training mix: filter, de-duplicate, decontaminate, redact and mix.

Each stage takes (spark, documents, folder of the stored tables) and returns
documents; ``run`` writes every stage's result to the shared work folder
and starts the next one from these files. The last stage adds its rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import contamination, mixing, near_duplicates, quality, secrets
from logweave.llm.keys import row_key, stored, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = table(spark, folder, "labels", ["doc_id", "quality"]).where("quality = 1")
    judged = quality.judge(docs, quality.trusted_ratio(docs, trusted), result="_verdict")
    return judged.where("_verdict.kept").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a notable part."""
    benchmark = table(spark, folder, "benchmark", ["item_id", "text"])
    found = contamination.verdicts(contamination.contamination(docs, benchmark)).where("contaminated")
    return docs.withColumn("_row_key", row_key("doc_id", "text")).join(
        found.select(F.col("row_key").alias("_row_key")), "_row_key", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking credentials replaced."""
    length = F.coalesce(F.length("text").cast("long"), "n_chars")
    return secrets.redacted(docs).withColumn("n_chars", length)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated at the rates that even out the mix of languages."""
    return mixing.mixed(docs, docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
