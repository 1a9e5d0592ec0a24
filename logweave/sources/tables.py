"""Stored input tables.

Each raw input is kept as one Parquet table per name in a folder, holding
the records the way the jobs receive them (lines of files, whole XML files,
Kafka records). Only the columns a job selects are read from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEBLOG_LINES = "weblog_lines"
ACCOUNT_LINES = "account_lines"
ACTIVATION_FILES = "activation_files"
MODEL_LOOKUP = "model_lookup"
TWEET_MESSAGES = "tweet_messages"
AUDIT_MESSAGES = "audit_messages"
TEXT_LINES = "text_lines"
PERSON_JSON = "person_json"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a table whose few large row groups would leave parsing to a few tasks.

    For callers who know their table is stored that way: it shuffles every row.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
