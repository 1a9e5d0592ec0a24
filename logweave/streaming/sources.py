"""Stream sources: files appearing in a folder and Kafka topics.

Every source returns a streaming DataFrame whose columns match the batch
tables, so the same transforms serve both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LINE_RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("file_time", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("value", T.StringType()),
])

XML_RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("file_time", T.TimestampType()),
    T.StructField("xml", T.StringType()),
])


def text_lines(spark: SparkSession, directory: str, files_per_batch: int | None = 1) -> DataFrame:
    """Lines of text files as they appear in ``directory``: file_name, file_time, value.

    With ``files_per_batch=1`` each file is one micro-batch, oldest first.
    """
    r = spark.readStream.format("text")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.load(directory).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"), "value")


def whole_files(spark: SparkSession, directory: str, files_per_batch: int | None = 1,
                glob: str | None = None) -> DataFrame:
    """One row per file appearing in ``directory``: file_name, file_time, xml (the whole text)."""
    r = spark.readStream.format("text").option("wholetext", True)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.load(directory).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"), F.col("value").alias("xml"))


def numbered_text_lines(spark: SparkSession, directory: str, files_per_batch: int | None = 1) -> DataFrame:
    """Lines of text files as they appear, with 1-based line numbers: file_name, file_time, line_no, value.

    Each arriving file is read whole and its lines numbered in order, so
    every line keeps its (file_name, line_no) identity; suited to files of
    bounded size such as time-sliced server logs. A final line break does not
    start an extra line; ``\r\n`` and ``\n`` both end a line.
    """
    files = whole_files(spark, directory, files_per_batch)
    body = F.regexp_replace("xml", r"\r?\n\z", "")
    lines = files.select("file_name", "file_time",
                         F.posexplode(F.split(body, r"\r?\n", -1)).alias("_i", "value"))
    return lines.select("file_name", "file_time", (F.col("_i") + 1).cast("int").alias("line_no"), "value")


def record_files(spark: SparkSession, directory: str, schema: T.StructType,
                 files_per_batch: int | None = 1) -> DataFrame:
    """Records of source files kept as Parquet, read as a stream, oldest Parquet file first.

    A Parquet file may hold several source files, each of them whole. A micro-batch takes ``files_per_batch`` Parquet files.
    """
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(directory).select(*[f.name for f in schema.fields])


def kafka(spark: SparkSession, bootstrap_servers: str, topics: str,
          starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Records of the comma-separated ``topics`` with Kafka's columns.

    ``starting_offsets`` is ``earliest`` or ``latest``; a checkpoint
    overrides it on restart. Needs the Kafka connector on the classpath.
    """
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topics)
         .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load().select(*KAFKA_COLUMNS)


def kafka_record_files(spark: SparkSession, directory: str, topics: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Kafka records kept as Parquet files with Kafka's columns, read as a stream.

    ``directory`` may be a pattern over tables of one or several files each (for
    example ``records/{tweet_messages,audit_messages}.parquet``); ``topics``
    (comma-separated) keeps only those topics, as a subscription would.
    """
    r = spark.readStream.schema(KAFKA_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    df = r.parquet(directory).select(*KAFKA_COLUMNS)
    if topics:
        df = df.where(F.col("topic").isin(*[t.strip() for t in topics.split(",") if t.strip()]))
    return df
