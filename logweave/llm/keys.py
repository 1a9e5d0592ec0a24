"""Row keys, table paths and stored intermediate results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import session


def row_key(*columns: str | Column) -> Column:
    """A 64-bit key of the given columns: equal rows share it, whatever their id.

    Results computed apart from the texts are joined back on it together with
    the id, so repeated ids and repeated rows neither multiply nor mix.
    """
    return F.xxhash64(*columns)


def keyed_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows of ``docs`` as ``row``, and the ``row_key`` of the given columns.

    In this form rows can meet results of any column names; ``select("row.*")`` gives them back.
    """
    return docs.select(F.struct("*").alias("row"), row_key(*columns).alias("row_key"))


def table(spark: SparkSession, folder: str, name: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of a stored table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from these files: they are not recomputed, and a lost
    executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = session.work_dir(session.prepare(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
