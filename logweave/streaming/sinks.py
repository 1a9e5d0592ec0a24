"""Sinks for micro-batches.

Every sink here is replay-safe: a batch that is run again after a failure
or restart replaces what its first attempt wrote instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.plans.quarantine import BadInput, stop_at

BATCH_ID = "batch_id"
MICRO_BATCH = "micro_batch"


def write_batch(df: DataFrame, batch_id: int, table: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write one batch's rows into ``table`` under its ``batch_id``.

    A re-run of the batch replaces exactly its own folders and never touches
    those of other batches: without further partition columns the folder
    ``batch_id=<n>`` is overwritten directly; with them, partitions are
    replaced dynamically under ``<col>=<value>/batch_id=<n>``. Rows that carry a
    ``batch_id`` of their own (see ``number_files``) keep it, under ``micro_batch=<n>``. A
    batch written in several parts overwrites with the first and appends the others.
    """
    if not partition_by:
        folder = MICRO_BATCH if BATCH_ID in df.columns else BATCH_ID
        df.write.mode(mode).parquet(f"{table.rstrip('/')}/{folder}={batch_id}")
        return
    (df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_ID).parquet(table))


def number_files(batch: DataFrame, micro_batch: int, progress: str) -> DataFrame:
    """``file_name`` and ``batch_id`` of the files in a micro-batch: 0, 1, 2 and so on in order of arrival.

    So each file is a batch of its own, however many of them one micro-batch takes. The numbers are kept in
    ``progress``: the next micro-batch goes on from there, also after a restart, and a replay gives the
    same ones. A micro-batch without rows is an empty file and takes a number too.
    """
    spark, folder = batch.sparkSession, f"{progress.rstrip('/')}/{MICRO_BATCH}="
    used = spark.read.parquet(f"{folder}{micro_batch - 1}").agg(F.max(BATCH_ID)).first()[0] + 1 if micro_batch else 0
    arrived = batch.groupBy("file_name").agg(F.min("file_time").alias("file_time"))
    order = Window.orderBy("file_time", "file_name")  # over one short row a file
    (spark.range(1).join(arrived, F.lit(True), "left")
     .select("file_name", (F.row_number().over(order) - 1 + F.lit(used)).cast("bigint").alias(BATCH_ID))
     .write.mode("overwrite").parquet(f"{folder}{micro_batch}"))
    return spark.read.parquet(f"{folder}{micro_batch}")


def reject_batch(rejects: DataFrame, batch_id: int, quarantine: str | BadInput) -> None:
    """Store a batch's rejected rows in ``quarantine``, or fail the stream at the first one (``BadInput.STOP``).

    Called before anything else of the batch is written, so a stream that stops has stored nothing of it
    and takes it up again when restarted.
    """
    if quarantine is BadInput.STOP:
        stop_at(rejects)
    else:
        write_batch(rejects, batch_id, quarantine)


def show(df: DataFrame, batch_id: int, rows: int) -> None:
    """Print at most ``rows`` rows of a batch, as a console sink does."""
    if rows > 0:
        print(f"-------- batch {batch_id} --------")
        df.show(rows, truncate=False)


def show_files(df: DataFrame, files: DataFrame, rows: int) -> None:
    """Print at most ``rows`` rows of every ``batch_id`` in ``df``; ``files`` comes from ``number_files``."""
    if rows > 0:
        nth = F.row_number().over(Window.partitionBy(BATCH_ID).orderBy(BATCH_ID))
        first = df.withColumn("_nth", nth).where(F.col("_nth") <= rows).drop("_nth")
        first.orderBy(BATCH_ID).show(files.count() * rows, truncate=False)


def append_once(df: DataFrame, batch_id: int, stored: Callable[[], DataFrame | None],
                append: Callable[[DataFrame], None], key: list[str]) -> None:
    """Append a batch to a store, skipping rows the store already holds for this batch.

    Rows carry ``batch_id``. ``stored`` returns the store's rows (or None
    before the first write); only its rows of this batch id are read back, so
    the filter reaches the store. A batch replayed after a partial write adds
    only what is missing. This assumes one writer per store.
    """
    rows = df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    existing = stored()
    if existing is not None:
        done = existing.where(F.col(BATCH_ID) == F.lit(batch_id)).select(BATCH_ID, *key)
        rows = rows.join(done, [BATCH_ID, *key], "left_anti").select(*rows.columns)
    append(rows)


def jdbc_append_once(df: DataFrame, batch_id: int, url: str, table: str,
                     properties: dict[str, str], key: list[str]) -> None:
    """``append_once`` into the database table ``table`` over JDBC."""
    spark = df.sparkSession

    def stored() -> DataFrame | None:
        try:
            existing = spark.read.jdbc(url, table, properties=properties)
            existing.schema  # resolves the table; fails when it does not exist yet
            return existing
        except Exception as err:
            text = str(err).lower()
            if "exist" in text or "not found" in text:
                return None
            raise

    append_once(df, batch_id, stored,
                lambda rows: rows.write.jdbc(url, table, mode="append", properties=properties), key)
