"""What happens to the rows a job rejects.

By default they are stored: each kind of rejected row goes to its own
Parquet folder ``<quarantine>/<input>``, with the file, line or offset it
came from and a reason. Without a folder from the caller, a fresh one under
the shared checkpoint folder is used; an existing folder is never
overwritten. A caller can also pass ``False`` to leave rejected rows out
without storing them, or ``BadInput.STOP`` to make the job fail at the first one.
"""

from __future__ import annotations

import enum
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import work_dir


class BadInput(enum.Enum):
    """Given instead of a quarantine folder: ``STOP`` fails the job at the first rejected row."""

    STOP = "stop"


Quarantine = str | bool | BadInput | None


def stop_at(rejects: DataFrame) -> None:
    """Raise ValueError with the first of ``rejects``, if there is one."""
    for row in rejects.limit(1).collect():
        raise ValueError(f"rejected input: {row.asDict()}")


def store_rejects(spark: SparkSession, job: str, quarantine: Quarantine, **rejects: DataFrame) -> str | None:
    """Write every ``name=DataFrame`` of rejected rows under the quarantine folder; return that folder."""
    if quarantine is False:
        return None
    if quarantine is BadInput.STOP:
        for df in rejects.values():
            stop_at(df)
        return None
    base = quarantine if isinstance(quarantine, str) else f"{work_dir(spark, job)}/quarantine"
    for name, df in rejects.items():
        df.write.mode("errorifexists").parquet(f"{base.rstrip('/')}/{name}")
    return base


def sort_out(spark: SparkSession, job: str, quarantine: Quarantine, name: str, checked: DataFrame,
             accepted: Sequence[str], rejected: Sequence[str]) -> DataFrame:
    """The ``accepted`` columns of the good rows; the ``rejected`` columns of the others go to the quarantine.

    ``checked`` has a column ``reason``, null for good rows. The input is read and parsed once: what
    both sides need is written to a work folder, without the raw text of good rows, and read from there.
    """
    bad = F.col("reason").isNotNull()
    if quarantine is False:
        return checked.where(~bad).select(*accepted)
    if quarantine is BadInput.STOP:
        failure = F.raise_error(F.concat(F.lit(f"rejected input in {name}: "), "reason")).cast("boolean")
        return checked.where(F.when(bad, failure).otherwise(F.lit(True))).select(*accepted)
    only_bad = [F.when(bad, F.col(c)).alias(c) for c in rejected if c not in accepted and c != "reason"]
    rows = checked.select(*accepted, *only_bad, "reason")
    folder = f"{work_dir(spark, job)}/{name}"
    rows.write.parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    store_rejects(spark, job, quarantine, **{name: stored.where(bad).select(*rejected)})
    return stored.where(~bad).select(*accepted)
