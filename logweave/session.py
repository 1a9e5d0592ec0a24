"""Session defaults and the shared work folder.

Jobs that write tables, checkpoints or staged files put them under the
folder the cluster names in ``spark.checkpoint.dir``; it must be shared by
all executors. ``work_dir`` reads that setting from the running session.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

JobFn = TypeVar("JobFn", bound=Callable)

# Settings every job relies on. The session zone must be UTC: dates are
# formatted from wall-clock text and daylight-saving gaps would shift them.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows may hold whole files, so their number alone would not bound what a Python worker holds.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}



def configure(spark: SparkSession) -> SparkSession:
    """Apply the defaults to a session that was built elsewhere.

    The state store provider is recorded in each streaming checkpoint, so
    changing it affects only queries started from a fresh checkpoint.
    """
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def builder(app_name: str = "logweave", master: str | None = None) -> SparkSession.Builder:
    """A session builder carrying the defaults; the caller adds cluster settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in SESSION_DEFAULTS.items():
        b = b.config(key, value)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a job must not fall back to a folder that only
    one machine can see.
    """
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return str(opt.get())
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return str(jsc.sc().getCheckpointDir().get())
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def _ensure_checkpoint_root(spark: SparkSession) -> None:
    """Keep the cluster's checkpoint folder; only a local session without one gets a fresh folder."""
    try:
        checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def prepare(spark: SparkSession) -> SparkSession:
    """Session defaults plus a checkpoint folder, as every job expects."""
    configure(spark)
    _ensure_checkpoint_root(spark)
    return spark


def job(fn: JobFn) -> JobFn:
    """Mark a job entry point ``fn(spark, ...)``: the session is prepared before it runs."""
    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        return fn(prepare(spark), *args, **kwargs)
    return run


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/logweave/{job}/{uuid.uuid4().hex}"
