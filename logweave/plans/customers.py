"""Everything known about an account across the tables: an overview, and erasure once it is closed.

Requests and activations belong to the account whose user id they name as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.xml import without_activations
from logweave.operators.relational import rows_where
from logweave.plans.accounts import accepted_accounts, account_quarantine, closed_accounts, current_accounts, parse_accounts
from logweave.plans.activations import (
    accepted_activations, activation_accounts, activation_files, checked_lookup, model_lookup, parse_files, resolve_lookup,
    well_formed)
from logweave.plans.quarantine import Quarantine, store_rejects
from logweave.plans.weblogs import KB_DOC_PATH, accepted_requests, parse_weblog, weblog_lines, weblog_rejects
from logweave.session import job, work_dir
from logweave.sources.tables import ACCOUNT_LINES, ACTIVATION_FILES, WEBLOG_LINES, read_table, table_path


def request_totals(parsed: DataFrame) -> DataFrame:
    """Per signed-in user: requests, last_request and the number of distinct documents requested."""
    document = F.regexp_extract(F.substring_index("path", "?", 1), KB_DOC_PATH, 1)
    return (parsed.where(F.col("user_id").isNotNull())
            .select("user_id", "event_time", F.nullif(document, F.lit("")).alias("doc_id"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"), F.max("event_time").alias("last_request"),
                                    F.count_distinct("doc_id").alias("documents")))


def activation_totals(acts: DataFrame) -> DataFrame:
    """Per account text: activations with a usable time, and the model of the latest one."""
    latest = F.max(F.struct("activated_at", "file_name", "ordinal", "model"))
    return (acts.where(F.col("activated_at").isNotNull()).groupBy(F.col("account").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("activations"), latest["model"].alias("model")))


@job
def account_overview(spark: SparkSession, folder: str, quarantine: Quarantine = None) -> DataFrame:
    """One row per current account: its requests, documents, activations, latest device model and its replacement.

    Logs and activations are reduced to one row per user before they meet the accounts, so the join
    does not feel a user with very many requests. Accounts with neither are kept.
    """
    def accepted(read, *columns: str) -> DataFrame:
        return read(spark, folder, "account_overview", quarantine, *columns)

    activations = accepted(accepted_activations, "account", "activated_at", "file_name", "ordinal", "model")
    lookup = checked_lookup(resolve_lookup(model_lookup(spark, folder)))
    return (current_accounts(accepted(accepted_accounts)).select("user_id", "first_name", "last_name")
            .join(request_totals(accepted(accepted_requests)), "user_id", "left")
            .join(activation_totals(activations), "user_id", "left")
            .join(lookup, "model", "left")
            .select("user_id", "first_name", "last_name", F.coalesce("requests", F.lit(0)).alias("requests"), "last_request",
                    F.coalesce("documents", F.lit(0)).alias("documents"),
                    F.coalesce("activations", F.lit(0)).alias("activations"), "model", "target"))


@job
def account_erasure(spark: SparkSession, folder: str, out: str | None = None,
                    quarantine: Quarantine = None) -> DataFrame:
    """Write copies of the logs, account exports and activation files without the records of closed accounts.

    The copies lie in ``out`` (a fresh work folder when not given) under the names of the tables, with
    the same columns and with the remaining text unchanged; the input is left alone. Lines and files that cannot
    be read are stored in the quarantine, whole, and not copied, as nobody can tell whom they name.
    Returns one row per record that stays: source (table), file_name, position (line or ordinal in the input file)
    and user_id.
    """
    out = out or work_dir(spark, "account_erasure")
    logs, accounts = weblog_lines(spark, folder), read_table(spark, folder, ACCOUNT_LINES)
    files = activation_files(spark, folder)
    malformed = well_formed(parse_files(files), keep=False).select(*files.columns)
    store_rejects(spark, "account_erasure", quarantine, weblog_lines=weblog_rejects(logs),
                  account_lines=account_quarantine(accounts), activation_files=malformed)
    closed = closed_accounts(accounts).checkpoint()

    def store(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
        rows.select(*columns).write.mode("errorifexists").parquet(table_path(out, name))
        return read_table(spark, out, name)

    kept_logs = store(parse_weblog(logs, "value").join(closed, "user_id", "left_anti"), WEBLOG_LINES, logs.columns)
    kept_accounts = store(parse_accounts(accounts, "value").join(closed, "user_id", "left_anti"),
                          ACCOUNT_LINES, accounts.columns)
    acts = activation_accounts(files).select("file_name", "ordinal", F.col("account").alias("user_id")).checkpoint()
    gone = acts.join(closed, "user_id", "left_semi").groupBy("file_name").agg(F.collect_set("ordinal").alias("_gone"))
    cleaned = files.join(gone, "file_name", "left").select(
        "file_name", "file_time", F.struct(without_activations("xml", "_gone").alias("xml")).alias("_file"))
    store(rows_where(cleaned, "_file", lambda f: f["xml"].isNotNull()).select("file_name", "file_time", "_file.xml"),
          ACTIVATION_FILES, files.columns)

    def records(rows: DataFrame, source: str, position: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), "file_name", F.col(position).alias("position"), "user_id")

    return (records(parse_weblog(kept_logs), WEBLOG_LINES, "line_no")
            .unionByName(records(parse_accounts(kept_accounts), ACCOUNT_LINES, "line_no"))
            .unionByName(records(acts.join(closed, "user_id", "left_anti"), ACTIVATION_FILES, "ordinal")))
