"""Device activations: XML exports, model counts and lookup translation.

An activation is every ``activation`` element at any depth of a well-formed
document; its model is the concatenated text of its direct ``model``
children (see ``functions.xml``). Files that are not well-formed contribute
nothing and are set aside. The model lookup is a space-separated file in
which the last line of a repeated model wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import split_fields
from logweave.functions.xml import ROW_TAG, element_fields, parse_activation_document
from logweave.operators.relational import bounded_broadcast, count_by_key, latest_per_key, rows_where, top_k
from logweave.plans.accounts import account_lines, latest_accounts, parse_accounts
from logweave.plans.quarantine import Quarantine, sort_out, store_rejects
from logweave.sources.files import xml_elements
from logweave.sources.tables import ACTIVATION_FILES, MODEL_LOOKUP, read_table
from logweave.session import job

# The lookup is a small reference file; it is broadcast only below this many rows.
LOOKUP_BROADCAST_ROWS = 1_000_000


def parse_files(files: DataFrame) -> DataFrame:
    """Per file: file_name, file_time, xml and the parsed ``_doc`` struct."""
    return files.withColumn("_doc", parse_activation_document("xml"))


def well_formed(docs: DataFrame, keep: bool = True) -> DataFrame:
    """Parsed files that are (or, with ``keep=False``, are not) well-formed.

    Selected behind a generator so the parser runs once per file and never
    inside a predicate pushed below the scan's redistribution.
    """
    return rows_where(docs, "_doc", (lambda d: d["well_formed"]) if keep else (lambda d: ~d["well_formed"]))


def activations(files: DataFrame) -> DataFrame:
    """One row per activation of the well-formed files: file_name, ordinal (1-based), model."""
    docs = well_formed(parse_files(files.select("file_name", "xml")))
    return (docs.select("file_name", F.posexplode("_doc.models").alias("_pos", "model"))
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("ordinal"), "model"))


def activation_accounts(files: DataFrame) -> DataFrame:
    """One row per activation of the well-formed files: file_name, ordinal, account, model, activated_at."""
    return _flattened(files.select("file_name", "xml"), ["file_name"])


def timed_activations(files: DataFrame) -> DataFrame:
    """The same with the arrival time of the file: file_name, file_time, ordinal, account, model, activated_at."""
    return _flattened(files.select("file_name", "file_time", "xml"), ["file_name", "file_time"])


def _flattened(files: DataFrame, keep: list[str]) -> DataFrame:
    docs = well_formed(parse_files(files))
    fields = F.arrays_zip(F.col("_doc.accounts").alias("account"), F.col("_doc.models").alias("model"),
                          F.col("_doc.timestamps").alias("timestamp"))
    return (docs.select(*keep, F.posexplode(fields).alias("_pos", "_a"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("ordinal"), F.col("_a.account").alias("account"),
                    F.col("_a.model").alias("model"), activation_time(F.col("_a.timestamp")).alias("activated_at")))


def activation_time(timestamp: Column) -> Column:
    """Instant of a timestamp attribute: one to ten ASCII digits, seconds since 1970; else null."""
    return F.timestamp_seconds(F.when(timestamp.rlike(r"\A[0-9]{1,10}\z"), timestamp.cast("bigint")))


def archived_activations(spark: SparkSession, path: str) -> DataFrame:
    """One row per activation in XML files of any size at ``path``: file_name, account, model, activated_at.

    Files are split over tasks at the activations, so no task holds a whole file; the price is that
    an activation's position in its file is not known, and that in a truncated file
    all activations before the cut count. Elements that are not well-formed are left out.
    """
    fields = element_fields(F.col("element"))
    return (xml_elements(spark, path, ROW_TAG).where(F.col("element").isNotNull())
            .select("file_name", F.struct(*[c.alias(name) for name, c in fields.items()]).alias("_a"))
            .where(F.col("_a.model").isNotNull())
            .select("file_name", "_a.account", "_a.model", activation_time(F.col("_a.timestamp")).alias("activated_at")))


def archive_model_counts(spark: SparkSession, path: str) -> DataFrame:
    """Activations of every model in XML files of any size at ``path``."""
    return model_counts_of(archived_activations(spark, path))


def bad_files(files: DataFrame) -> DataFrame:
    """Files whose xml is not a well-formed document, with arrival time and length."""
    docs = well_formed(parse_files(files.select("file_name", "file_time", "xml")), keep=False)
    return (docs.select("file_name", "file_time", F.length("xml").cast("bigint").alias("length")))


def activation_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACTIVATION_FILES)


def accepted_activations(spark: SparkSession, folder: str, job: str, quarantine: Quarantine, *columns: str) -> DataFrame:
    """``columns`` of the stored activations; files that are not well-formed are quarantined in the same pass.

    The columns are those of ``activation_accounts``.
    """
    docs = parse_files(activation_files(spark, folder).select("file_name", "file_time", "xml"))
    good = F.col("_doc.well_formed")
    fields = F.arrays_zip(F.col("_doc.accounts").alias("account"), F.col("_doc.models").alias("model"),
                          F.col("_doc.timestamps").alias("timestamp"))
    nothing = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("account", "model", "timestamp")]))
    rows = docs.select("file_name", "file_time", F.length("xml").cast("bigint").alias("length"),
                       F.when(~good, F.lit("not well-formed XML")).alias("reason"),
                       F.posexplode(F.when(good, fields).otherwise(nothing)).alias("_pos", "_a"))
    checked = rows.select("file_name", "file_time", "length", "reason", (F.col("_pos") + 1).cast("int").alias("ordinal"),
                          "_a.account", "_a.model", activation_time(F.col("_a.timestamp")).alias("activated_at"))
    return sort_out(spark, job, quarantine, ACTIVATION_FILES, checked, columns, ["file_name", "file_time", "length"])


@job
def activation_models_extract(spark: SparkSession, folder: str, quarantine: Quarantine = None) -> DataFrame:
    """Activation XML files flattened to one row per activation element with its model text."""
    return accepted_activations(spark, folder, "activation_models_extract", quarantine, "file_name", "ordinal", "model")


@job
def xml_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Activation files that are not well-formed XML, set aside for inspection."""
    return bad_files(activation_files(spark, folder))


@job
def activations_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: whether it parses and how many activation elements it holds."""
    docs = parse_files(activation_files(spark, folder).select("file_name", "xml"))
    n = F.when(F.col("_doc.well_formed"), F.size("_doc.models")).otherwise(F.lit(0))
    return docs.select("file_name", F.col("_doc.well_formed").alias("well_formed"),
                       n.cast("bigint").alias("activations"))


def model_counts_of(acts: DataFrame) -> DataFrame:
    return count_by_key(acts, "model", "activations")


@job
def model_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Activations of every model, no limit."""
    return model_counts_of(activations(activation_files(spark, folder)))


@job
def top_activation_models(spark: SparkSession, folder: str, k: int = 5, quarantine: Quarantine = None) -> DataFrame:
    """The ``k`` most activated models, ties broken by model text; malformed files are quarantined."""
    counts = model_counts_of(accepted_activations(spark, folder, "top_activation_models", quarantine, "model"))
    return top_k(counts, k, [F.desc("activations"), F.asc("model")]).select("activations", "model")


@job
def top_models_approx(spark: SparkSession, folder: str, k: int = 5, tracked: int = 10_000) -> DataFrame:
    """Approximate top ``k`` models from a mergeable frequent-items sketch.

    Each task summarises its activations in a sketch of at most ``tracked``
    items; sketches merge, so no per-model shuffle happens. Counts are exact
    while the number of distinct models stays below ``tracked``, and otherwise
    within the sketch's stated error.
    """
    acts = activations(activation_files(spark, folder))
    top = acts.agg(F.expr(f"approx_top_k(model, {k}, {tracked})").alias("_top"))
    return (top.select(F.explode("_top").alias("_t"))
            .select(F.col("_t.item").alias("model"), F.col("_t.count").cast("double").alias("activations")))


# ------------------------------------------------------------------ lookup


def _lookup_tokens(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", "value", split_fields("value", " ").alias("_t"))


def resolve_lookup(lines: DataFrame) -> DataFrame:
    """model -> target from lines with at least two space tokens; the greatest line_no wins."""
    good = (_lookup_tokens(lines).where(F.size("_t") >= 2)
            .select(F.get("_t", 0).alias("model"), F.get("_t", 1).alias("target"), "line_no"))
    return latest_per_key(good, "model", ["line_no"]).select("model", "target", "line_no")


def lookup_quarantine(lines: DataFrame) -> DataFrame:
    """Lookup lines with fewer than two tokens."""
    return (_lookup_tokens(lines).where(F.size("_t") < 2)
            .select("line_no", "value", F.lit("fewer than 2 space-separated tokens").alias("reason")))


def model_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_LOOKUP).select("line_no", "value")


@job
def model_lookup_resolve(spark: SparkSession, folder: str, quarantine: Quarantine = None) -> DataFrame:
    """The model-to-target lookup; for a repeated model the last line wins."""
    lines = model_lookup(spark, folder)
    store_rejects(spark, "model_lookup_resolve", quarantine, model_lookup=lookup_quarantine(lines))
    return resolve_lookup(lines)


def checked_lookup(lookup: DataFrame) -> DataFrame:
    """The resolved lookup (model, target), marked for broadcast once its size is checked."""
    return bounded_broadcast(lookup.select("model", "target"), LOOKUP_BROADCAST_ROWS)


def translate(acts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Activations whose model equals a lookup model exactly, with its target.

    ``lookup`` comes from ``checked_lookup``.
    """
    return acts.join(lookup, "model", "inner")


def untranslated(acts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Activations with no lookup entry, with reason ``unknown model``."""
    return acts.join(lookup.select("model"), "model", "left_anti").withColumn("reason", F.lit("unknown model"))


@job
def activation_targets(spark: SparkSession, folder: str, quarantine: Quarantine = None) -> DataFrame:
    """Each activation's model translated through the lookup; unknown models are quarantined."""
    acts = activations(activation_files(spark, folder))
    lookup = checked_lookup(resolve_lookup(model_lookup(spark, folder)))
    checked = acts.join(lookup, "model", "left").withColumn(
        "reason", F.when(F.col("target").isNull(), F.lit("unknown model")))
    return sort_out(spark, "activation_targets", quarantine, "activations", checked,
                    ["file_name", "ordinal", "model", "target"], ["file_name", "ordinal", "model", "reason"])


@job
def unknown_models(spark: SparkSession, folder: str) -> DataFrame:
    """Activation models the lookup does not cover, with their counts."""
    lookup = checked_lookup(resolve_lookup(model_lookup(spark, folder)))
    return model_counts(spark, folder).join(lookup.select("model"), "model", "left_anti")


@job
def target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Translated activations per lookup target, from the counts per model."""
    lookup = checked_lookup(resolve_lookup(model_lookup(spark, folder)))
    return (model_counts(spark, folder).join(lookup, "model")
            .groupBy("target").agg(F.sum("activations").cast("bigint").alias("activations")))


@job
def activations_by_postal_code(spark: SparkSession, folder: str) -> DataFrame:
    """Activations per postal code of the activating account.

    An activation's ``account``, without surrounding white space, is matched as
    exact text against the user ids of the current account table (the last line
    per user id); activations with no matching account are left out. Activations are counted per account
    before the join, so the join meets one row per account, and a busy
    account adds no skew to it.
    """
    trimmed = F.regexp_replace("account", r"^\s+|\s+$", "")
    per_account = count_by_key(activation_accounts(activation_files(spark, folder))
                               .where(F.col("account") != "").withColumn("account", trimmed), "account", "activations")
    current = latest_accounts(account_lines(spark, folder)).select(
        F.col("user_id").alias("account"), "postal_code")
    return (per_account.join(current, "account")
            .groupBy("postal_code").agg(F.sum("activations").cast("bigint").alias("activations")))


@job
def activation_account_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, activations whose account text is on no account line, and how many such texts there are.

    Finds devices activated against unknown accounts. Texts are compared as
    they stand, so ``7``, ``007`` and `` 7`` differ; an activation without an account has
    the text ``''``. Activations are counted per model and account before the
    join, so neither a common model nor a busy account weighs on it.
    """
    pairs = count_by_key(activation_accounts(activation_files(spark, folder)), ["model", "account"], "n")
    known = parse_accounts(account_lines(spark, folder)).select(F.col("user_id").alias("account")).distinct()
    return (pairs.join(known, "account", "left_anti").groupBy("model")
            .agg(F.sum("n").cast("bigint").alias("activations"), F.count(F.lit(1)).alias("accounts")))
