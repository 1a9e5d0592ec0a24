"""Audit messages from the Kafka topic ``audit``, flattened to 17 string columns.

Only ``data[0]`` is read, with its first three ``codes`` and first two
``dates``; later elements and unknown fields are ignored. A message is
valid when it is a JSON object with string ``header.security.userId`` and
``organization``, a non-empty ``data`` whose first element holds string
``id``, ``lastModified``, ``properties.action``, ``category``,
``subCategory``, ``scope.chainCode`` and ``propertyCode``, at least three
codes and two dates, and a real date-time in the first 19 characters of
``lastModified``. An explicit JSON null counts as missing. Invalid messages
are quarantined with their raw text and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import json as J
from logweave.functions.dates import date_key, time_key, wall_clock
from logweave.operators.relational import count_by_key, latest_per_key, rows_where, top_k
from logweave.sources.tables import AUDIT_MESSAGES, read_table
from logweave.session import job

AUDIT_COLUMNS = ["id", "chain", "hotel", "brand", "region", "category", "subCategory", "userId",
                 "organization", "action", "creationDate", "creationTime", "code1", "code2", "code3",
                 "date1", "date2"]

# Declared schema of the stored table; partition discovery would read
# creationDate back as an integer and lose its text form.
AUDIT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in AUDIT_COLUMNS])

PARTITION_COLUMN = "creationDate"

D0 = "$.data[0]"

# Required string fields, in the order they are checked.
REQUIRED_STRINGS = [
    ("$.header.security.userId", "header.security.userId"),
    ("$.header.security.organization", "header.security.organization"),
    (f"{D0}.id", "data[0].id"),
    (f"{D0}.lastModified", "data[0].lastModified"),
    (f"{D0}.properties.action", "data[0].properties.action"),
    (f"{D0}.properties.category", "data[0].properties.category"),
    (f"{D0}.properties.subCategory", "data[0].properties.subCategory"),
    (f"{D0}.scope.chainCode", "data[0].scope.chainCode"),
    (f"{D0}.scope.propertyCode", "data[0].scope.propertyCode"),
]


def audit_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AUDIT_MESSAGES)


def _s(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "string")


def _reason(doc: Column, last_modified: Column) -> Column:
    r = F.when(doc.isNull(), F.lit("null value or not JSON"))
    r = r.when(~J.is_object(doc), F.lit("value is not a JSON object"))
    r = r.when(F.coalesce(J.array_size(doc, "$.data"), F.lit(0)) == 0, F.lit("data missing or empty"))
    for path, label in REQUIRED_STRINGS:
        r = r.when(~J.is_string(doc, path), F.lit(f"{label} missing or not a string"))
    r = r.when(F.coalesce(J.array_size(doc, f"{D0}.properties.codes"), F.lit(0)) < 3,
               F.lit("fewer than 3 codes"))
    r = r.when(F.coalesce(J.array_size(doc, f"{D0}.properties.dates"), F.lit(0)) < 2,
               F.lit("fewer than 2 dates"))
    return r.when(last_modified.isNull(), F.lit("lastModified is not a real date-time"))


def _record(doc: Column) -> Column:
    """Struct of ``_reason`` (null when valid), ``_last_modified`` and the 17 columns."""
    def build(lm: Column) -> Column:
        p, s = f"{D0}.properties", f"{D0}.scope"
        cols = {
            "id": _s(doc, f"{D0}.id"),
            "chain": _s(doc, f"{s}.chainCode"),
            "hotel": _s(doc, f"{s}.propertyCode"),
            "brand": _s(doc, f"{s}.brandCode"),
            "region": _s(doc, f"{s}.regionCode"),
            "category": _s(doc, f"{p}.category"),
            "subCategory": _s(doc, f"{p}.subCategory"),
            "userId": _s(doc, "$.header.security.userId"),
            "organization": _s(doc, "$.header.security.organization"),
            "action": _s(doc, f"{p}.action"),
            "creationDate": date_key(lm),
            "creationTime": time_key(lm),
            "code1": _s(doc, f"{p}.codes[0]"),
            "code2": _s(doc, f"{p}.codes[1]"),
            "code3": _s(doc, f"{p}.codes[2]"),
            "date1": _s(doc, f"{p}.dates[0]"),
            "date2": _s(doc, f"{p}.dates[1]"),
        }
        return F.struct(_reason(doc, lm).alias("_reason"), lm.alias("_last_modified"),
                        *[v.alias(k) for k, v in cols.items()])
    return J.let(wall_clock(J.string_at(doc, f"{D0}.lastModified")), build)


def flatten(messages: DataFrame) -> DataFrame:
    """Every message with ``_text`` (decoded value) and the struct ``_rec`` (see ``_record``).

    The payload is decoded and parsed once per message.
    """
    keep = [c for c in messages.columns if c != "value"]
    text = J.utf8_text(F.col("value"))
    return messages.select(*keep, text.alias("_text"),
                           J.let(J.parse(text), _record).alias("_rec"))


def valid_rows(messages: DataFrame) -> DataFrame:
    """Valid messages: envelope columns, ``_last_modified`` and the 17 columns."""
    v = rows_where(flatten(messages), "_rec", lambda r: r["_reason"].isNull())
    keep = [c for c in messages.columns if c != "value"]
    return v.select(*keep, "_rec._last_modified", *[f"_rec.{c}" for c in AUDIT_COLUMNS])


def audit_records(messages: DataFrame) -> DataFrame:
    """The 17 string columns of every valid message, in table order."""
    return valid_rows(messages).select(*AUDIT_COLUMNS)


def rejected(messages: DataFrame, *more: str) -> DataFrame:
    """Invalid messages with their decoded text, a reason, and the columns named in ``more``."""
    bad = rows_where(flatten(messages), "_rec", lambda r: r["_reason"].isNotNull())
    return bad.select("topic", "partition", "offset", F.col("_text").alias("value"),
                      F.col("_rec._reason").alias("reason"), *more)


@job
def audit_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Audit messages rejected by the flattening, with their raw text."""
    return rejected(audit_messages(spark, folder))


@job
def audit_daily_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per creation date and action."""
    return count_by_key(audit_records(audit_messages(spark, folder)), ["creationDate", "action"], "changes")


@job
def audit_hotel_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` (chain, hotel) pairs with most changes."""
    counts = count_by_key(audit_records(audit_messages(spark, folder)), ["chain", "hotel"], "changes")
    return (top_k(counts, k, [F.desc("changes"), F.asc("hotel"), F.asc("chain")], "rank")
            .select("rank", "chain", "hotel", "changes"))


@job
def audit_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Changes and distinct hotels per organization and user."""
    return (audit_records(audit_messages(spark, folder)).groupBy("organization", "userId")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("hotel").alias("hotels")))


def late_messages(messages: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Valid messages whose broker time exceeds their wall-clock change time by more than ``lateness``."""
    v = valid_rows(messages)
    delay = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("_last_modified"))
    limit = F.unix_micros(F.lit("1970-01-01").cast("timestamp") + F.expr(f"INTERVAL {lateness}"))
    return (v.where(delay > limit)
            .select("topic", "partition", "offset", "id", F.col("_last_modified").alias("last_modified"),
                    F.col("timestamp").alias("kafka_ts"),
                    F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


@job
def audit_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Audit changes that reached the broker more than an hour after they were made."""
    return late_messages(audit_messages(spark, folder))


def replay_dedup(messages: DataFrame) -> DataFrame:
    """One row per distinct valid value, from its copy with the smallest (partition, offset).

    Copies are grouped by the SHA-256 digest and length of the value bytes, so
    the shuffle carries a 32-byte key instead of the payload; each task keeps
    one candidate per digest before the shuffle.
    """
    v = valid_rows(messages.withColumn("_digest", F.sha2(F.col("value"), 256))
                   .withColumn("_size", F.octet_length("value")))
    first = latest_per_key(
        v.select("_digest", "_size", (-F.col("partition")).alias("_np"), (-F.col("offset")).alias("_no"),
                 *AUDIT_COLUMNS),
        ["_digest", "_size"], ["_np", "_no"])
    return first.select((-F.col("_np")).cast("int").alias("partition"), (-F.col("_no")).alias("offset"),
                        *AUDIT_COLUMNS)


@job
def audit_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows with re-sent copies of the same message removed."""
    return replay_dedup(audit_messages(spark, folder))


def entity_latest(rows: DataFrame) -> DataFrame:
    """Newest change per entity id: wall-clock time, then broker time, partition, offset."""
    ordered = rows.select("id", F.col("_last_modified").alias("_o1"), F.col("timestamp").alias("_o2"),
                          F.col("partition").alias("_o3"), F.col("offset").alias("_o4"),
                          *[c for c in AUDIT_COLUMNS if c != "id"])
    return latest_per_key(ordered, "id", ["_o1", "_o2", "_o3", "_o4"]).select(*AUDIT_COLUMNS)


@job
def audit_entity_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per audited entity id (a delete is kept as the latest state)."""
    return entity_latest(valid_rows(audit_messages(spark, folder)))


def entity_history(messages: DataFrame) -> DataFrame:
    """Every change of each entity with its version number and the time span it held.

    Changes are ordered as in ``entity_latest``; of re-sent copies of a message
    the last one counts. Versions are numbered within each day of an entity and
    moved on by the number of changes on its earlier days, so the
    changes of an entity that changes all the time are spread over tasks.
    """
    v = valid_rows(messages.withColumn("_digest", F.unhex(F.sha2(F.col("value"), 256)))
                   .withColumn("_size", F.octet_length("value")))
    order = ["_last_modified", "timestamp", "partition", "offset"]
    changes = (latest_per_key(v.select("_digest", "_size", *order, *AUDIT_COLUMNS), ["_digest", "_size"], order)
               .drop("_digest", "_size").checkpoint())
    in_day = Window.partitionBy("id", "creationDate").orderBy(*order)
    days = changes.groupBy("id", "creationDate").agg(F.count(F.lit(1)).alias("_n"), F.min("_last_modified").alias("_first"))
    by_day = Window.partitionBy("id").orderBy("creationDate")
    days = days.select("id", "creationDate", (F.sum("_n").over(by_day) - F.col("_n")).alias("_before"),
                       F.lead("_first").over(by_day).alias("_next_day"))
    numbered = changes.withColumn("_no", F.row_number().over(in_day)).withColumn(
        "_next", F.lead("_last_modified").over(in_day))
    return numbered.join(days, ["id", "creationDate"]).select(
        "id", (F.col("_before") + F.col("_no")).cast("int").alias("version"), F.col("_last_modified").alias("valid_from"),
        F.coalesce("_next", "_next_day").alias("valid_to"), *[c for c in AUDIT_COLUMNS if c != "id"])


@job
def audit_entity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state each audited entity has been in, to look up its state at any past moment."""
    return entity_history(audit_messages(spark, folder))


# Fields of an entity that a change can alter.
CHANGING_FIELDS = ["chain", "hotel", "brand", "region", "category", "subCategory",
                   "code1", "code2", "code3", "date1", "date2"]
VERSIONS_TOGETHER = 100  # so many versions of an entity are compared in one group


def in_spans(history: DataFrame) -> DataFrame:
    """Versions of entities under ``_span``, a group of following ones; the last of a span is in the next one too."""
    own, following = [F.floor((F.col("version") + n) / VERSIONS_TOGETHER) for n in (0, 1)]
    return history.select("id", "version", "valid_from", "userId", "action", F.struct(*CHANGING_FIELDS).alias("_new"),
                          own.alias("_own"), F.explode(F.array_distinct(F.array(own, following))).alias("_span"))


def field_changes(history: DataFrame) -> DataFrame:
    """Fields in which a version of an entity differs from the one before it, with both values.

    ``history`` comes from ``entity_history``. Versions are compared within spans of their numbers, so an entity with
    many versions is spread over tasks.
    """
    before = F.lag("_new").over(Window.partitionBy("id", "_span").orderBy("version"))
    pairs = in_spans(history).withColumn("_old", before).where((F.col("_own") == F.col("_span")) & F.col("_old").isNotNull())
    compared = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_old.{c}").alias("old_value"),
                                  F.col(f"_new.{c}").alias("new_value")) for c in CHANGING_FIELDS])
    differing = F.filter(compared, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return (pairs.select("id", "version", F.explode(differing).alias("_f"), "valid_from", "userId", "action")
            .select("id", "version", "_f.*", F.col("valid_from").alias("changed_at"), "userId", "action"))


@job
def audit_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each audited change altered, by whom and when."""
    return field_changes(entity_history(audit_messages(spark, folder)))


# ------------------------------------------------------------------ table


def write_partitions(records: DataFrame, table: str) -> None:
    """Replace the creationDate partitions present in ``records``; others are left alone."""
    (records.select(*AUDIT_COLUMNS).hint("rebalance", PARTITION_COLUMN)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN).parquet(table))


def read_audit_table(spark: SparkSession, table: str, day: str | None = None) -> DataFrame:
    """The stored table with its declared string schema, optionally one day only.

    The day filter is on the partition column, so only that folder is listed and read.
    """
    df = spark.read.schema(AUDIT_SCHEMA).parquet(table)
    if day is not None:
        df = df.where(F.col(PARTITION_COLUMN) == F.lit(day))
    return df.select(*AUDIT_COLUMNS)


def backfill(spark: SparkSession, messages: DataFrame, table: str, quarantine: str | bool | None = None) -> DataFrame:
    """Rebuild the date-partitioned table from ``messages`` in one batch; safe to re-run.

    Each creationDate partition present in the batch is replaced, not appended
    to. Invalid messages are written to ``quarantine`` when given, replacing
    what an earlier run of the backfill wrote there.
    """
    write_partitions(audit_records(messages), table)
    if quarantine:
        rejected(messages).write.mode("overwrite").parquet(quarantine)
    return read_audit_table(spark, table)


@job
def audit_backfill(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Rebuild the audit table from all retained messages; running it twice leaves the same rows."""
    from logweave.session import work_dir
    base = work_dir(spark, "audit_backfill")
    table = table or f"{base}/table"
    return backfill(spark, audit_messages(spark, folder), table, f"{base}/quarantine")


@job
def audit_day_slice(spark: SparkSession, folder: str, day: str = "20250615",
                    table: str | None = None) -> DataFrame:
    """One day of the audit table, read back with its declared string schema.

    Without ``table`` the table is first built from ``folder`` by the backfill.
    """
    if table is None:
        from logweave.session import work_dir
        table = f"{work_dir(spark, 'audit_day_slice')}/table"
        write_partitions(audit_records(audit_messages(spark, folder)), table)
    return read_audit_table(spark, table, day)
