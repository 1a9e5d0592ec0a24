"""Account exports: header-less comma-separated lines, no quoting rules.

Fields are split on ``,`` with trailing empty tokens dropped; a quote means
nothing, so a quoted comma shifts later fields. Fields stay text, so ``007``
and ``7`` are different ids. Lines with fewer than nine fields are
quarantined, never counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import composed, split_fields
from logweave.operators.relational import latest_per_key, smallest_keys, sorted_values_by_key
from logweave.plans.quarantine import Quarantine, sort_out
from logweave.sources.tables import ACCOUNT_LINES, read_table
from logweave.session import job

MIN_FIELDS = 9

# Positions of the named fields in an account line.
USER_ID, CLOSED, FIRST_NAME, LAST_NAME, CITY, POSTAL_CODE = 0, 2, 3, 4, 6, 8


RECORD_COLUMNS = ["file_name", "line_no", "user_id", "first_name", "last_name", "postal_code"]
REJECT_COLUMNS = ["file_name", "line_no", "value", "reason"]


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_fields("value", ","))


def _checked(lines: DataFrame) -> DataFrame:
    """Every line with its named fields and a reason, null when it has at least nine fields."""
    f = F.col("_f")
    short = F.format_string("%d fields, at least %d needed", F.size(f), F.lit(MIN_FIELDS))
    return _split(lines).select(
        *lines.columns, F.get(f, USER_ID).alias("user_id"), F.get(f, FIRST_NAME).alias("first_name"),
        F.get(f, LAST_NAME).alias("last_name"), F.get(f, POSTAL_CODE).alias("postal_code"),
        F.when(F.size(f) < MIN_FIELDS, short).alias("reason"))


def parse_accounts(lines: DataFrame, *more: str) -> DataFrame:
    """Named fields of every line with at least nine fields (repeats kept), and the columns named in ``more``."""
    return _checked(lines).where(F.col("reason").isNull()).select(*RECORD_COLUMNS, *more)


def account_quarantine(lines: DataFrame) -> DataFrame:
    """Lines with fewer than nine fields, with file, line and reason."""
    return _checked(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def accepted_accounts(spark: SparkSession, folder: str, job: str, quarantine: Quarantine) -> DataFrame:
    """Named fields of the stored account lines; short lines are quarantined in the same pass."""
    return sort_out(spark, job, quarantine, ACCOUNT_LINES, _checked(account_lines(spark, folder)),
                    RECORD_COLUMNS, REJECT_COLUMNS)


def account_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCOUNT_LINES).select("file_name", "line_no", "value")


@job
def account_records_parse(spark: SparkSession, folder: str, quarantine: Quarantine = None) -> DataFrame:
    """Account lines as named text fields; short lines are stored in the quarantine."""
    return accepted_accounts(spark, folder, "account_records_parse", quarantine)


def current_accounts(records: DataFrame) -> DataFrame:
    """The record latest in (file_name, line_no) order for every user id."""
    latest = latest_per_key(records, "user_id", ["file_name", "line_no"])
    return latest.select("user_id", "first_name", "last_name", "postal_code", "file_name", "line_no")


def latest_accounts(lines: DataFrame) -> DataFrame:
    """Current account per user id: the line latest in (file_name, line_no) order wins."""
    return current_accounts(parse_accounts(lines))


def closed_accounts(lines: DataFrame) -> DataFrame:
    """User ids whose current line has a real date-time (``yyyy-MM-dd HH:mm:ss``) as its closing time."""
    f = F.col("_f")
    recs = (_split(lines).where(F.size(f) >= MIN_FIELDS)
            .select("file_name", "line_no", F.get(f, USER_ID).alias("user_id"), F.get(f, CLOSED).alias("closed")))
    time = F.try_to_timestamp("closed", F.lit("yyyy-MM-dd HH:mm:ss"))
    return (latest_per_key(recs, "user_id", ["file_name", "line_no"])
            .where(F.col("closed").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z") & time.isNotNull())
            .select("user_id"))


@job
def account_latest(spark: SparkSession, folder: str, quarantine: Quarantine = None) -> DataFrame:
    """Upsert of all account exports keyed by user id, later lines replacing earlier ones."""
    return current_accounts(accepted_accounts(spark, folder, "account_latest", quarantine))


@job
def account_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """User ids on two or more account lines, with the number of distinct line texts."""
    lines = account_lines(spark, folder)
    recs = (_split(lines).where(F.size("_f") >= MIN_FIELDS)
            .select(F.get(F.col("_f"), USER_ID).alias("user_id"), "value"))
    return (recs.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("value").alias("distinct_versions"))
            .where(F.col("lines") >= 2))


@job
def postal_code_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct account user ids per postal code (exact text)."""
    recs = parse_accounts(account_lines(spark, folder))
    return recs.groupBy("postal_code").agg(F.count_distinct("user_id").alias("users"))


@job
def names_by_postal_code(spark: SparkSession, folder: str, n: int = 5, quarantine: Quarantine = None) -> DataFrame:
    """(first_name, last_name) pairs of the ``n`` smallest postal codes, duplicates kept, sorted."""
    recs = accepted_accounts(spark, folder, "names_by_postal_code", quarantine)
    keys = smallest_keys(recs, "postal_code", n)
    chosen = recs.join(F.broadcast(keys), "postal_code", "left_semi")
    name = F.struct(F.col("first_name"), F.col("last_name"))
    return (sorted_values_by_key(chosen, "postal_code", name, "names")
            .orderBy("postal_code"))


def _shortened(name: Column) -> Column:
    """The name and every form of it with one character left out."""
    cut = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(
        F.substring(name, 1, i - 1), F.substring(name, i + 1, F.char_length(name))))
    return F.array_distinct(F.array_append(cut, name))


def same_person(accounts: DataFrame) -> DataFrame:
    """Pairs of accounts in one city whose names are equal or one character apart.

    ``accounts`` has user_id, first_name, last_name and city. Names one edit apart have a form in common when
    each is shortened by a character or left as it is. So names are compared only with those that share such a
    form, not with the whole city, and distinct names are compared once, however many accounts bear them.
    """
    def plain(column: str) -> Column:
        return F.trim(composed(F.lower(column)))

    people = (accounts.select("user_id", *[plain(c).alias(c) for c in ("first_name", "last_name", "city")])
              .where((F.col("first_name") != "") & (F.col("last_name") != "") & (F.col("city") != ""))
              .select("user_id", "city", F.concat_ws(" ", "first_name", "last_name").alias("name")))
    forms = people.select("city", "name").distinct().select("city", "name", F.explode(_shortened(F.col("name"))).alias("form"))
    x, y = forms.alias("x"), forms.alias("y")
    close = (x.join(y, (F.col("x.city") == F.col("y.city")) & (F.col("x.form") == F.col("y.form")))
             .where((F.col("x.name") < F.col("y.name")) & (F.levenshtein("x.name", "y.name") == 1))
             .select("x.city", F.col("x.name").alias("name"), F.col("y.name").alias("other")).distinct())
    others = people.select("city", F.col("name").alias("other"), F.col("user_id").alias("other_id"))
    edited = close.join(people, ["city", "name"]).join(others, ["city", "other"]).withColumn("edits", F.lit(1))
    equal = people.join(others.withColumnRenamed("other", "name"), ["city", "name"]).where(
        F.col("user_id") < F.col("other_id")).withColumn("edits", F.lit(0))
    return edited.select("user_id", "other_id", "edits").unionByName(equal.select("user_id", "other_id", "edits")).select(
        F.least("user_id", "other_id").alias("user_id_a"), F.greatest("user_id", "other_id").alias("user_id_b"), "edits")


@job
def account_same_person(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current accounts that probably belong to one person under different ids and spellings."""
    f = split_fields("value", ",")
    lines = (account_lines(spark, folder).select("file_name", "line_no", f.alias("_f")).where(F.size("_f") >= MIN_FIELDS)
             .select("file_name", "line_no", F.get("_f", F.lit(USER_ID)).alias("user_id"),
                     F.get("_f", F.lit(FIRST_NAME)).alias("first_name"), F.get("_f", F.lit(LAST_NAME)).alias("last_name"),
                     F.get("_f", F.lit(CITY)).alias("city")))
    return same_person(latest_per_key(lines, "user_id", ["file_name", "line_no"]))
