"""Web-log analytics: page hits, images, knowledge-base requests, users and addresses.

Two views of a log line are used, as the jobs need them:

- *raw fields*: the line split on single spaces (trailing empties dropped),
  field 0 the client address and field 2 the user id, both as text. Jobs
  that filter on a substring of the whole line use this view.
- *parsed lines*: strict combined-format parsing (``functions.weblog``), with
  invalid lines quarantined. Jobs on time, status, bytes or paths use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.text import first_token, split_fields, utf16_length
from logweave.functions.weblog import PARSED_COLUMNS, parse_line
from logweave.operators.relational import approx_distinct, bounded_broadcast, count_by_key, smallest_keys, sorted_values_by_key, top_k
from logweave.plans.accounts import REJECT_COLUMNS, accepted_accounts, account_lines, latest_accounts, parse_accounts
from logweave.plans.quarantine import Quarantine, sort_out
from logweave.sources.tables import WEBLOG_LINES, read_table
from logweave.session import job

PAGE_MARK = ".htm"
IMAGE_MARK = ".jpg"
KB_DOC_PATH = r"^/KBDOC-([0-9]+)\.html$"
MIN_FIELDS = 3

# Per-file summaries are broadcast only below this many files.
FILE_BROADCAST_ROWS = 1_000_000


def weblog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEBLOG_LINES)


# ---------------------------------------------------------------- raw fields


PAGE_COLUMNS = ["file_name", "line_no", "ip", "user_id"]


def _checked_pages(lines: DataFrame) -> DataFrame:
    f = F.col("_f")
    short = F.when(F.size(f) < MIN_FIELDS, F.lit("fewer than 3 space-separated fields"))
    return (lines.where(F.col("value").contains(PAGE_MARK))
            .select("file_name", "line_no", "value", split_fields("value", " ").alias("_f"))
            .select("file_name", "line_no", "value", F.get(f, 0).alias("ip"), F.get(f, 2).alias("user_id"), short.alias("reason")))


def page_requests(lines: DataFrame) -> DataFrame:
    """Lines containing ``.htm`` anywhere (case-sensitive) with at least three fields.

    Columns: file_name, line_no, ip (field 0), user_id (field 2).
    """
    return _checked_pages(lines).where(F.col("reason").isNull()).select(*PAGE_COLUMNS)


def page_request_quarantine(lines: DataFrame) -> DataFrame:
    """``.htm`` lines with fewer than three fields."""
    return _checked_pages(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def accepted_pages(spark: SparkSession, folder: str, job: str, quarantine: Quarantine, *columns: str) -> DataFrame:
    """``columns`` of the stored page requests; lines that are too short are quarantined in the same pass."""
    return sort_out(spark, job, quarantine, WEBLOG_LINES, _checked_pages(weblog_lines(spark, folder)), columns, REJECT_COLUMNS)


def page_hits(lines: DataFrame) -> DataFrame:
    """``.htm`` hits per user id (text)."""
    return count_by_key(page_requests(lines), "user_id", "hits")


@job
def user_hit_ranking(spark: SparkSession, folder: str, quarantine: Quarantine = None) -> DataFrame:
    """Hits per user id, most first, then user id by code point; no limit."""
    requests = accepted_pages(spark, folder, "user_hit_ranking", quarantine, "user_id")
    return count_by_key(requests, "user_id", "hits").orderBy(F.desc("hits"), F.asc("user_id"))


@job
def user_ip_lists(spark: SparkSession, folder: str, n: int = 5, quarantine: Quarantine = None) -> DataFrame:
    """All addresses (duplicates kept, sorted) of the ``n`` smallest user ids' page requests."""
    reqs = accepted_pages(spark, folder, "user_ip_lists", quarantine, "user_id", "ip")
    keys = smallest_keys(reqs, "user_id", n)
    chosen = reqs.join(F.broadcast(keys), "user_id", "left_semi")
    return sorted_values_by_key(chosen, "user_id", F.col("ip"), "ips").orderBy("user_id")


def _hits_with_names(spark: SparkSession, folder: str, job: str, quarantine: Quarantine) -> DataFrame:
    # Aggregate before the join: one row per user meets the account lines.
    hits = count_by_key(accepted_pages(spark, folder, job, quarantine, "user_id"), "user_id", "hits")
    accounts = accepted_accounts(spark, folder, job, quarantine).select("user_id", "first_name", "last_name")
    return hits.join(accounts, "user_id", "inner").select("user_id", "hits", "first_name", "last_name")


@job
def account_hits(spark: SparkSession, folder: str, n: int = 10, quarantine: Quarantine = None) -> DataFrame:
    """The ``n`` busiest users' page hits with their account names (one row per account line)."""
    return top_k(_hits_with_names(spark, folder, "account_hits", quarantine), n,
                 [F.desc("hits"), F.asc("user_id"), F.asc("first_name"), F.asc("last_name")])


@job
def account_hits_all(spark: SparkSession, folder: str, out: str | None = None,
                     quarantine: Quarantine = None) -> DataFrame:
    """Every user's page hits joined to account names, stored as a Parquet table.

    Returns the table as read back from ``out`` (a fresh work folder when not
    given); an existing ``out`` is never overwritten.
    """
    from logweave.session import work_dir
    out = out or work_dir(spark, "account_hits_all")
    _hits_with_names(spark, folder, "account_hits_all", quarantine).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


@job
def hits_without_account(spark: SparkSession, folder: str) -> DataFrame:
    """User ids with page hits that equal no account id as exact text."""
    ids = parse_accounts(account_lines(spark, folder)).select("user_id")
    return page_hits(weblog_lines(spark, folder)).join(ids, "user_id", "left_anti")


@job
def accounts_without_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Current accounts whose user id makes no page request."""
    hit_ids = page_requests(weblog_lines(spark, folder)).select("user_id").distinct()
    return (latest_accounts(account_lines(spark, folder))
            .join(hit_ids, "user_id", "left_anti")
            .select("user_id", "first_name", "last_name"))


def image_requests(lines: DataFrame) -> DataFrame:
    """Lines containing ``.jpg`` (case-sensitive) with the text before their first space."""
    return (lines.where(F.col("value").contains(IMAGE_MARK))
            .select("file_name", "line_no", first_token("value").alias("ip")))


@job
def image_request_ips(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Client address of every ``.jpg`` line, also saved as a text folder with one address per line.

    The folder is ``out`` (a fresh work folder when not given); an existing
    ``out`` is never overwritten.
    """
    from logweave.session import work_dir
    ips = image_requests(weblog_lines(spark, folder))
    out = out or work_dir(spark, "image_request_ips")
    ips.select("ip").write.mode("errorifexists").text(out)
    return ips


@job
def image_line_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-16 length of every ``.jpg`` line."""
    lines = weblog_lines(spark, folder)
    return (lines.where(F.col("value").contains(IMAGE_MARK))
            .select("file_name", "line_no", utf16_length("value").alias("length")))


# ------------------------------------------------------------- parsed lines


def _with_parse(lines: DataFrame) -> DataFrame:
    p = parse_line(F.col("value"))
    reason = (F.when(F.col("value") == F.lit(""), F.lit("empty line"))
              .when(~p["_shape_ok"], F.lit("not in combined log format"))
              .when(p["event_time"].isNull(), F.lit("invalid date or time")))
    cols = [F.col(c) for c in lines.columns]
    return lines.select(*cols, reason.alias("_reason"),
                        *[p[c].alias(c) for c in PARSED_COLUMNS])


def parse_weblog(lines: DataFrame, *more: str) -> DataFrame:
    """Valid lines as typed columns: file_name, line_no, the columns named in ``more``, then the parsed fields."""
    keep = [c for c in ("file_name", "file_time", "line_no") if c in lines.columns] + list(more)
    return (_with_parse(lines).where(F.col("_reason").isNull())
            .select(*keep, *PARSED_COLUMNS))


def weblog_rejects(lines: DataFrame) -> DataFrame:
    """Lines that fail parsing, value unchanged, with a reason."""
    return (_with_parse(lines).where(F.col("_reason").isNotNull())
            .select("file_name", "line_no", "value", F.col("_reason").alias("reason")))


def accepted_requests(spark: SparkSession, folder: str, job: str, quarantine: Quarantine) -> DataFrame:
    """Typed columns of the stored log lines; malformed lines are quarantined in the same pass."""
    lines = weblog_lines(spark, folder).select("file_name", "line_no", "value")
    return sort_out(spark, job, quarantine, WEBLOG_LINES, _with_parse(lines).withColumnRenamed("_reason", "reason"),
                    ["file_name", "line_no", *PARSED_COLUMNS], REJECT_COLUMNS)


@job
def weblog_parse(spark: SparkSession, folder: str, quarantine: Quarantine = None) -> DataFrame:
    """Typed columns of every valid web-log line; malformed lines are stored in the quarantine."""
    return accepted_requests(spark, folder, "weblog_parse", quarantine)


@job
def weblog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every web-log line that fails parsing, with where it came from."""
    return weblog_rejects(weblog_lines(spark, folder).select("file_name", "line_no", "value"))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_weblog(weblog_lines(spark, folder).select("file_name", "line_no", "value"))


def kb_requests(parsed: DataFrame) -> DataFrame:
    """Knowledge-base document requests: path before '?' is ``/KBDOC-<digits>.html``."""
    doc_path = F.substring_index(F.col("path"), "?", 1)
    return (parsed.where(doc_path.rlike(KB_DOC_PATH))
            .withColumn("doc_id", F.regexp_extract(doc_path, KB_DOC_PATH, 1)))


@job
def kb_doc_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct signed-in users per knowledge-base document."""
    return (kb_requests(_parsed(spark, folder)).groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users")))


@job
def top_kb_docs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested knowledge-base documents."""
    counts = count_by_key(kb_requests(_parsed(spark, folder)), "doc_id", "requests")
    return top_k(counts, k, [F.desc("requests"), F.asc("doc_id")], "rank").select("rank", "doc_id", "requests")


@job
def hourly_kb_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Knowledge-base requests per UTC hour of event time (late lines in their own hour)."""
    reqs = kb_requests(_parsed(spark, folder))
    return count_by_key(reqs.select(F.date_trunc("hour", "event_time").alias("hour")), "hour", "requests")


@job
def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per UTC event date and status."""
    parsed = _parsed(spark, folder).withColumn("event_date", F.to_date("event_time"))
    return (parsed.groupBy("event_date", "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")))


def _signed_in(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder).where(F.col("user_id").isNotNull())


@job
def user_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Per signed-in user: requests and exact distinct client addresses."""
    return (_signed_in(spark, folder).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips")))


@job
def user_distinct_ips_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per signed-in user: sketch estimate of distinct client addresses.

    Sketches merge map-side, so a hot user never ships its addresses through
    the shuffle; see ``operators.relational.approx_distinct`` for the error.
    """
    return (_signed_in(spark, folder).groupBy("user_id")
            .agg(approx_distinct("ip").alias("distinct_ips")))


@job
def ip_hit_ranking(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` client addresses with the most valid requests."""
    counts = count_by_key(_parsed(spark, folder), "ip", "requests")
    return top_k(counts, k, [F.desc("requests"), F.asc("ip")], "rank").select("rank", "ip", "requests")


@job
def daily_top_users(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per UTC event date, the ``k`` signed-in users with most ``.htm`` page requests."""
    pages = (_signed_in(spark, folder).where(F.col("path").contains(PAGE_MARK))
             .select(F.to_date("event_time").alias("event_date"), "user_id"))
    hits = count_by_key(pages, ["event_date", "user_id"], "hits")
    w = Window.partitionBy("event_date").orderBy(F.desc("hits"), F.asc("user_id"))
    return (hits.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("event_date", "rank", "user_id", "hits"))


def late_lines(parsed: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Lines whose event time is below the watermark of their file's batch.

    Files are batches in (file_time, file_name) order. The watermark of a
    batch is the greatest event time of all earlier batches minus ``delay``.
    The running maximum is built from one row per file in two bounded steps:
    within each arrival day (a window per day), and across days (a window
    over one row per day), so no window holds every file. The summary of the
    files is checkpointed: it is read twice, and the lines need no shuffle to meet it.
    """
    files = (parsed.groupBy("file_name")
             .agg(F.min("file_time").alias("file_time"), F.max("event_time").alias("_max"))
             .withColumn("_day", F.to_date("file_time"))).checkpoint()
    in_day = Window.partitionBy("_day").orderBy("file_time", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_before_in_day", F.max("_max").over(in_day))
    days = files.groupBy("_day").agg(F.max("_max").alias("_day_max"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.max("_day_max").over(earlier_days).alias("_before_day"))
    marks = files.join(days, "_day").select(
        "file_name", (F.greatest("_before_in_day", "_before_day") - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    return (parsed.join(bounded_broadcast(marks, FILE_BROADCAST_ROWS), "file_name")
            .where(F.col("event_time") < F.col("watermark"))
            .select("file_name", "line_no", "event_time", "watermark"))


@job
def late_log_lines(spark: SparkSession, folder: str, delay: str = "10 minutes") -> DataFrame:
    """Valid lines that arrive after the event-time watermark of the file stream passed them."""
    lines = weblog_lines(spark, folder).select("file_name", "file_time", "line_no", "value")
    return late_lines(parse_weblog(lines), delay)


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose set of (line_no, value) pairs equals that of an earlier file.

    Each file is reduced to a fingerprint (line count plus two independent
    order-free 64-bit hash sums), so files are grouped without comparing
    lines pairwise. Every later file of a group is then checked line by line
    against the group's earliest file only; a fingerprint collision fails that
    check and is not reported. Only the lines of those files take part in the
    check.
    """
    h1 = F.xxhash64("line_no", "value").cast("decimal(38,0)")
    h2 = F.hash("value", "line_no").cast("decimal(38,0)")
    # Only (file, line, hashes) travel through the de-duplicating shuffle.
    pairs = (lines.select("file_name", "file_time", "line_no", h1.alias("_h1"), h2.alias("_h2"))
             .dropDuplicates(["file_name", "line_no", "_h1"]))
    prints = (pairs.groupBy("file_name")
              .agg(F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("lines"),
                   F.sum("_h1").alias("_h1"), F.sum("_h2").alias("_h2")))
    w = Window.partitionBy("lines", "_h1", "_h2").orderBy("file_time", "file_name")
    # One row per later copy: small, and read three times below, so it is
    # computed once and checkpointed to the shared checkpoint folder.
    candidates = (prints.withColumn("original_file_name", F.first("file_name").over(w))
                  .where(F.col("file_name") != F.col("original_file_name"))
                  .select("file_name", "original_file_name", "lines")).checkpoint()
    # Only the lines of candidate copies and of their originals are compared.
    copy = lines.select("file_name", "line_no", "value").join(
        bounded_broadcast(candidates, FILE_BROADCAST_ROWS), "file_name")
    originals = candidates.select(F.col("original_file_name").alias("file_name")).distinct()
    orig = (lines.select("file_name", "line_no", "value")
            .join(bounded_broadcast(originals, FILE_BROADCAST_ROWS), "file_name", "left_semi")
            .withColumnRenamed("file_name", "original_file_name"))
    matched = (copy.join(orig, ["original_file_name", "line_no", "value"])
               .groupBy("file_name", "original_file_name", "lines")
               .agg(F.count_distinct("line_no", "value").alias("_same")))
    return (matched.where(F.col("_same") == F.col("lines"))
            .select("file_name", "original_file_name", "lines"))


@job
def weblog_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Web-log files delivered again under another name with identical content."""
    return resent_files(weblog_lines(spark, folder).select("file_name", "file_time", "line_no", "value"))


def visit_slots(parsed: DataFrame, gap_minutes: int = 30, **details: Column) -> DataFrame:
    """One row per signed-in user and slot of ``gap_minutes`` with requests, numbered by visit.

    Requests in the same slot always belong to one visit, so each task first
    reduces its lines to one row per user and slot. Only these rows are put in
    order, however many requests a user makes. ``details`` are further
    aggregates to keep per slot. Columns: user_id, slot, visit, first, last, n.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("event_time")
    slots = (parsed.where(F.col("user_id").isNotNull())
             .groupBy("user_id", F.floor(at / F.lit(gap)).alias("slot"))
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"),
                  *[aggregate.alias(name) for name, aggregate in details.items()]))
    earlier = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(earlier))
    opened = slots.withColumn("_opens", F.coalesce((pause >= gap).cast("int"), F.lit(1)))
    return opened.withColumn("visit", F.sum("_opens").over(earlier)).drop("_opens")


def visits(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of signed-in users: a request ``gap_minutes`` or more after the previous one opens a new visit."""
    return (visit_slots(parsed, gap_minutes).groupBy("user_id", "visit")
            .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"),
                 F.sum("n").cast("bigint").alias("requests")).drop("visit"))


@job
def weblog_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Visits per signed-in user with start, end and number of requests; late lines count at their own time."""
    return visits(parse_weblog(weblog_lines(spark, folder)), gap_minutes)


@job
def weblog_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on each day, how many are active so many days later.

    Tasks reduce lines to the set of days per user, which the calendar bounds,
    before anything is shuffled.
    """
    active = parse_weblog(weblog_lines(spark, folder)).where(F.col("user_id").isNotNull())
    day = F.to_date("event_time")
    users = active.groupBy("user_id").agg(F.min(day).alias("first_date"), F.collect_set(day).alias("_days"))
    later = users.select("first_date", F.explode("_days").alias("_day"))
    return later.groupBy("first_date", F.date_diff("_day", "first_date").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users"))
