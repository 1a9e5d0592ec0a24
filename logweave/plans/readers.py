"""What signed-in users read and do over time: related documents, visits step by step, active users, response sizes.

All jobs here take valid log lines (see ``plans.weblogs``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.xml import ROW_TAG
from logweave.operators.pairs import shared_groups
from logweave.operators.timelines import nearest_in_time
from logweave.plans.activations import activation_accounts, activation_files
from logweave.plans.weblogs import IMAGE_MARK, KB_DOC_PATH, PAGE_MARK, kb_requests, parse_weblog, visit_slots, weblog_lines
from logweave.session import job, work_dir

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
SKETCH_SIZE = 1000  # keeps a quantile's rank within about 0.35 % of the requests, also after merging


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_weblog(weblog_lines(spark, folder).select("file_name", "line_no", "value"))


def path_only(path: Column | str) -> Column:
    """A request path without its query string."""
    return F.substring_index(path, "?", 1)


@job
def kb_related_docs(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each knowledge-base document the ``k`` others that most of its readers also read.

    Ties go to the smaller document id. Every reader counts, whatever the number of documents they read.
    """
    shared = shared_groups(kb_requests(_parsed(spark, folder)), "user_id", "doc_id")
    both = shared.select(F.col("a").alias("doc_id"), F.col("b").alias("related_doc_id"), "n").unionByName(
        shared.select(F.col("b").alias("doc_id"), F.col("a").alias("related_doc_id"), "n"))
    order = Window.partitionBy("doc_id").orderBy(F.desc("n"), "related_doc_id")
    return (both.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("doc_id", "rank", "related_doc_id", F.col("n").alias("shared_readers")))


@job
def activation_support_demand(spark: SparkSession, folder: str, window: str = "7 days") -> DataFrame:
    """Per model, its activations and those followed by a document request of the account within ``window``.

    Tells which devices send their owners to the knowledge base. The next request after each activation decides,
    so no activation meets all requests of a busy account. Activations without a usable timestamp are left out.
    """
    made = (activation_accounts(activation_files(spark, folder)).where(F.col("activated_at").isNotNull())
            .groupBy("account", "activated_at", "model").agg(F.count(F.lit(1)).alias("n"))
            .withColumnRenamed("account", "user_id"))
    read = kb_requests(_parsed(spark, folder)).where(F.col("user_id").isNotNull()).select(
        "user_id", "event_time").distinct()
    next_request = nearest_in_time(made, read, "user_id", "activated_at", "event_time", "next", later=True)
    in_time = F.col("next.event_time") < F.col("activated_at") + F.expr(f"INTERVAL {window}")
    return next_request.groupBy("model").agg(
        F.sum("n").alias("activations"), F.sum(F.when(in_time, F.col("n")).otherwise(0)).alias("followed"))


@job
def request_active_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each signed-in request with the device model that its user had activated last at that moment.

    Of activations at one moment, the one latest in (file_name, ordinal) order counts.
    """
    requests = _parsed(spark, folder).where(F.col("user_id").isNotNull()).select(
        "file_name", "line_no", "user_id", "event_time")
    made = activation_accounts(activation_files(spark, folder)).withColumnRenamed("account", "user_id")
    active = nearest_in_time(requests, made, "user_id", "event_time", "activated_at", ROW_TAG,
                             ties=["file_name", "ordinal"])
    return active.select("file_name", "line_no", "user_id", "event_time", f"{ROW_TAG}.model", f"{ROW_TAG}.activated_at")


# ------------------------------------------------------------ response sizes


def daily_sizes(parsed: DataFrame) -> DataFrame:
    """Per path and UTC date: the number of responses with a size, and a mergeable sketch of their sizes."""
    return (parsed.where(F.col("bytes").isNotNull())
            .groupBy(path_only("path").alias("path"), F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("requests"), F.kll_sketch_agg_bigint("bytes", SKETCH_SIZE).alias("sizes")))


def monthly_sizes(daily: DataFrame) -> DataFrame:
    """The same per path and month, merged from the days."""
    return (daily.groupBy("path", F.trunc("event_date", "month").alias("event_date"))
            .agg(F.sum("requests").alias("requests"), F.kll_merge_agg_bigint("sizes", SKETCH_SIZE).alias("sizes")))


@job
def path_size_quantiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Median, 95th and 99th percentile of response size per path, by day and by month.

    The days are stored as a table at ``out`` (a fresh work folder when not given; an existing one is
    never overwritten), and the months are made from it, so that older log lines need not be kept.
    """
    out = out or work_dir(spark, "path_size_quantiles")
    daily_sizes(_parsed(spark, folder)).write.mode("errorifexists").parquet(out)
    days = spark.read.parquet(out)
    periods = days.withColumn("period", F.lit("day")).unionByName(
        monthly_sizes(days).withColumn("period", F.lit("month")))
    return periods.select(
        "path", "period", F.col("event_date").alias("period_start"), "requests",
        *[F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()])


# -------------------------------------------------------------- active users


def returning_users(parsed: DataFrame) -> DataFrame:
    """Per UTC date and previous active date (null for none): how many signed-in users have this history.

    A span of days counts each of its users once by adding those whose previous active day lies before the
    span, so this table of at most one row per two days answers for every span exactly.
    """
    active = parsed.where(F.col("user_id").isNotNull()).select(
        "user_id", F.to_date("event_time").alias("active_date")).distinct()
    previous = F.lag("active_date").over(Window.partitionBy("user_id").orderBy("active_date"))
    return (active.withColumn("previous_date", previous).groupBy("active_date", "previous_date")
            .agg(F.count(F.lit(1)).alias("users")))


def users_in_spans(history: DataFrame) -> DataFrame:
    """Distinct users of every span between two active days, from the table of ``returning_users``."""
    days = history.select("active_date").distinct()
    # The first days of the spans in which this history makes a user new.
    new = history.join(days.select(F.col("active_date").alias("from_date")),
                       (F.col("from_date") <= F.col("active_date"))
                       & (F.col("previous_date").isNull() | (F.col("from_date") > F.col("previous_date"))))
    up_to = Window.partitionBy("from_date").orderBy("active_date")
    spans = days.select(F.col("active_date").alias("from_date")).join(days, F.col("from_date") <= F.col("active_date"))
    joining = new.groupBy("from_date", "active_date").agg(F.sum("users").alias("users"))
    return spans.join(joining, ["from_date", "active_date"], "left").select(
        "from_date", F.col("active_date").alias("to_date"),
        F.sum(F.coalesce("users", F.lit(0))).over(up_to).alias("users"))


@job
def active_users_any_range(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exact number of distinct signed-in users for every span of days.

    Answered from the stored table of ``returning_users`` at ``out`` (a fresh work folder when not given;
    an existing one is never overwritten), without reading the logs again.
    """
    out = out or work_dir(spark, "active_users_any_range")
    returning_users(_parsed(spark, folder)).write.mode("errorifexists").parquet(out)
    return users_in_spans(spark.read.parquet(out))


# ------------------------------------------------------------ steps of a visit


def _steps_after(steps: Column, reached: int) -> Column:
    """How many steps are done after a slot that starts with ``reached`` done.

    ``steps`` holds (time, kind) of the slot's requests in order; kind k is the k-th step. A step must come
    strictly later than the one before.
    """
    state = F.struct(F.lit(reached).alias("done"), F.lit(-(2**62)).alias("at"))
    return F.aggregate(steps, state, lambda s, step: F.when(
        (step["kind"] == s["done"] + 1) & (step["at"] > s["at"]),
        F.struct(step["kind"].alias("done"), step["at"].alias("at"))).otherwise(s))["done"]


@job
def visit_funnels(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Per day, visits that open a page, then a knowledge-base document, then an image.

    Each slot of a visit is reduced to where it leads from every step, so a visit of any length is followed by
    putting its slots in order, not its requests.
    """
    path = path_only("path")
    kind = (F.when(path.rlike(KB_DOC_PATH), 2).when(path.contains(PAGE_MARK), 1))
    image = F.when(path.contains(IMAGE_MARK), 3)
    at = F.unix_micros("event_time")
    kinds = F.filter(F.array(kind, image), lambda k: k.isNotNull())
    parsed = _parsed(spark, folder).select("user_id", "event_time", F.transform(kinds, lambda k: F.struct(
        at.alias("at"), k.alias("kind"))).alias("steps"))
    slots = visit_slots(parsed, gap_minutes, steps=F.collect_set("steps"))
    ordered = F.array_sort(F.flatten("steps"))
    moves = slots.withColumn("steps", ordered).select(
        "user_id", "visit", "slot", "first", F.array(*[_steps_after(F.col("steps"), n) for n in range(3)]).alias("leads"))
    followed = moves.groupBy("user_id", "visit").agg(
        F.min("first").alias("visit_start"), F.array_sort(F.collect_list(F.struct("slot", "leads"))).alias("slots"))
    done = F.aggregate("slots", F.lit(0), lambda n, s: F.when(n < 3, F.get(s["leads"], n)).otherwise(n))
    counts = [F.count_if(F.col("done") >= n).alias(name)
              for n, name in enumerate(["page_visits", "document_visits", "image_visits"], 1)]
    return (followed.select(F.to_date("visit_start").alias("visit_date"), done.alias("done"))
            .groupBy("visit_date").agg(F.count(F.lit(1)).alias("visits"), *counts))
