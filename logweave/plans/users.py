"""Who is behind the user ids of the web logs: shared addresses and automation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.graphs import connected
from logweave.plans.weblogs import parse_weblog, weblog_lines
from logweave.session import job

# Programs that name themselves in the agent field.
TOOL_AGENTS = r"(?i)bot\b|bot/|crawler|spider|monitor|curl|wget|python|java/|okhttp|httpclient"

# A day counts as round the clock when requests fall in this many of its hours.
BUSY_HOURS = 20


def _signed_in(spark: SparkSession, folder: str) -> DataFrame:
    return parse_weblog(weblog_lines(spark, folder)).where(F.col("user_id").isNotNull())


def users_by_address(requests: DataFrame) -> DataFrame:
    """Groups of users connected through addresses: user_id, group_id (its smallest user id) and users.

    Users and addresses are the nodes of one graph. Users sort before
    addresses, so the smallest node of a group is its smallest user id. An address shared by very many users
    adds one link for each of them, never a link for each pair.
    """
    def node(kind: int, name: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"))

    pairs = requests.select("user_id", "ip").distinct()
    groups = (connected(pairs.select(node(0, "user_id").alias("a"), node(1, "ip").alias("b")))
              .where("node.kind = 0").select(F.col("node.name").alias("user_id"), F.col("root.name").alias("group_id"))
              .checkpoint())
    return groups.join(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("users")), "group_id").select(
        "user_id", "group_id", "users")


@job
def linked_users(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-in users who share client addresses, directly or through others: shared logins and households."""
    return users_by_address(_signed_in(spark, folder))


def automation_evidence(requests: DataFrame) -> DataFrame:
    """Per signed-in user, how much its requests look like those of a program.

    - ``days`` and ``busy_days``: days with requests, and those with requests in ``BUSY_HOURS`` or more hours;
      people sleep.
    - ``addresses``: effective number of client addresses, the squared number of requests over the sum of
      squares per address; a server keeps few however much it sends.
    - ``tool_share``: share of requests whose agent names a program.

    Requests are first reduced to one row per user, hour and address, which also thins out the busiest user.
    """
    hourly = (requests.groupBy("user_id", F.date_trunc("hour", "event_time").alias("hour"), "ip")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("agent").rlike(TOOL_AGENTS)).alias("tools")).checkpoint())
    by_day = (hourly.groupBy("user_id", F.to_date("hour").alias("_day"))
              .agg(F.count_distinct("hour").alias("_hours"), F.sum("n").alias("n"), F.sum("tools").alias("tools"))
              .groupBy("user_id").agg(F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("days"),
                                      F.count_if(F.col("_hours") >= BUSY_HOURS).alias("busy_days"),
                                      (F.sum("tools") / F.sum("n")).alias("tool_share")))
    by_address = hourly.groupBy("user_id", "ip").agg(F.sum("n").cast("double").alias("n")).groupBy("user_id").agg(
        (F.pow(F.sum("n"), 2) / F.sum(F.col("n") * F.col("n"))).alias("addresses"))
    return by_day.join(by_address, "user_id").select("user_id", "requests", "days", "busy_days", "addresses", "tool_share")


@job
def automated_users(spark: SparkSession, folder: str, max_addresses: float = 10, min_tool_share: float = 0.9,
                    min_requests: int = 20) -> DataFrame:
    """Signed-in users whose requests come from programs, with the evidence and a reason.

    A user is reported who sends round the clock on most of its days from few addresses, or who names a
    program in nearly all of at least ``min_requests`` requests. People who are merely busy use many
    addresses or rest at night.
    """
    evidence = automation_evidence(_signed_in(spark, folder))
    tireless = ((F.col("requests") >= min_requests) & (2 * F.col("busy_days") > F.col("days"))
                & (F.col("addresses") <= max_addresses))
    named = (F.col("requests") >= min_requests) & (F.col("tool_share") >= min_tool_share)
    reason = F.when(tireless, F.lit("round the clock from few addresses")).when(named, F.lit("agent names a program"))
    return evidence.withColumn("reason", reason).where(F.col("reason").isNotNull())
