"""Matching each row of one table with the nearest row in time of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_in_time(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, result: str,
                    later: bool = False, ties: Sequence[str] = (), slice_seconds: int = 600) -> DataFrame:
    """``left`` with a struct column ``result``: the last row of ``right`` at or before its time.

    With ``later`` it is the first row at or after that time instead. Rows
    meet on equal ``key``; among rows of ``right`` at one moment the greatest in
    ``ties`` counts. Rows of ``left`` without a match, or without key or time, keep null.

    Both tables are merged in time order and the last row seen is carried
    forward. The timeline of a key is cut into slices that are ordered on their own,
    so a key with a third of all rows is spread over tasks. What a slice hands on
    to the next is one row, and only these rows are put in order per key.
    """
    def ticks(time: str) -> Column:
        micros = F.unix_micros(time)
        return -micros if later else micros

    found = F.struct(ticks(right_time).alias("_at"), *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(ties)],
                     F.struct(*[F.col(c) for c in right.columns]).alias("row"))
    left_rows = left.select(F.col(key).alias("_key"), ticks(left_time).alias("_at"), F.lit(1).alias("_side"),
                            F.struct(*[F.col(c) for c in left.columns]).alias("_left"))
    right_rows = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), ticks(right_time).alias("_at"), F.lit(0).alias("_side"), found.alias("_found"))
    part = F.floor(F.col("_at") / F.lit(slice_seconds * 1_000_000)).alias("_slice")
    merged = left_rows.unionByName(right_rows, allowMissingColumns=True).select("*", part)

    so_far = Window.partitionBy("_key", "_slice").orderBy("_at", "_side", "_found").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = merged.withColumn("_seen", F.last("_found", ignorenulls=True).over(so_far)).where("_side = 1")
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (merged.groupBy("_key", "_slice").agg(F.max("_found").alias("_last"))
                 .select("_key", "_slice", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
                 .where(F.col("_carried").isNotNull()))
    matched = inside.join(handed_on, ["_key", "_slice"], "left")
    row = F.when(F.col("_at").isNotNull(), F.coalesce("_seen", "_carried"))
    return matched.select("_left.*", row["row"].alias(result))
