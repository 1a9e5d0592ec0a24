"""Counting which items occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_groups(df: DataFrame, group: str, item: str, block: int = 1000) -> DataFrame:
    """For every two items found in one group: ``a`` < ``b`` and the number ``n`` of groups that hold both.

    Repeated rows count once. The items of a large group are dealt into blocks of about
    ``block``, and every two blocks meet in a row of their own. So the pairs of a group with very many
    items are spread over tasks, and each task adds up its pairs before they are shuffled.
    """
    held = df.select(F.col(group).alias("_group"), F.col(item).alias("_item")).dropna().distinct()
    blocks = held.groupBy("_group").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("_item"), F.col("_blocks")).cast("int")
    dealt = (held.join(blocks, "_group").groupBy("_group", "_blocks", own.alias("_own"))
             .agg(F.collect_list("_item").alias("_items")))
    meetings = (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
                .groupBy("_group", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
                .agg(F.collect_list("_items").alias("_met")))
    second = F.coalesce(F.get("_met", F.lit(1)), F.get("_met", F.lit(0)))
    alone = F.col("_low") == F.col("_high")
    pairs = (meetings.where(alone | (F.size("_met") == 2))
             .select(alone.alias("_alone"), F.explode(F.get("_met", F.lit(0))).alias("x"), second.alias("_second"))
             .select("_alone", "x", F.explode("_second").alias("y")).where(~F.col("_alone") | (F.col("x") < F.col("y"))))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(
        F.count(F.lit(1)).alias("n"))
