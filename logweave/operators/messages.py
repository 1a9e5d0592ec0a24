"""Operators over Kafka-shaped records (topic, partition, offset, key, value, timestamp)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic and partition present: ``[from_offset, until_offset)`` and the message count.

    Partitions without rows do not appear; gaps left by compaction make the
    range wider than the count.
    """
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("messages")))


def with_offset_range(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Attach each row's partition range (``ranges`` has one row per topic partition).

    Rows are best aggregated first; the planner then sees two small sides.
    """
    return messages.join(ranges.select("topic", "partition", "from_offset", "until_offset"),
                         ["topic", "partition"])


def seeded_max_sum(df: DataFrame, key: list[str], part: str, value: Column | str,
                   seed: int, name: str) -> DataFrame:
    """Per key: the maximum value within each ``part``, floored at ``seed``, summed over parts.

    ``part`` is an explicit column (such as the Kafka partition), never the
    physical partition id, so the result does not depend on how rows are laid out.
    """
    v = F.col(value) if isinstance(value, str) else value
    per_part = (df.groupBy(*key, part)
                .agg(F.greatest(F.lit(seed), F.max(v)).alias("_m")))
    return per_part.groupBy(*key).agg(F.sum("_m").alias(name))


def range_label(topic: Column, partition: Column, start: Column, until: Column, name: Column) -> Column:
    """``{topic}:{partition} =>{from} -> {until} : {name}``."""
    return F.format_string("%s:%d =>%d -> %d : %s", topic, partition, start, until, name)
