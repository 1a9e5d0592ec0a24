"""Filters, counts, grouping, ranking and join helpers.

All of them are plain DataFrame compositions: Catalyst plans the partial
(map-side) aggregation, pushes filters into the scan and picks the join
strategy from runtime sizes when adaptive execution is on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A small side is broadcast only when it provably holds at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def count_matching(df: DataFrame, value: str, needles: dict[str, str]) -> DataFrame:
    """One row: for each output name, the number of rows whose ``value`` contains the needle.

    All needles are counted in a single scan.
    """
    aggs = [F.coalesce(F.count_if(F.col(value).contains(n)), F.lit(0)).cast("bigint").alias(name)
            for name, n in needles.items()]
    return df.agg(*aggs)


def count_by_key(df: DataFrame, keys: Sequence[str] | str, name: str = "count") -> DataFrame:
    """Occurrences per key; partial counts are combined before the shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct values, as a double, from a mergeable HLL sketch.

    Each task builds a DataSketches HLL sketch per group and the sketches are
    unioned after the shuffle, so no value list ever travels. Small groups stay
    in the sketch's exact list mode; large ones have a relative standard error
    of about ``1.04 / sqrt(2 ** lg_k)`` (0.8 % at the default).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded top-k, not a full sort.

    With ``rank_col`` the 1-based position is added as an int column.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def sorted_values_by_key(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Per key, every value with duplicates kept, as a sorted array.

    Values are first counted per (key, value) so the shuffle carries distinct
    pairs only; a hot key holding many repeats does not grow its group. The
    repeats are expanded after the final aggregation.
    """
    pairs = (df.select(F.col(key), value.alias("_v"))
             .groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_n")))
    grouped = pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_v").alias("v"), F.col("_n").alias("n")))).alias("_vs"))
    expanded = F.flatten(F.transform(F.col("_vs"), lambda s: F.array_repeat(s["v"], s["n"].cast("int"))))
    return grouped.select(F.col(key), expanded.alias(name))


def smallest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct values of ``key`` (a bounded top-k over distinct keys)."""
    return df.select(key).distinct().orderBy(F.col(key)).limit(n)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Beyond the bound the DataFrame is returned unchanged and the planner
    falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (later rows replace earlier ones).

    Expressed as a ``max`` over a struct led by the order columns, so it is a
    partial aggregation: each task keeps one candidate per key before the
    shuffle, whatever the skew of a key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"_best.{c}").alias(c) for c in rest]
    return best.select(*out).select(*df.columns)


def rows_where(df: DataFrame, record: str, keep: Callable[[Column], Column]) -> DataFrame:
    """Rows whose struct column ``record`` satisfies ``keep``.

    The selection is a generator over a zero-or-one element array, so the
    expression behind ``record`` is computed once per row and never copied
    into a pushed-down predicate.
    """
    others = [c for c in df.columns if c != record]
    return df.select(*others, F.explode(F.filter(F.array(record), keep)).alias(record))


def materialize(df: DataFrame, record: str) -> DataFrame:
    """``df`` with the struct ``record`` computed once per row before any later filter.

    Filters written afterwards stop at this point instead of being pushed
    below it with the expression behind ``record`` copied into them.
    """
    return rows_where(df, record, lambda r: F.lit(True))
