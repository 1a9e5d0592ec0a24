"""Hashed character n-grams: counts over a corpus and sums of weights per text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm import words

BUCKETS = 1 << 16
SIZE = 4


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte; texts shorter than that have none."""
    if len(data) < SIZE:
        return np.zeros(0, dtype=np.uint32)
    n = len(data) - SIZE + 1
    packed = np.zeros(n, dtype=np.uint32)
    for k in range(SIZE):
        packed |= data[k:k + n].astype(np.uint32) << np.uint32(8 * k)
    return (packed * np.uint32(2654435761)) >> np.uint32(16)


def _blocks(texts: Sequence[bytes]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of the texts, the buckets of all their n-grams, and where each text's begin.

    Texts are joined by line breaks; n-grams that cross into the next text
    count for the earlier one, so every text is seen as ending in a break.
    """
    for part in words.groups(map(len, texts), 1 << 20):
        joined = b"\n".join([*texts[part], b"\n" * (SIZE - 1)])
        starts = np.cumsum([0, *(len(t) + 1 for t in texts[part])])
        yield part, buckets(np.frombuffer(joined, dtype=np.uint8)), starts


def corpus_counts(docs: DataFrame, text: str, group: str) -> DataFrame:
    """Occurrences of each bucket per value of ``group``: columns group, bucket, n.

    Each task adds up its own texts first, so what is shuffled is at most one
    row per bucket, group and task.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("name"):
                total = totals.setdefault(name, np.zeros(BUCKETS, dtype=np.int64))
                for _, found, _ in _blocks(words.encoded(rows["text"])):
                    total += np.bincount(found, minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"name": name, "bucket": used.astype(np.int32), "n": total[used]})

    rows = docs.select(F.col(group).cast("string").alias("name"), F.col(text).alias("text")).dropna()
    return (rows.mapInPandas(count, "name string, bucket int, n long")
            .groupBy("name", "bucket").agg(F.sum("n").alias("n")))


def log_shares(counts: DataFrame, smoothing: float = 1.0) -> dict[str, np.ndarray]:
    """Per group the smoothed log share of every bucket (64K numbers a group)."""
    totals: dict[str, np.ndarray] = {}
    for row in counts.toLocalIterator():
        totals.setdefault(row["name"], np.full(BUCKETS, smoothing))[row["bucket"]] += row["n"]
    return {name: np.log(total / total.sum()) for name, total in totals.items()}


def mean_weights(texts: Sequence[bytes], weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's n-grams; 0 for an empty text."""
    out = np.zeros(len(texts))
    for part, found, starts in _blocks(texts):
        total = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
        size = np.diff(starts)
        out[part] = np.where(size > 1, (total[starts[1:]] - total[starts[:-1]]) / size, 0.0)
    return out
