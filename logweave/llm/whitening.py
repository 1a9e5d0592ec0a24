"""Whitening of embeddings: uncorrelated components of unit variance.

Entries become whole numbers (``floor(1024 * entry) + 100000``), so that sums
over any number of vectors are exact. The covariance is added up by Spark from
one small matrix per task. Its eigenvectors are first computed in single
precision and then refined by the matrix-multiplication iterations of Ogita and
Aishima in extended precision. Eigenvalues too close to be told apart that way
are separated by small eigenvalue problems within their own subspace.

Vectors that are null or hold a null, NaN or infinite entry are left out, and
so are those of another length than most (the longer one on a tie). Repeated
rows count as often as they occur. Directions in which the vectors do not differ
have no unit variance to reach; their components are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.keys import table

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0**48  # whole numbers beyond it are cut to it, so that a task can add up many

_RESULT = "deviation long, whitened array<double>"


class Whitening(NamedTuple):
    n: int
    sums: np.ndarray         # exact sum of every dimension
    components: np.ndarray   # unit eigenvectors as columns, by falling eigenvalue
    eigenvalues: np.ndarray
    total: float             # trace of the covariance

    def scales(self, components: int) -> np.ndarray:
        """What turns projections into unit variance; 0 where there is no variance."""
        e = self.eigenvalues[:components]
        real = e > max(self.total, 0.0) * len(self.sums) * np.finfo(np.float64).eps
        return np.where(real, 1 / np.sqrt(np.where(real, e, 1.0)), 0.0)


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def whole(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of whole numbers."""
    entries = np.stack(vectors.to_list()).astype(np.float64)
    return np.clip(np.floor(SCALE * entries) + OFFSET, -LARGEST, LARGEST).astype(np.int64)


def refined(matrix: np.ndarray, vectors: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix, starting from approximate ``vectors``.

    Each step measures in extended precision how far the vectors are from
    being orthogonal and from being eigenvectors, and corrects both by matrix
    products alone; the error is squared each time. Vectors whose eigenvalues lie
    closer together than that error are first turned within the subspace
    they span: the matrix, restricted to it and shifted by their mean eigenvalue,
    is small enough for double precision to tell them apart.
    """
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    size = np.linalg.norm(matrix, 2)
    for _ in range(steps if size > 0 else 0):
        gram = np.eye(len(a)) - x.T @ x
        image = x.T @ a @ x
        image, gram = (image + image.T) / 2, (gram + gram.T) / 2  # rounding must not pull the vectors together
        values = np.diag(image) / (1 - np.diag(gram))
        off = (image - np.diag(values)).astype(np.float64)
        unsure = 2 * (np.linalg.norm(off, 2) + size * np.linalg.norm(gram.astype(np.float64), 2))
        order = np.argsort(-values)
        x, values, gram, image = x[:, order], values[order], gram[np.ix_(order, order)], image[np.ix_(order, order)]
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (image + values * gram) / np.where(apart, gaps, 1), gram / 2)
        x = x + x @ change
        ends = np.flatnonzero(np.abs(np.diff(values)) > unsure) + 1
        for cluster in np.split(np.arange(len(a)), ends):
            if len(cluster) > 1:
                own = x[:, cluster]
                inner = own.T @ (a @ own - values[cluster].mean() * own)
                x[:, cluster] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1][:, ::-1]
        if np.abs(change).max() < 1e-17 * len(a):
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values)
    return values[order].astype(np.float64), x[:, order].astype(np.float64)


def _summed_products(rows: DataFrame, columns: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Sum over all vectors v of the outer product of ``(v - center) @ columns`` with itself."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((columns.shape[1], columns.shape[1]))
        for batch in batches:
            if len(batch):
                own = (whole(batch["vector"]) - center) @ columns
                total += own.T @ own
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "part": total[i, j]})

    summed = np.zeros((columns.shape[1], columns.shape[1]))
    parts = rows.mapInPandas(products, "i int, j int, part double").groupBy("i", "j").agg(F.sum("part"))
    for i, j, part in parts.toLocalIterator():
        summed[i, j] = summed[j, i] = part
    return summed


def _usable_rows(vectors: DataFrame, vector: str) -> DataFrame:
    return vectors.select(F.col(vector).alias("vector")).where(_usable(F.col("vector")))


def fit(vectors: DataFrame, vector: str = "embedding") -> Whitening | None:
    """The whitening of all usable vectors; None if there are none."""
    rows = _usable_rows(vectors, vector)
    lengths = rows.groupBy(F.size("vector").alias("size")).count().where("size > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    rows = rows.where(F.size("vector") == most["size"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                total = whole(batch["vector"]).sum(axis=0)
                yield pd.DataFrame({"i": np.arange(len(total)), "part": total})

    sums = np.zeros(most["size"], dtype=object)
    parts = rows.mapInPandas(add, "i int, part long").groupBy("i").agg(F.sum(F.col("part").cast("decimal(28, 0)")))
    for i, total in parts.toLocalIterator():
        sums[i] = int(total)
    n = most["count"]
    center = (sums / n).astype(np.float64)
    covariance = _summed_products(rows, np.eye(len(center)), center) / n
    start = np.linalg.eigh(covariance.astype(np.float32))[1]
    eigenvalues, components = refined(covariance, start)
    return Whitening(n, sums, components, eigenvalues, float(np.trace(covariance)))


def whitened(vectors: DataFrame, fitted: Whitening, vector: str = "embedding", components: int = COMPONENTS,
             result: str = "whitening") -> DataFrame:
    """The usable rows of ``vectors`` with a struct column ``result``.

    Its field ``whitened`` holds the first ``components`` components, and
    ``deviation`` the exact squared distance from the mean times the square of
    the number of fitted vectors; null where that exceeds a long.
    """
    turn = fitted.components[:, :components] * fitted.scales(components)
    center = (fitted.sums / fitted.n).astype(np.float64)
    n, sums = fitted.n, fitted.sums

    def transform(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = whole(batch) if len(batch) else np.zeros((0, len(sums)), dtype=np.int64)
            apart = np.abs(own - center).max(initial=0.0) * n + n
            if apart * apart * len(sums) < 2.0**62:
                deviation = pd.Series(((n * own - sums.astype(np.int64)) ** 2).sum(axis=1), dtype="Int64")
            else:
                exact = ((n * own.astype(object) - sums) ** 2).sum(axis=1)
                deviation = pd.Series([x if x < 2**63 else None for x in exact], dtype="Int64")
            yield pd.DataFrame({"deviation": deviation, "whitened": list((own - center) @ turn)})

    usable = vectors.where(_usable(F.col(vector)) & (F.size(vector) == len(sums)))
    return usable.withColumn(result, F.pandas_udf(transform, _RESULT)(F.col(vector)))


def identity_error(vectors: DataFrame, fitted: Whitening, vector: str = "embedding",
                   components: int = COMPONENTS) -> float:
    """Largest absolute entry of the whitened vectors' measured covariance minus the identity."""
    rows = _usable_rows(vectors, vector).where(F.size("vector") == len(fitted.sums))
    center = (fitted.sums / fitted.n).astype(np.float64)
    turn = fitted.components[:, :components] * fitted.scales(components)
    covariance = _summed_products(rows, turn, center) / fitted.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable embedding and component: its whitened value, and how well the whitening fits."""
    vectors = table(spark, folder, "embeddings", ["vec_id", "embedding"])
    fitted = fit(vectors)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if fitted is None:
        return vectors.limit(0).selectExpr(
            "vec_id", "1 as component", "0L as n", "0L as deviation", "0D as whitened", "0D as explained",
            "0D as identity_error").select(*columns)
    share = fitted.eigenvalues[:COMPONENTS] / fitted.total if fitted.total > 0 else np.zeros(COMPONENTS)
    rows = whitened(vectors, fitted).select("vec_id", "whitening.deviation",
                                            F.posexplode("whitening.whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.element_at(F.lit(share.tolist()), F.col("place") + 1).alias("explained"),
        F.lit(identity_error(vectors, fitted)).alias("identity_error")).select(*columns)
