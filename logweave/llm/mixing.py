"""Mixing a corpus to target weights with soft domain membership.

A naive Bayes classifier over hashed character n-grams, fitted on labelled
rows, gives every document a posterior over domains. Nonnegative document rates
are then fitted by projected gradient descent so that the expected words of
each domain (rate x words x posterior, summed over documents) match the
targets. Only one total per domain travels in a step; a document's rate follows
from its posterior and the steps so far.

A document with null or empty text has no words: its posterior is flat and
does not count. Without labelled rows every rate is 1.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import ngrams, words
from logweave.llm.keys import keyed_rows, row_key, stored, table

LABELLED_DOCUMENTS = 20_000  # the classifier is fitted on at most so many labelled rows
SHARPNESS = 20.0  # how fast a lead in mean log likelihood turns into certainty
EVENNESS = 0.7    # targets are the natural shares to this power
STEPS, TOLERANCE = 50, 1e-3


def fit_domains(labelled: DataFrame, doc_id: str, text: str, domain: str) -> dict[str, np.ndarray]:
    """Log shares of n-grams per domain, from the labelled rows with the smallest id hashes."""
    rows = labelled.select(doc_id, text, domain).dropna()
    ids = (rows.select(F.col(doc_id).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id")
           .limit(LABELLED_DOCUMENTS))
    sample = rows.join(F.broadcast(ids), F.col(doc_id) == F.col("_id"), "left_semi")
    return ngrams.log_shares(ngrams.corpus_counts(sample, text, domain))


def memberships(docs: DataFrame, model: dict[str, np.ndarray], doc_id: str, text: str) -> DataFrame:
    """Per row of ``docs``: doc_id, row_key, n_words and ``posterior`` in sorted order of the domains."""
    shares = docs.sparkSession.sparkContext.broadcast([model[d].astype(np.float32) for d in sorted(model)])

    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = words.encoded(batch)
            fit = np.stack([ngrams.mean_weights(texts, s) for s in shares.value], axis=1) * SHARPNESS
            odds = np.exp(fit - fit.max(axis=1, keepdims=True))
            yield pd.DataFrame({"n_words": [len(t.split()) for t in texts],
                                "posterior": list(odds / odds.sum(axis=1, keepdims=True))})

    found = F.pandas_udf(classify, "n_words long, posterior array<double>")(F.col(text))
    return docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"),
                       found.alias("found")).select("doc_id", "row_key", "found.*")


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after the given steps: from 1, down each gradient, never below 0."""
    if not steps:
        return F.lit(1.0)

    def down(rate: Column, step: Column) -> Column:
        slope = F.aggregate(F.zip_with("posterior", step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), rate - slope)

    return F.aggregate(F.array(*[F.array(*map(F.lit, s)) for s in steps]), F.lit(1.0), down)


def _totals(members: DataFrame, domains: int, rate: Column) -> np.ndarray:
    weighted = members.select((rate * F.col("n_words")).alias("words"), "posterior")
    row = weighted.agg(*[F.sum(F.col("words") * F.col("posterior")[d]) for d in range(domains)]).first()
    return np.array([x or 0.0 for x in row])


def fit_rates(members: DataFrame, domains: int, weights: np.ndarray | None = None) -> list[list[float]]:
    """Gradient steps that bring the expected words per domain to the targets.

    ``weights`` are the target shares; by default the natural shares, evened
    out. Their total is the smallest at which no domain shrinks, so that
    rare domains are repeated and none is thinned.
    """
    supply = _totals(members, domains, F.lit(1.0))
    if not supply.sum():
        return []
    share = (supply / supply.sum()) ** EVENNESS if weights is None else np.asarray(weights, dtype=float)
    there = supply > 0
    share = np.where(there, share, 0.0) / share[there].sum()
    wanted = share[there & (share > 0)]
    target = share * (supply[there & (share > 0)] / wanted).max()
    steps: list[list[float]] = []
    total = supply
    while len(steps) < STEPS and np.abs(total - target).max() > TOLERANCE * target.sum():
        # Scaled by each domain's supply, a full step cannot overshoot.
        steps.append([float(x) for x in (total - target) / np.where(there, supply, 1.0)])
        total = _totals(members, domains, _rate(steps))
    else:
        if np.abs(total - target).max() > TOLERANCE * target.sum():
            warnings.warn(f"mixing stopped after {STEPS} steps at {total.tolist()} words, short of {target.tolist()}")
    return steps


def document_rates(docs: DataFrame, labelled: DataFrame, domain: str = "lang", doc_id: str = "doc_id",
                   text: str = "text", weights: np.ndarray | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, row_key, n_words, the likeliest ``domain``, ``rate`` and ``copies``.

    ``copies`` rounds the rate up or down at random by the row's hash, so its expectation is the rate.
    """
    model = fit_domains(labelled, doc_id, text, domain)
    if not model:
        flat = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"),
                           F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")).cast("long").alias("n_words"))
        return flat.select("*", F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"),
                           F.lit(1).alias("copies"))
    members = stored(memberships(docs, model, doc_id, text), "memberships")
    rate = _rate(fit_rates(members, len(model), weights))
    names = F.array(*map(F.lit, sorted(model)))
    chance = F.pmod(F.xxhash64("row_key"), F.lit(1_000_000)) / 1_000_000
    return (members.withColumn("rate", F.when(F.col("n_words") > 0, rate).otherwise(1.0))
            .select("doc_id", "row_key", "n_words",
                    F.element_at(names, F.array_position("posterior", F.array_max("posterior")).cast("int")).alias("domain"),
                    "rate", F.floor(F.round("rate", 6) + chance).cast("int").alias("copies")))


def mixed(docs: DataFrame, labelled: DataFrame, domain: str = "lang", doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``docs`` sampled at the fitted rates: each row as often as its ``copies``, numbered in ``copy_no``.

    Columns of ``docs`` named ``mixing_rate`` or ``copy_no``, as from an earlier run, are replaced.
    """
    rates = document_rates(docs, labelled, domain, doc_id, text).select(
        "row_key", F.col("rate").alias("mixing_rate"), "copies").dropDuplicates(["row_key"])
    keyed = keyed_rows(docs.drop("mixing_rate", "copy_no"), doc_id, text).join(rates, "row_key").where("copies > 0")
    return keyed.select("row.*", "mixing_rate", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rate towards an evened-out mix of languages."""
    docs = table(spark, folder, "documents", ["doc_id", "text", "lang"])
    return document_rates(docs, docs).drop("row_key")
