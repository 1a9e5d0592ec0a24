"""Ranked lexical search: the best documents for each query text.

A document's score is a sum over the query's terms, each weighted by its rarity
and damped by the length of the document, in whole numbers so that every run
ranks alike. Queries are answered in passes over the corpus:

1. Documents are reduced to the terms that the pass asks for, with their counts.
2. In each block of documents, bitmaps tell which of a query's terms a document
   holds. Documents with the same bitmap form a group, whose highest possible
   score follows from the bitmap alone.
3. Groups are scored from the highest possible score down, until the next one
   cannot reach the worst document of the ranking so far.
4. What the blocks found is ranked together; a block gives at most ``top``
   documents a query.

Terms are runs of digits, letters and non-ASCII characters; only A-Z are
lower-cased. Null texts have no terms, and queries without terms find nothing.
Each row of the queries is ranked for itself, and each row of the documents can
be found, repeated rows too. Equal scores are ordered by id, missing ids last.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.keys import stored, table

TOP = 20
PASS_TERMS = 4096  # distinct terms asked for in one pass; a longer query has a pass of its own
CELLS = 1 << 22  # of the table of terms and documents that a task holds at a time

_FOUND = "n long, terms array<int>, counts array<long>"


class Query(NamedTuple):
    item_id: Any
    terms: np.ndarray    # hashes in order, or places in the vocabulary of the pass
    repeats: np.ndarray  # how often the query holds each term


def _terms(texts: list[str | None]) -> words.HashedWords:
    return words.hash_words([t.lower() for t in words.encoded(texts)], words.ALNUM)


def _passes(queries: DataFrame) -> Iterator[tuple[np.ndarray, list[Query]]]:
    """Queries with at most ``PASS_TERMS`` distinct terms together, and these terms in order."""
    waiting: list[Query] = []
    known = np.zeros(0, dtype=np.uint64)
    for item_id, text in queries.toLocalIterator():
        terms, repeats = np.unique(_terms([text]).hashes, return_counts=True)
        if not len(terms):
            continue
        merged = np.union1d(known, terms)
        if waiting and len(merged) > PASS_TERMS:
            yield known, waiting
            waiting, merged = [], terms
        waiting.append(Query(item_id, terms, repeats))
        known = merged
    if waiting:
        yield known, waiting


def _reduced(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, the number of terms ``n``, and the places in ``vocabulary`` of those found with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        for batch in batches:
            rows = []
            for part in words.groups(batch.str.len().fillna(0).astype(int)):
                found = _terms(batch.iloc[part])
                place = np.minimum(np.searchsorted(asked, found.hashes), len(asked) - 1)
                hit = np.flatnonzero(asked[place] == found.hashes)
                sizes = np.diff(found.first)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                pairs, counts = np.unique(owner[hit] * len(asked) + place[hit], return_counts=True)
                edges = np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(asked))
                terms = (pairs % len(asked)).astype(np.int32)
                rows += [(n, terms[a:b], counts[a:b]) for n, a, b in zip(sizes, edges, edges[1:])]
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return docs.select("doc_id", F.pandas_udf(reduce, _FOUND)("text").alias("found")).select("doc_id", "found.*")


def _groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each document (column) with the same terms (rows), and which terms each group has."""
    bits = np.packbits(present, axis=0)
    masks = np.zeros((present.shape[1], -(-len(bits) // 8) * 8), dtype=np.uint8)
    masks[:, :len(bits)] = bits.T
    whole = masks.view(np.uint64 if masks.shape[1] == 8 else np.dtype((np.void, masks.shape[1]))).ravel()
    _, first, group = np.unique(whole, return_index=True, return_inverse=True)
    return group, present[:, first]


def best_in_block(parts: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (columns of ``parts``) that may be among the ``top``, and their scores.

    ``parts`` holds what each term (row) gives a document before its weight.
    Documents below ``least`` are of no interest.
    """
    group, masks = _groups(parts > 0)
    highest = (weights * parts.max(axis=1)) @ masks
    order = np.argsort(-highest, kind="stable")
    members = np.argsort(group, kind="stable")
    edges = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=len(order)))])
    docs, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    done, step = 0, 8
    while done < len(order) and highest[order[done]] >= least:
        some = order[done:done + step]
        more = np.concatenate([members[edges[g]:edges[g + 1]] for g in some[highest[some] >= least]])
        docs = np.concatenate([docs, more])
        scores = np.concatenate([scores, weights @ parts[:, more]])
        if len(scores) >= top:
            least = max(least, int(np.partition(scores, -top)[-top]))
        done, step = done + step, step * 4
    good = scores >= least
    return docs[good], scores[good]


def _search(docs: DataFrame, vocabulary: np.ndarray, queries: list[Query], top: int) -> DataFrame:
    """Candidates of one pass: ``query`` (place in ``queries``), ``doc_id``, ``score``."""
    reduced = stored(_reduced(docs, vocabulary).where("n > 0"), "searched_terms")
    n_docs, n_terms = reduced.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for term, n in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    rarity = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    asked = []
    for query in queries:
        places = np.searchsorted(vocabulary, query.terms)
        asked.append((places, rarity[places] * query.repeats))
    shared = docs.sparkSession.sparkContext.broadcast(asked)
    size = max(1, CELLS // len(vocabulary))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = [np.zeros(0, dtype=np.int64)] * len(shared.value)  # best scores so far, at most ``top`` a query
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                block = batch.slice(start, size)
                block = block.take(pc.sort_indices(block["doc_id"]))  # missing ids come last
                owner = np.repeat(np.arange(len(block)), pc.list_value_length(block["terms"]).to_numpy())
                tf = block["counts"].flatten().to_numpy()
                damping = 75 + (25 * block["n"].to_numpy() * n_docs) // n_terms
                parts = np.zeros((len(vocabulary), len(block)), dtype=np.int64)
                parts[block["terms"].flatten().to_numpy(), owner] = (
                    (1_000_000_000 * tf) // (1000 * tf + 12 * damping[owner]))
                for number, (places, weights) in enumerate(shared.value):
                    known = reached[number]
                    least = int(known[0]) if len(known) == top else 1
                    found, scores = best_in_block(parts[places], weights, top, least)
                    best = np.lexsort((found, -scores))[:top]
                    if len(best):
                        reached[number] = np.sort(np.concatenate([known, scores[best]]))[-top:]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(best), number, dtype=np.int32)),
                             block["doc_id"].take(pa.array(found[best])), pa.array(scores[best])],
                            names=["query", "doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return reduced.mapInArrow(find, f"query int, doc_id {id_type}, score long")


def ranked(docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", query: str = "text") -> DataFrame:
    """The ``top`` documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` above 0."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(item_id).alias("item_id"), F.col(query).alias("text"))
    item_type = asked.schema["item_id"].dataType.simpleString()
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    results = []
    for vocabulary, some in _passes(asked):
        names = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(some)], f"query int, item_id {item_type}")
        results.append(_search(docs, vocabulary, some, top)
                       .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
                       .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    nothing = docs.join(asked.limit(0).select("item_id"), F.lit(False)).select(
        "item_id", F.lit(1).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return functools.reduce(DataFrame.unionByName, results) if results else nothing


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    return ranked(table(spark, folder, "documents", ["doc_id", "text"]),
                  table(spark, folder, "benchmark", ["item_id", "text"]))
