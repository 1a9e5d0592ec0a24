"""Remove passages that repeat anywhere in the corpus, keeping their first occurrence.

A text is cut into sentences, and a sentence of more than ``LONG_SENTENCE`` words
into pieces of about eight words. The words themselves decide where such a piece
starts, so a passage is cut alike wherever it stands in a text without breaks. A
single line break counts as a space, so that lines may be wrapped at any width.
From every sentence on, the shortest run of at least ``RUN`` sentences and
``MIN_WORDS`` words is hashed, and so are two sentences of ``PAIR_WORDS`` words: 50
words copied from mid-sentence to mid-sentence may hold no more. A run that occurred
before, in a document with a smaller id or earlier in the same one, is a
repeat, and all its sentences are removed. Short runs alone never match, so
stock phrases stay.

Null text stays null; a text without a full run is left as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm import words
from logweave.llm.keys import row_key, stored, table

RUN, MIN_WORDS, PAIR_WORDS, LONG_SENTENCE = 3, 12, 20, 16
NEAR = 3  # words on either side that decide whether a piece starts at a word
_BREAK = re.compile(rb"(?<=[.!?])\s+|\n\s*\n\s*")


def _cuts(hashes: np.ndarray) -> np.ndarray:
    """Words that start a pair whose hash is the smallest among the pairs around it."""
    pairs = np.pad(words.runs(hashes, 2), NEAR, constant_values=2**64 - 1)
    return np.flatnonzero(pairs[NEAR:-NEAR] == np.lib.stride_tricks.sliding_window_view(pairs, 2 * NEAR + 1).min(axis=1))


def pieces(text: bytes, hashes: np.ndarray) -> np.ndarray:
    """The index of the word each sentence (or piece of a long one) starts with; ``hashes`` are the text's words."""
    sizes = np.array([len(sentence.split()) for sentence in _BREAK.split(text)])
    ends = np.cumsum(sizes)
    starts = (ends - sizes)[sizes > 0]
    if sizes.max() <= LONG_SENTENCE:
        return starts
    cuts = _cuts(hashes)
    return np.union1d(starts, cuts[sizes[np.searchsorted(ends, cuts, side="right")] > LONG_SENTENCE])


def _runs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Per text, parallel arrays of the runs' hashes, first pieces and numbers of pieces."""
    for batch in batches:
        texts, hashes, at, size = words.encoded(batch), [], [], []
        for part in words.groups(map(len, texts), 1 << 20):
            found = words.hash_words(texts[part])
            own = [a + pieces(t, found.hashes[a:b]) for t, a, b in zip(texts[part], found.first, found.first[1:])]
            count = np.array([len(p) for p in own])
            starts = np.concatenate([*own, [len(found.hashes)]]).astype(np.int64)
            ends = np.repeat(np.cumsum(count), count)  # where the pieces of the same text end
            here = np.arange(len(starts) - 1)
            last = np.maximum(np.searchsorted(starts, starts[:-1] + MIN_WORDS), here + RUN)
            second = np.minimum(here + 2, len(here))
            pair = (here + 2 <= ends) & (starts[second] - starts[:-1] >= PAIR_WORDS)
            # Two pairs that overlap find all that the run of their three pieces would.
            full = np.flatnonzero((last <= ends) & ~(pair & np.append(pair[1:], False)))
            first = np.concatenate([full, np.flatnonzero(pair)])
            end = np.concatenate([last[full], second[pair]])
            order = np.argsort(first, kind="stable")
            first, end = first[order], end[order]
            run = words.stretches(found.hashes, starts[first], starts[end]).view(np.int64)
            cuts = np.searchsorted(first, np.cumsum(count))[:-1]
            hashes += np.split(run, cuts)
            at += np.split((first - (ends - np.repeat(count, count))[first]).astype(np.int32), cuts)
            size += np.split((end - first).astype(np.int32), cuts)
        yield pd.DataFrame({"run": hashes, "at": at, "size": size})


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without the pieces inside any of the spans in ``repeats``."""
    for batch in batches:
        kept, removed = [], []
        for value, spans in zip(batch["text"], batch["repeats"]):
            if spans is None or not len(spans):
                kept.append(value)
                removed.append(0)
                continue
            text = value.encode("utf-8", "replace")
            begin = words.edges(np.frombuffer(text, dtype=np.uint8), words.SPACED)[0]
            starts = pieces(text, words.hash_words([text]).hashes)
            offsets = [*begin[starts].tolist(), len(text)]
            gone = np.zeros(len(starts), dtype=bool)
            for span in spans:
                gone[span["at"]:span["at"] + span["size"]] = True
            kept.append((text[:offsets[0]] + b"".join(
                text[a:b] for a, b, out in zip(offsets, offsets[1:], gone) if not out)).decode().rstrip())
            removed.append(int(np.diff([*starts, len(begin)])[gone].sum()))
        yield batch.drop(columns=["repeats"]).assign(text=kept, removed_words=removed)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, the ``text`` left, and ``removed_words``.

    Rows that share an id count as one document; those without an id stand for themselves.
    """
    key = row_key(doc_id, text)
    own = docs.select(F.col(doc_id).alias("doc_id"), key.alias("row_key"), F.col(text).alias("text"))
    whole = isinstance(docs.schema[doc_id].dataType, T.IntegralType)
    doc = F.coalesce(*[F.col(c) if whole else F.col(c).cast("string") for c in ("doc_id", "row_key")])
    found = own.select(doc.alias("doc"), "row_key",
                       F.pandas_udf(_runs, "run array<bigint>, at array<int>, size array<int>")("text").alias("r"))
    runs = stored(found.select("doc", "row_key", F.explode(F.arrays_zip("r.run", "r.at", "r.size")).alias("r"))
                  .select("doc", "row_key", "r.*"), "runs")
    repeated = stored(runs.groupBy("run").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("run", "first"), "repeated_runs")
    repeats = (runs.join(repeated, "run").where(F.struct("doc", "at") > F.col("first"))
               .select("row_key", F.struct("at", "size").alias("span")).distinct()
               .groupBy("row_key").agg(F.collect_list("span").alias("repeats")))
    joined = own.join(repeats, "row_key", "left").select("doc_id", "text", "repeats")
    kind = docs.schema[doc_id].dataType.simpleString()
    return joined.mapInPandas(_without, f"doc_id {kind}, text string, removed_words long")


def repeated_spans_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that other documents held before it."""
    return without_repeats(table(spark, folder, "documents", ["doc_id", "text"]))
