"""Toxicity from a weighted lexicon, robust to disguised spelling.

Look-alike letters, digits and symbols are folded first (``1d10t`` reads
``idiot``). An Aho-Corasick automaton then finds every lexicon stem at the start
of a word. Stems and weights are learned from labelled documents: the log ratio
of their frequency in toxic and in other ones. Harmless phrases that contain a
stem cancel it. The sum of weights is divided by a slowly growing function of
the text's length and mapped to 0..1; null and empty text scores 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, log1p

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.keys import table

LABELLED_DOCUMENTS = 20_000  # the lexicon is learned from at most so many labelled documents
STEM_LENGTHS = range(3, 11)
MIN_DOCUMENTS, MIN_WEIGHT = 5, 4.0
FULL_WEIGHT = 20.0  # a sum of weights that counts as toxic beyond doubt in a short text
TOXIC = 0.3

# Cyrillic and Greek letters that look like Latin ones, then digits and symbols used for letters.
_ALIKE = dict(zip("асеорхуіѕјԁкмтнвαορνικτ", "aceopxyisjdkmthbaopvikt")) | dict(zip("013457@$", "oieastas"))
_FOLD = str.maketrans(_ALIKE | {c: " " for c in "\n\t\r\v\f.,;:!?\"'()[]{}<>|/\\*#%&+=~^_`-"})
# Everyday phrases in which an insult is none.
HARMLESS = ["trash can", "trash bin", "trash bag", "clown fish", "idiot proof", "idiot light", "pond scum",
            "soap scum", "sore loser award", "stupid simple"]


def folded(text: str | None) -> str:
    """Lower-cased text with disguises undone and punctuation as spaces, between two spaces."""
    return f" {text.lower().translate(_FOLD)} " if isinstance(text, str) else " "


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            found = set(folded(text).split())
            counts[bool(toxic)].update({w[:k] for w in found for k in STEM_LENGTHS if len(w) >= k} | {""})
    stems = list(counts[True].keys() | {""})
    yield pd.DataFrame({"stem": stems, "toxic": [counts[True][s] for s in stems], "other": [0] * len(stems)})
    stems = list(counts[False].keys() | {""})
    yield pd.DataFrame({"stem": stems, "toxic": [0] * len(stems), "other": [counts[False][s] for s in stems]})


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of stems from rows of ``text`` and ``toxic`` (0 or 1).

    Of stems that extend each other, the longest that still occurs nearly as often is taken.
    """
    counts = (labelled.dropna().mapInPandas(_stem_counts, "stem string, toxic long, other long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    total = counts.where("stem = ''").first()
    if total is None or not total["toxic"]:
        return {}
    weight = F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1)) - F.log((F.col("other") + 0.5) / (total["other"] + 1))
    telling = (counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("stem") != "")).withColumn("weight", weight)
               .where(F.col("weight") >= MIN_WEIGHT).orderBy(F.desc(F.col("toxic") / (F.col("other") + 1)), "stem"))
    weights, often = {}, {}
    for row in telling.toLocalIterator():  # the labelled documents bound their number
        weights[row["stem"]], often[row["stem"]] = row["weight"], row["toxic"]
    children: dict[str, str] = {}
    for stem in sorted(weights, key=often.__getitem__):
        children[stem[:-1]] = stem
    chosen: dict[str, float] = {}
    for stem in sorted(weights, key=len):
        if any(stem[:k] in chosen for k in STEM_LENGTHS if k < len(stem)):
            continue
        while often.get(children.get(stem, ""), 0) >= 0.9 * often[stem]:
            stem = children[stem]
        chosen[stem] = weights[stem]
    return chosen


def scored(docs: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` between 0 and 1."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for stem, weight in lexicon.items():
            automaton.add_word(f" {stem}", (weight, len(stem)))
        for phrase in HARMLESS:
            automaton.add_word(f" {phrase} ", (0.0, len(phrase) + 1))
        automaton.make_automaton()
        for batch in batches:
            out = []
            for value in batch:
                plain = folded(value)
                hits, harmless = {}, []
                for end, (weight, size) in automaton.iter(plain):
                    if weight:
                        hits[end - size] = max(weight, hits.get(end - size, 0.0))
                    else:
                        harmless.append((end - size, end))
                total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in harmless)) if hits else 0.0
                out.append(1 - exp(-total / FULL_WEIGHT / (1 + 0.1 * log1p(len(plain) / 6000))))
            yield pd.Series(out, dtype="float64")

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")(F.col(text)))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a quarter of the documents, by id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, folder, "documents", ["doc_id", "text"])
    labels = (table(spark, folder, "labels", ["doc_id", "toxic"]).dropna().where(~held_out)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS))
    lexicon = learn_lexicon(docs.join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    return scored(docs, lexicon).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))
