"""Quality rules: text statistics and a likelihood ratio between trusted and raw text.

Hashed character n-grams are counted over the whole corpus and over a sample
of trusted documents. A document's score is the mean log ratio of the two
multinomials over its n-grams, so it does not depend on length: ordinary text
lies around zero, symbol runs, shouting and other junk far below. The same
fixed threshold decides every document.

Null text counts as empty. An empty document has no words and is rejected by
the basic rules. Without trusted documents every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import ngrams, words
from logweave.llm.keys import table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5  # of words inside three-word windows found more than once
MIN_SCORE = -0.1
TRUSTED_DOCUMENTS = 20_000  # the trusted multinomial is fitted on at most so many documents

_SYMBOL = ~words.bytes_outside(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, score double")


def _repeated_words(found: words.HashedWords) -> np.ndarray:
    """Per text, how many words lie in a three-word window found twice or more in that text."""
    n = len(found.hashes)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    covered = np.zeros(n, dtype=bool)
    if n >= 3:
        own = np.flatnonzero(text[2:] == text[:-2])
        window = words.mix(words.runs(found.hashes, 3)[own] + text[own].astype(np.uint64) * np.uint64(words._BASE))
        order = np.argsort(window)
        same = window[order[1:]] == window[order[:-1]]
        again = own[np.concatenate([order[1:][same], order[:-1][same]])]
        for k in range(3):
            covered[again + k] = True
    return np.bincount(text[covered], minlength=len(found.first) - 1)


def _repeated_lines(text: bytes) -> int:
    if b"\n" not in text:
        return 0
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def statistics(texts: list[bytes]) -> pd.DataFrame:
    """Word, character, symbol and repetition counts of each UTF-8 text."""
    parts = []
    for part in words.groups(map(len, texts)):
        found = words.hash_words(texts[part])
        data = np.frombuffer(b"\n".join([*texts[part], b""]), dtype=np.uint8)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts[part])])[:-1]
        letters = words.SPACED[data] & ((data & 0xC0) != 0x80)
        parts.append(pd.DataFrame({
            "n_words": np.diff(found.first),
            "word_chars": np.add.reduceat(letters, starts, dtype=np.int64),
            "n_symbols": np.add.reduceat(_SYMBOL[data], starts, dtype=np.int64),
            "n_dup_lines": [_repeated_lines(t) for t in texts[part]],
            "n_repeat_words": _repeated_words(found)}))
    return pd.concat(parts, ignore_index=True)


def trusted_ratio(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log ratio of trusted to raw share for every n-gram bucket.

    ``trusted`` holds ids in ``doc_id``; the documents with the smallest hashes
    are taken, at most ``TRUSTED_DOCUMENTS``, which bounds the broadcast. Raw
    counts cover all of ``docs``.
    """
    sample = (trusted.select(F.col(doc_id).alias("_trusted")).dropna().distinct()
              .orderBy(F.xxhash64("_trusted"), "_trusted").limit(TRUSTED_DOCUMENTS))
    marked = docs.select(doc_id, text).join(F.broadcast(sample), F.col(doc_id) == F.col("_trusted"), "left")
    marked = marked.select(F.col(text).alias("text"),
                           F.when(F.col("_trusted").isNull(), "other").otherwise("trusted").alias("part"))
    counts = ngrams.corpus_counts(marked, "text", "part")
    both = counts.unionByName(counts.groupBy("bucket").agg(F.sum("n").alias("n")).withColumn("name", F.lit("raw")))
    shares = ngrams.log_shares(both)
    if "trusted" not in shares:
        return np.zeros(ngrams.BUCKETS)
    return shares["trusted"] - shares["raw"]


def judge(docs: DataFrame, ratio: np.ndarray, text: str = "text", min_score: float = MIN_SCORE,
          result: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``result``: the statistics, ``score`` and the verdict ``kept``."""
    weights = docs.sparkSession.sparkContext.broadcast(ratio.astype(np.float32))

    def assess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = words.encoded(batch)
            out = statistics(texts) if texts else pd.DataFrame(columns=[c.split()[0] for c in _RESULT.split(", ")])
            out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                                  | (out["n_repeat_words"] > MAX_REPEATED_SHARE * out["n_words"]))
            score = ngrams.mean_weights(texts, weights.value)
            out["kept"] = ~out["base_failed"].astype(bool) & (score >= min_score)
            out["score"] = score
            yield out

    return docs.withColumn(result, F.pandas_udf(assess, _RESULT)(F.col(text)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document; documents labelled good are the trusted text."""
    docs = table(spark, folder, "documents", ["doc_id", "text"])
    labels = table(spark, folder, "labels", ["doc_id", "quality"])
    return judge(docs, trusted_ratio(docs, labels.where("quality = 1"))).select("doc_id", "quality.*")
