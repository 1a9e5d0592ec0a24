"""Language identification that follows switches inside a text.

Every word is scored in every language by hashed character n-grams learned from
labelled documents. The script of a word rules out languages never written in
it. A Viterbi pass over the words, in which a change of language costs a
penalty, labels spans; the language with most words is the document's.

Null text, and text without any letter, is ``und`` with score 0 and no spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import ngrams, words
from logweave.llm.keys import table

SWITCH_PENALTY = 12.0  # nats that a change of language must gain
UNKNOWN = "und"
# First UTF-8 bytes of the letters of each script, and the languages written in it; all others are Latin.
SCRIPTS = {
    "greek": ((0xCD, 0xCF), {"el"}),
    "cyrillic": ((0xD0, 0xD4), {"ru", "uk", "bg", "sr", "mk", "be"}),
    "hebrew": ((0xD7, 0xD7), {"he", "yi"}),
    "arabic": ((0xD8, 0xDB), {"ar", "fa", "ur"}),
    "indic": ((0xE0, 0xE0), {"hi", "bn", "ta", "te", "mr", "th"}),
    "east asian": ((0xE3, 0xED), {"zh", "ja", "ko"}),
}


def _script_of(language: str) -> int:
    return next((k for k, (_, there) in enumerate(SCRIPTS.values(), 1) if language[:2] in there), 0)


_SCRIPT = np.zeros(256, dtype=np.int8)
for _k, ((_first, _last), _) in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[_first:_last + 1] = _k


def word_scores(texts: list[bytes], shares: np.ndarray, scripts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of every word in every language, and each text's first word index.

    ``shares`` is buckets x languages, ``scripts`` the script number of each language.
    """
    scores, firsts, seen = [], [np.zeros(1, dtype=np.int64)], 0
    for part in words.groups(map(len, texts), 1 << 20):
        # Every text starts after a break and is followed by enough of them for its last n-grams.
        data = np.frombuffer(b"\n" + b"\n".join([*texts[part], b"\n" * ngrams.SIZE]), dtype=np.uint8)
        starts, ends = words.edges(data, words.SPACED)
        total = np.concatenate([np.zeros((1, shares.shape[1])), np.cumsum(shares[ngrams.buckets(data)], axis=0,
                                                                          dtype=np.float64)])
        own = (total[ends - 1] - total[starts - 1]).astype(np.float32)
        if len(starts):
            script = np.maximum.reduceat(_SCRIPT[data], starts)
            known = np.isin(script, scripts)
            own -= 1e3 * (known[:, None] & (script[:, None] != scripts[None, :]))
        scores.append(own)
        offsets = 1 + np.cumsum([0, *(len(t) + 1 for t in texts[part])])
        firsts.append(seen + np.searchsorted(starts, offsets[1:]))
        seen += len(starts)
    return np.concatenate(scores), np.concatenate(firsts)


def best_path(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The language of every word on the best path of its text; texts advance side by side."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    came = np.zeros(scores.shape, dtype=np.int8)
    languages = np.arange(scores.shape[1], dtype=np.int8)
    path = np.zeros(len(scores), dtype=np.int8)
    longest = int(size.max(initial=0))
    going = np.searchsorted(-size, -np.arange(longest), side="left")  # texts with more than t words
    value = np.zeros((len(size), scores.shape[1]))
    for t in range(longest):
        n, at = going[t], begin[:going[t]] + t
        if t:
            best = value[:n].argmax(axis=1)
            moved = value[np.arange(n), best] - SWITCH_PENALTY
            switch = moved[:, None] > value[:n]
            came[at] = np.where(switch, best[:, None], languages)
            value[:n] = np.where(switch, moved[:, None], value[:n])
        value[:n] += scores[at]
    now = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n, at = going[t], begin[:going[t]] + t
        path[at] = now[:n]
        now[:n] = came[at, now[:n]] if t else now[:n]
    return path


def _spans(path: np.ndarray, names: list[str]) -> list[dict]:
    cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
    return [{"lang": names[path[a]], "first": a, "end": b} for a, b in zip(cuts, cuts[1:]) if b > a]


def identified(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with a struct ``language``: lang, score (the share of words in it), spans of words."""
    names = sorted(model)
    shared = docs.sparkSession.sparkContext.broadcast(
        np.stack([model[n] for n in names], axis=1).astype(np.float32) if names else None)
    scripts = np.array([_script_of(n) for n in names])

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = [(UNKNOWN, 0.0, [])] * len(batch)
            lettered = [i for i, t in enumerate(batch) if isinstance(t, str) and any(map(str.isalpha, t))]
            if names and lettered:
                scores, first = word_scores(words.encoded(batch.iloc[lettered]), shared.value, scripts)
                path = best_path(scores, first)
                for i, a, b in zip(lettered, first, first[1:]):
                    count = np.bincount(path[a:b], minlength=len(names))
                    rows[i] = (names[count.argmax()], count.max() / (b - a), _spans(path[a:b], names))
            yield pd.DataFrame(rows, columns=["lang", "score", "spans"])

    result = "lang string, score double, spans array<struct<lang:string,first:int,end:int>>"
    return docs.withColumn("language", F.pandas_udf(label, result)(F.col(text)))


def languages_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents, by id, is held out from learning."""
    docs = table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = ngrams.log_shares(ngrams.corpus_counts(docs.where(~held_out), "text", "lang"))
    return identified(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
        F.size("language.spans").alias("n_spans"))
