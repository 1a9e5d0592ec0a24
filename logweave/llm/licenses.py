"""Licence scan: which licences a text carries, found from its rarest licence words.

Templates are short passages that identify a licence. Every template word is
weighed by its rarity in the corpus. Each template is looked up by its own
rarest words, as many as it takes for every match to hold one of them in place.
Wherever one stands in a text, the passage around it is compared word by word,
and the template's key phrase must stand in it. Three well-known phrases are
counted on their own.

Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters.
Null or empty text has no words, no labels and score 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.keys import table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, passage that identifies the licence, key phrase that must be there.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "free of charge to any person"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "with or without fee"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution"),
    ("cc0", "dedicated to the public domain under the cc0 1 0 universal dedication", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered"),
]
MIN_MATCH = 0.6  # share of a template's rarity that must stand in place

_TABLE = bytes((b + 32 if 65 <= b <= 90 else b) if words.ALNUM[b] or 65 <= b <= 90 else 32 for b in range(256))
_VOCABULARY = frozenset(w for _, passage, _ in TEMPLATES for w in passage.encode().split())


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


def word_rarity(docs: DataFrame, text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency of every template word over all of ``docs``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, found = 0, Counter()
        for batch in batches:
            total += len(batch)
            for value in words.encoded(batch["text"]):
                found.update(_VOCABULARY.intersection(plain_words(value)))
        yield pd.DataFrame({"word": ["", *(w.decode() for w in found)], "n": [total, *found.values()]})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # one row per template word
    n = {row["word"].encode(): row["n"] for row in rows}
    return {w: log((n.get(b"", 0) + 1) / (n.get(w, 0) + 1)) + 0.01 for w in _VOCABULARY}


def phrase_places(found: list[bytes], phrase: bytes) -> list[int]:
    """Where the words of ``phrase`` stand consecutively, overlaps included."""
    parts = phrase.split()
    places, at = [], -1
    for _ in range(found.count(parts[0])):
        at = found.index(parts[0], at + 1)
        if found[at:at + len(parts)] == parts:
            places.append(at)
    return places


class TemplateIndex:
    """Places of rare words in the templates, and the check of a passage against one."""

    def __init__(self, rarity: dict[bytes, float]) -> None:
        self.rarity = rarity
        self.passages = []
        self.postings = defaultdict(list)
        for n, (label, text, key) in enumerate(TEMPLATES):
            passage = text.encode().split()
            whole = rest = sum(rarity[w] for w in passage)
            self.passages.append((label, passage, key.encode(), whole))
            for word in sorted(set(passage), key=lambda w: (-rarity[w], w)):
                if rest < MIN_MATCH * whole:  # the other words alone are no match
                    break
                places = [offset for offset, w in enumerate(passage) if w == word]
                self.postings[word] += [(n, offset) for offset in places]
                rest -= rarity[word] * len(places)

    def matches(self, found: list[bytes]) -> dict[str, float]:
        """The best match of each licence in a text, as a share of its template."""
        starts = {(n, at - offset) for at, word in enumerate(found) if word in self.postings
                  for n, offset in self.postings[word]}
        best: dict[str, float] = {}
        for n, start in starts:
            label, passage, key, whole = self.passages[n]
            there = found[max(0, start):start + len(passage)]
            offset = max(0, -start)
            share = sum(self.rarity[w] for w, own in zip(passage[offset:], there) if w == own) / whole
            if share >= MIN_MATCH and b" " + key + b" " in b" " + b" ".join(there) + b" ":
                best[label] = max(best.get(label, 0.0), min(1.0, share))
        return best


_RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double")


def scanned(docs: DataFrame, rarity: dict[bytes, float], text: str = "text") -> DataFrame:
    """``docs`` with a struct ``licence``: phrase counts and places, labels, and the best match as ``score``."""
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(rarity)
        for batch in batches:
            rows = []
            for value in words.encoded(batch):
                found = plain_words(value)
                places = {label: phrase_places(found, phrase.encode()) for phrase, label in PHRASES.items()}
                every = [at for own in places.values() for at in own]
                base = {label for label, own in places.items() if own}
                matched = index.matches(found)
                rows.append((len(found), len(every), min(every, default=None), max(every, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | matched.keys())),
                             1.0 if base else max(matched.values(), default=0.0)))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in _RESULT.split(", ")])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("licence", F.pandas_udf(scan, _RESULT)(F.col(text)))


def licenses_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licences of every document."""
    docs = table(spark, folder, "documents", ["doc_id", "text"])
    return scanned(docs, word_rarity(docs)).select("doc_id", "licence.*")
