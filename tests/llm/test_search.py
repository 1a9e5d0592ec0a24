"""Ranked search against a plain scoring of every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from logweave.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, query string, terms int"


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranking(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = []
    for item, query in queries:
        scores = []
        for doc, count in counted:
            m = 75 + (25 * sum(count.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * ((1_000_000_000 * count[t]) // (1000 * count[t] + 12 * m)) for t in terms(query))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = np.random.default_rng(7)
    vocabulary = np.array([f"w{i}" for i in range(60)] + ["Éa", "éa", "K", "k", "x9"])
    share = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 90), p=share / share.sum())) for _ in range(400)]
    docs = [(i, t) for i, t in enumerate(texts)]
    docs += [(1000 + i, texts[3]) for i in range(40)]  # ties beyond the length of the ranking
    docs += [(3, texts[3]), (None, texts[3]), (2**60 + 1, "w1,w2;w3"), (500, None), (501, ""), (502, "- !"),
             (503, " ".join(texts) * 3)]
    queries = [(i, " ".join(rng.choice(vocabulary, 12))) for i in range(10)]
    queries += [(10, " ".join(vocabulary)), (10, texts[3]), (11, None), (12, "unheard of"), (None, "W1 w1 K")]
    return docs, queries


@pytest.mark.parametrize("pass_terms", [4096, 20])
def test_ranking_equals_a_plain_one(spark, corpus, monkeypatch, pass_terms):
    monkeypatch.setattr(search, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(search, "CELLS", 4000)
    docs, queries = corpus
    table = spark.createDataFrame([(i, t, "s", "q", 1) for i, t in docs], SCHEMA).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = sorted(map(tuple, search.ranked(table, asked, top=7).collect()), key=repr)
    assert got == sorted(plain_ranking(docs, queries, 7), key=repr)


def test_groups_are_left_out_only_when_they_cannot_reach_the_ranking():
    rng = np.random.default_rng(3)
    parts = rng.integers(0, 4, (70, 500)) * rng.integers(0, 2, (70, 500))
    weights = rng.integers(0, 50, 70)
    docs, scores = search.best_in_block(parts, weights, 5, 1)
    every = weights @ parts
    assert (every[docs] == scores).all()
    assert set(np.flatnonzero(every >= np.sort(every)[-5])) <= set(docs.tolist())


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA)
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.ranked(docs, queries).count() == 0
    assert search.ranked(docs, queries.limit(0)).count() == 0


def test_report_ranks_every_item(spark, sf001):
    rows = search.search_report(spark, sf001).collect()
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, rows)) == sorted(plain_ranking(docs, items, 20))
