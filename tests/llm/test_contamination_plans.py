"""How the texts that may hold benchmark passages are found; every text here is made up for the tests."""

from __future__ import annotations

import itertools

from logweave.llm.contamination import contamination, phrase_matches, verdicts
from logweave.llm.keys import stored


def test_only_texts_with_candidates_are_shuffled(spark, capsys):
    docs = stored(spark.createDataFrame([(1, "a b c"), (2, "d e")], "doc long, text string"), "docs")
    items = spark.createDataFrame([(7, "x", ["b", "c"])], "item long, item_id string, words array<string>")
    candidates = stored(spark.createDataFrame([(1, 7, 1)], "doc long, item long, origin int"), "candidates")
    found = phrase_matches(docs, candidates, items)
    found.explain()
    plan = capsys.readouterr().out.splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "text" in line)
    above = itertools.takewhile(lambda line: "LeftSemi" not in line, reversed(plan[:scan]))
    assert "LeftSemi" in "".join(plan) and "Exchange" not in "".join(above)
    assert [(r.doc, [tuple(s) for s in r.spans]) for r in found.collect()] == [(1, [(1, 3, "x")])]


def test_repeated_and_odd_rows_keep_their_matches(spark):
    texts = [(1, "a red fox"), (1, "a red fox"), (1, "no match"), (None, "red fox"), (2, None), (None, None), (3, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, "Red FOX"), (1, "Red FOX"), (None, "red"), (2, None)], "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit) for r in verdicts(contamination(docs, items)).collect()]
    assert sorted(got, key=str) == sorted([(1, 3, 2), (1, 3, 2), (1, 2, 0), (None, 2, 2), (2, 0, 0), (None, 0, 0), (3, 0, 0)],
                                          key=str)
