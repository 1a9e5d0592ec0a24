"""Tables with text ids or columns named like internal ones; every text here is made up for the tests."""

from __future__ import annotations

import pytest

from logweave.llm import languages, mixing, near_duplicates, ngrams, repeated_spans, secrets

CLASHING = ["row", "row_key", "copies", "class_key", "examples", "_examples", "_row_key", "rate", "copy_no", "node"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["The same few words stand here. They are told again below. Nobody minds at all. That is how it goes today.",
             "password: k3yForTheTest8", None, "", "Ein anderer Satz steht hier allein."]
    rows = [(f"b{i}", t, "en" if i < 4 else "de", "s", *["x"] * len(CLASHING)) for i, t in enumerate([*texts, texts[0]])]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["doc_id", "text", "lang", "source", *CLASHING]))


def test_rows_keep_all_their_columns(docs):
    assert near_duplicates.without_duplicates(docs).columns == docs.columns
    assert sorted(r["doc_id"] for r in near_duplicates.without_duplicates(docs).collect()) == ["b0", "b1", "b2", "b3", "b4"]
    clean = secrets.redacted(docs)
    assert clean.columns == docs.columns and clean.where("text like '%k3yForTheTest8%'").count() == 0
    assert {tuple(r)[3:] for r in clean.collect()} == {tuple(r)[3:] for r in docs.collect()}
    mixed = mixing.mixed(docs, docs)
    assert set(mixed.columns) == {*docs.columns, "mixing_rate"} and mixed.where("copies = 'x'").count() >= 6


def test_repeats_are_found_between_documents_with_text_ids(docs):
    left = {r["doc_id"]: r["text"] for r in repeated_spans.without_repeats(docs).collect()}
    assert left["b5"] == "" and left["b0"].startswith("The same") and left["b2"] is None


def test_a_text_without_letters_has_no_language(spark, docs):
    model = ngrams.log_shares(ngrams.corpus_counts(docs, "text", "lang"))
    odd = spark.createDataFrame([("½ ²",), ("12 _ !",), ("a",)], "text string")
    assert [r["language"]["lang"] == languages.UNKNOWN for r in languages.identified(odd, model).collect()] == [True, True, False]
