"""Physical plans: pushdown, pruning, bounded top-k, size-checked broadcast, one parse per row."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from logweave.plans import accounts, activations, people, text, weblogs


def plan(df) -> str:
    qe = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(qe, "formatted")


def test_substring_filter_reaches_the_scan_and_only_value_is_read(spark, sf001):
    p = plan(weblogs.user_hit_ranking(spark, sf001, quarantine=False))
    assert "StringContains(value,.htm)" in p
    assert "ReadSchema: struct<value:string>" in p


def test_top_k_needs_no_full_sort(spark, sf001):
    for df in (weblogs.account_hits(spark, sf001), text.top_words(spark, sf001),
               activations.top_activation_models(spark, sf001)):
        assert "TakeOrderedAndProject" in plan(df)


def test_lookup_translation_broadcasts_the_checked_lookup(spark, sf001):
    assert "BroadcastHashJoin" in plan(activations.activation_targets(spark, sf001, quarantine=False))


def test_xml_documents_are_parsed_once(spark, sf001):
    assert plan(activations.model_counts(spark, sf001)).count("ArrowEvalPython (") == 1


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    p = plan(text.word_counts(spark, sf001))
    assert p.count("HashAggregate (") >= 2


@pytest.mark.parametrize("job, table", [
    (weblogs.weblog_parse, "weblog_lines"), (weblogs.account_hits, "weblog_lines"), (weblogs.account_hits, "account_lines"),
    (weblogs.user_ip_lists, "weblog_lines"), (accounts.account_latest, "account_lines"),
    (activations.activation_models_extract, "activation_files"), (activations.activation_targets, "activation_files"),
    (people.person_profiles, "person_json")])
def test_input_is_read_once_when_rejects_are_stored(spark, sf001, monkeypatch, job, table):
    plans = []
    write = DataFrameWriter.parquet

    def recorded(self, path, *args, **kwargs):
        plans.append(plan(self._df))
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    plans.append(plan(job(spark, sf001)))
    assert sum(p.count(f"/{table}.parquet]") for p in plans) == 1
