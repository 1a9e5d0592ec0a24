"""What a Python worker holds at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F

from logweave import session
from logweave.functions import xml


def test_rows_that_hold_whole_files_come_in_small_batches(spark):
    def sizes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([int(batch.str.len().sum())] * len(batch))

    files = session.prepare(spark).range(0, 1000, 1, 1).select(F.repeat(F.lit("x"), F.lit(100_000)).alias("text"))
    assert files.select(F.pandas_udf(sizes, "long")("text").alias("n")).agg(F.max("n")).first()[0] < 20_000_000


def test_results_are_handed_on_a_few_documents_at_a_time():
    document = "<r><activation><model>A</model></activation></r>"
    parts = list(xml._parse_documents.func(iter([pd.Series([document] * 1000)])))
    assert sum(map(len, parts)) == 1000 and max(map(len, parts)) <= xml.TOGETHER
    parts = list(xml.without_activations.func(iter([(pd.Series([document] * 1000), pd.Series([[1]] * 1000))])))
    assert sum(map(len, parts)) == 1000 and max(map(len, parts)) <= xml.TOGETHER and set(pd.concat(parts)) == {"<r></r>"}
