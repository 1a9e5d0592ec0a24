"""How candidate pairs are planned."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.llm.keys import stored
from logweave.llm.near_duplicates import COORDINATES, candidate_pairs


def test_rows_of_all_bands_are_not_sent_to_the_driver(spark, capsys):
    signature = F.transform(F.sequence(F.lit(1), F.lit(COORDINATES)), lambda k: (k * F.col("id") % 7).cast("smallint"))
    pairs = candidate_pairs(stored(spark.range(200).select(F.col("id").alias("node"), signature.alias("signature")), "classes"))
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert pairs.count() > 0
