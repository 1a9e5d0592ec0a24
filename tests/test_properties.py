"""Property tests: splitting follows the JVM rule, counts do not depend on partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.functions.text import split_fields
from logweave.operators.relational import count_matching
from logweave.plans import text
from tests.conftest import rows

# Lines drawn from a small alphabet so separators, empties and repeats are common.
LINES = st.lists(st.text(alphabet=[" ", ",", "a", "b", "\t", "é", "\U0001F600"], max_size=12), max_size=40)


def jvm_split(line: str, sep: str) -> list[str]:
    """Tokens as the JVM's String.split with a literal separator returns them."""
    if line == "":
        return [""]
    tokens = line.split(sep)
    while tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES, sep=st.sampled_from([" ", ","]))
def test_split_fields_matches_jvm_split(spark, lines, sep):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r[0]: r[1] for r in df.select("i", split_fields("value", sep)).collect()}
    assert got == {i: jvm_split(v, sep) for i, v in enumerate(lines)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES, parts=st.integers(min_value=1, max_value=7))
def test_word_counts_ignore_partitioning_and_sum_to_token_count(spark, lines, parts):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    one = sorted(rows(text.count_words(df.coalesce(1))))
    many = sorted(rows(text.count_words(df.repartition(parts))))
    assert one == many
    assert sum(n for _, n in one) == sum(len(jvm_split(v, " ")) for v in lines)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_match_counts_equal_python(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(3)
    got = tuple(count_matching(df, "value", {"a": "a", "b": "b"}).first())
    assert got == (sum("a" in v for v in lines), sum("b" in v for v in lines))
    assert all(n <= len(lines) for n in got)


def test_spread_does_not_change_results(spark, sf001):
    from logweave.sources.tables import spread
    df = spark.read.parquet(f"{sf001}/text_lines.parquet").select("value")
    a = sorted(rows(text.count_words(df)))
    b = sorted(rows(text.count_words(spread(df))))
    assert a == b
