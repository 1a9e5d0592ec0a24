"""Reading XML exports of any size, element by element; the documents are made up for the tests."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from logweave.functions.xml import activation_fields
from logweave.plans import activations
from logweave.sources.files import xml_elements
from tests.conftest import rows

DOCUMENT = """<?xml version="1.0"?>
<activations><activation timestamp="1748797962" type="x"><account>12</account><model>A</model><model> B </model></activation>
<group><activation timestamp='2' note="a > b"><model>Orv<b>ix</b>-7</model></activation></group>
<activation timestamp="3x"><model>a&amp;b<![CDATA[<c>]]></model><account></account></activation><activation/>
<activation timestamp="12345678901"
   type="y"><line>3</line><model>two
lines</model></activation ><activation timestamp="6" /><activation><model/></activation></activations>"""


def test_elements_equal_those_of_the_whole_document(spark, scratch):
    Path(scratch, "one.xml").write_text(DOCUMENT)
    Path(scratch, "two.xml").write_text(DOCUMENT + "\n" + DOCUMENT.split("\n", 1)[1])
    _, models, accounts, timestamps = activation_fields(DOCUMENT)
    want = list(zip(accounts, models, [int(t) if t and t.isdigit() and len(t) < 11 else None for t in timestamps]))
    got = rows(activations.archived_activations(spark, scratch).withColumn("activated_at", F.unix_seconds("activated_at")))
    assert sorted(got, key=repr) == sorted([("one.xml", *a) for a in want] + [("two.xml", *a) for a in want * 2], key=repr)


def test_broken_elements_are_set_apart(spark, scratch):
    Path(scratch, "cut.xml").write_text('<r><activation a="1"><model>A</model></activation><activation a="2"><mod')
    Path(scratch, "in_tag.xml").write_text('<r><activation a="1"><model>A</model></activation><activation a="2')
    Path(scratch, "mixed.xml").write_text("<r><activation><model>B</activation><activation><model>C</model></activation></r>")
    Path(scratch, "empty.xml").write_text("")
    found = xml_elements(spark, scratch, "activation")
    assert found.where("element is null").count() == 2
    assert sorted(rows(activations.archive_model_counts(spark, scratch))) == [("A", 2), ("C", 1)]


def test_a_large_file_is_read_by_many_tasks(spark, scratch):
    one = '<activation timestamp="{0}"><account>{0}</account>\n<model>M</model></activation>\n'
    Path(scratch, "large.xml").write_text("<r>\n" + "".join(one.format(i) for i in range(20_000)) + "</r>")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        found = activations.archived_activations(spark, scratch)
        tasks = found.select(F.spark_partition_id().alias("task"), "account").distinct()
        assert tasks.select("account").distinct().count() == tasks.count() == 20_000
        assert tasks.select("task").distinct().count() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
