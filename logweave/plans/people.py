"""Person JSON documents: profiles, children and the quarantine.

A document is valid when it is a JSON object with a string ``name``, an
``address`` object with string ``street`` and ``city``, and a non-empty
``children`` array whose every element is an object with a string ``name``
and an integer ``age`` (a quoted number is not an integer). ``birthdate`` is
optional. An explicit JSON null counts as missing; unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import json as J
from logweave.functions.dates import iso_instant
from logweave.operators.relational import materialize
from logweave.plans.quarantine import Quarantine, sort_out
from logweave.sources.tables import PERSON_JSON, read_table
from logweave.session import job


def person_json(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PERSON_JSON).select("file_name", "line_no", "value")


def _child_ok(child: Column) -> Column:
    return J.is_object(child) & J.is_string(child, "$.name") & J.is_integer(child, "$.age")


def _reason(doc: Column) -> Column:
    kids = F.try_variant_get(doc, "$.children", "array<variant>")
    return (F.when(doc.isNull(), F.lit("not valid JSON"))
            .when(~J.is_object(doc), F.lit("not a JSON object"))
            .when(~J.is_string(doc, "$.name"), F.lit("name missing or not a string"))
            .when(~J.is_object(doc, "$.address"), F.lit("address missing or not an object"))
            .when(~J.is_string(doc, "$.address.street"), F.lit("address.street missing or not a string"))
            .when(~J.is_string(doc, "$.address.city"), F.lit("address.city missing or not a string"))
            .when(~J.is_array(doc, "$.children"), F.lit("children missing or not an array"))
            .when(F.size(kids) == 0, F.lit("no children"))
            .when(~F.forall(kids, _child_ok), F.lit("a child lacks a string name or an integer age")))


def checked(docs: DataFrame) -> DataFrame:
    """Rows with ``_doc`` (variant) and ``_reason`` (null when valid), parsed once per row."""
    rec = J.let(J.parse(F.col("value")), lambda d: F.struct(d.alias("doc"), _reason(d).alias("reason")))
    d = materialize(docs.select("*", rec.alias("_rec")), "_rec")
    return d.select(*docs.columns, F.col("_rec.doc").alias("_doc"), F.col("_rec.reason").alias("_reason"))


def valid_people(docs: DataFrame) -> DataFrame:
    """Valid documents with name, city and the children array."""
    d = checked(docs).where(F.col("_reason").isNull())
    return d.select("file_name", "line_no",
                    F.try_variant_get("_doc", "$.name", "string").alias("name"),
                    F.try_variant_get("_doc", "$.address.city", "string").alias("city"),
                    F.try_variant_get("_doc", "$.children", "array<variant>").alias("_children"))


@job
def person_profiles(spark: SparkSession, folder: str, quarantine: Quarantine = None) -> DataFrame:
    """Name, city and the first child's age of every valid document; invalid ones are quarantined."""
    profiles = checked(person_json(spark, folder)).select(
        "file_name", "line_no", "value", F.col("_reason").alias("reason"),
        F.try_variant_get("_doc", "$.name", "string").alias("name"),
        F.try_variant_get("_doc", "$.address.city", "string").alias("city"),
        F.try_variant_get("_doc", "$.children[0].age", "int").alias("first_child_age"))
    return sort_out(spark, "person_profiles", quarantine, PERSON_JSON, profiles,
                    ["file_name", "line_no", "name", "city", "first_child_age"], ["file_name", "line_no", "value", "reason"])


@job
def person_children(spark: SparkSession, folder: str) -> DataFrame:
    """One row per child of each valid document, with its birth instant."""
    p = valid_people(person_json(spark, folder))
    kids = p.select("file_name", "line_no", F.posexplode("_children").alias("_i", "_c"))
    c = F.col("_c")
    birth = iso_instant(F.when(J.is_string(c, "$.birthdate"), F.try_variant_get(c, "$.birthdate", "string")))
    return kids.select("file_name", "line_no", F.col("_i").cast("int").alias("child_index"),
                       F.try_variant_get(c, "$.name", "string").alias("child_name"),
                       F.try_variant_get(c, "$.age", "int").alias("age"), birth.alias("birthdate"))


@job
def person_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that fail the required-field checks, value unchanged, with a reason."""
    d = checked(person_json(spark, folder)).where(F.col("_reason").isNotNull())
    return d.select("file_name", "line_no", "value", F.col("_reason").alias("reason"))


@job
def persons_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Valid people and their children per city."""
    p = valid_people(person_json(spark, folder))
    return p.groupBy("city").agg(F.count(F.lit(1)).alias("persons"),
                                 F.sum(F.size("_children")).cast("bigint").alias("children"))
