"""JSON payloads held as text or bytes.

Payloads are parsed once into a ``VARIANT`` (``try_parse_json``), which
keeps each value's JSON type. That makes the type rules exact where a
schema-bound ``from_json`` would coerce: a number is not accepted where a
string is required, and a quoted number is not an integer.

A parsed document is used by many checks and extractions. ``let`` binds it
once per row through a higher-order function; ``operators.relational.rows_where``
then selects rows by the computed record without a ``Filter`` the optimizer
could push below the parse (which would repeat the parse inside every check).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def parse(text: Column) -> Column:
    """The JSON object as a variant; null when the text is null or anything but one JSON object.

    The parser ignores what follows a complete value, so the text is read as the
    first element of an array whose second is the length of the text. That one is
    missing or different when the text holds a second value, trailing words
    or brackets that close the array early. Of a repeated key the last value counts.
    """
    length = F.char_length(text)
    return let(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), length.cast("string"), F.lit("]"))),
               lambda read: F.when(text.rlike(r"\}\s*\z") & (F.try_variant_get(read, "$[1]", "int") == length),
                                   F.variant_get(read, "$[0]", "variant")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _node(doc: Column, path: str) -> Column:
    return doc if path == "$" else F.variant_get(doc, path, "variant")


def type_at(doc: Column, path: str) -> Column:
    """JSON type name of a scalar at ``path`` (``STRING``, ``BIGINT`` ...); null when missing.

    An explicit JSON null gives ``NULL``.
    """
    return F.schema_of_variant(_node(doc, path))


def is_object(doc: Column, path: str = "$") -> Column:
    return F.try_variant_get(doc, path, "map<string,variant>").isNotNull()


def is_array(doc: Column, path: str = "$") -> Column:
    return F.try_variant_get(doc, path, "array<variant>").isNotNull()


def is_string(doc: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON string (a JSON null is missing)."""
    return F.coalesce(type_at(doc, path) == F.lit("STRING"), F.lit(False))


def is_integer(doc: Column, path: str) -> Column:
    return F.coalesce(type_at(doc, path).isin(*INTEGER_TYPES), F.lit(False))


def string_at(doc: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string, else null."""
    return F.when(is_string(doc, path), F.variant_get(doc, path, "string"))


def array_size(doc: Column, path: str) -> Column:
    """Number of elements of the array at ``path``; null when it is not an array."""
    arr = F.try_variant_get(doc, path, "array<variant>")
    return F.when(arr.isNotNull(), F.size(arr))
