"""Splitting, matching and measuring raw text lines.

Tokens follow the JVM's ``String.split`` with one literal separator:
leading and inner empty tokens are kept, trailing empty tokens are dropped,
an empty line is the single token ``''`` and a line made only of
separators has no token at all. Spark's ``split`` keeps trailing empties,
so the trailing separators are stripped first.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str, sep: str) -> Column:
    """Tokens of ``value`` split on the literal ``sep`` with trailing empties dropped."""
    v = _col(value)
    esc = re.escape(sep)
    stripped = F.regexp_replace(v, f"(?:{esc})+\\z", "")
    return (F.when(v == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def words(value: Column | str) -> Column:
    """Single-space tokens of a line: case, punctuation, tabs and Unicode kept."""
    return split_fields(value, " ")


def first_token(value: Column | str, sep: str = " ") -> Column:
    """Text before the first ``sep``, or the whole value when there is none."""
    return F.substring_index(_col(value), sep, 1)


def utf16_length(value: Column | str) -> Column:
    """Length in UTF-16 code units, as the JVM's ``String.length``.

    A character outside the Basic Multilingual Plane counts twice.
    """
    return (F.octet_length(F.encode(_col(value), "UTF-16LE")) / 2).cast("int")


def contains(value: Column | str, needle: str) -> Column:
    """Case-sensitive substring test on code points, no normalisation."""
    return _col(value).contains(needle)


def composed(value: Column | str) -> Column:
    """Text in the composed Unicode form NFC, in which an accented letter is one character."""
    def normalize(text: pd.Series) -> pd.Series:
        return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())(_col(value))
