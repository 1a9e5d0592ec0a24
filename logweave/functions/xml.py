"""Activation XML documents.

Spark's XML reader reads files, and its ``from_xml`` binds one record to a
fixed schema; neither can find an element at any depth of a document held
in a column, nor tell a truncated document from a complete one. This module
parses each document with the standard-library expat parser inside an
Arrow-batched pandas UDF: one call per batch of files, returning per file
whether it is well-formed and the model text of each ``activation`` element
in document order. Everything around it (exploding, counting, joining,
quarantining) stays in Spark.
"""

from __future__ import annotations

import re
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors receive this module's functions by value, so the package need
# not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED_DOCUMENT = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("models", T.ArrayType(T.StringType())),
    T.StructField("accounts", T.ArrayType(T.StringType())),
    T.StructField("timestamps", T.ArrayType(T.StringType())),
])

ROW_TAG = "activation"
MODEL_TAG = "model"
ACCOUNT_TAG = "account"
TIME_ATTRIBUTE = "timestamp"


def _local(tag: object) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def _child_text(element: ET.Element, tag: str) -> str:
    parts = ["".join(child.itertext()) for child in element if _local(child.tag) == tag]
    return "".join(parts).replace("\r", "").replace("\n", "")


def activation_fields(text: str | None) -> tuple[bool, list[str], list[str], list[str | None]]:
    """Well-formedness and, for every ``activation`` element at any depth, its model, account and timestamp.

    Model and account are the text of all direct children of that name in order,
    nested markup dropped, entities and CDATA decoded, line breaks removed and
    other spaces kept; ``''`` when there is no such child. The timestamp is the
    attribute as it stands, None when it is missing.
    """
    if text is None:
        return False, [], [], []
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return False, [], [], []
    models, accounts, timestamps = [], [], []
    for el in root.iter():
        if _local(el.tag) != ROW_TAG:
            continue
        models.append(_child_text(el, MODEL_TAG))
        accounts.append(_child_text(el, ACCOUNT_TAG))
        timestamps.append(el.get(TIME_ATTRIBUTE))
    return True, models, accounts, timestamps


def activation_models(text: str | None) -> tuple[bool, list[str]]:
    """Well-formedness and the model text of every ``activation`` element (see ``activation_fields``)."""
    ok, models, *_ = activation_fields(text)
    return ok, models


# Documents whose results a worker holds before it hands them on.
TOGETHER = 128


@F.pandas_udf(PARSED_DOCUMENT)
def _parse_documents(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for xml in batches:
        for at in range(0, len(xml), TOGETHER):
            parsed = [activation_fields(x) for x in xml.iloc[at:at + TOGETHER]]
            yield pd.DataFrame({"well_formed": [p[0] for p in parsed], "models": [p[1] for p in parsed],
                                "accounts": [p[2] for p in parsed], "timestamps": [p[3] for p in parsed]})


def parse_activation_document(xml: Column | str) -> Column:
    """``struct<well_formed, models, accounts, timestamps>`` for a column of whole XML documents."""
    return _parse_documents(F.col(xml) if isinstance(xml, str) else xml)


# A start tag; attribute values may hold '>'.
_START_TAG = re.compile(rb"""<(?:[^"'>]|"[^"]*"|'[^']*')*>""")


def _activation_spans(data: bytes) -> list[tuple[int, int]]:
    """Start and end of every ``activation`` element of a well-formed document, in the order of their starts."""
    spans: list[list[int]] = []
    open_elements: list[int | None] = []
    parser = expat.ParserCreate("utf-8", "}")

    def start(name: str, _attributes: dict) -> None:
        if _local(name) != ROW_TAG:
            open_elements.append(None)
            return
        begin = parser.CurrentByteIndex
        tag_end = _START_TAG.match(data, begin).end()
        open_elements.append(len(spans))
        spans.append([begin, tag_end if data[tag_end - 2:tag_end] == b"/>" else -1])

    def end(_name: str) -> None:
        number = open_elements.pop()
        if number is not None and spans[number][1] < 0:
            spans[number][1] = data.index(b">", parser.CurrentByteIndex) + 1

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.Parse(data, True)
    return [(begin, stop) for begin, stop in spans]


def cut_activations(text: str | None, ordinals: Iterable[int] | None) -> str | None:
    """The document without the activations numbered in ``ordinals`` (from 1, as ``activation_fields`` lists them).

    Everything else stays as it is, character by character. An activation nested in one that goes stays
    if it is not listed itself. Where the outermost element goes, an ``activations`` element takes its place, so the
    result is well-formed. None for a document that is not.
    """
    if not activation_fields(text)[0]:
        return None
    gone = set() if ordinals is None else {int(i) for i in ordinals}
    if not gone:
        return text
    data = text.encode()
    spans = _activation_spans(data)
    # At each place the innermost activation around it decides.
    edges = sorted([(begin, 1, i) for i, (begin, _) in enumerate(spans, 1)] + [(stop, 0, -i) for i, (_, stop) in enumerate(spans, 1)])
    outermost = bool(spans) and 1 in gone and ET.fromstring(text).tag.rsplit("}", 1)[-1] == ROW_TAG
    out, around, at = [], [], 0
    for place, opens, number in edges:
        if not around or around[-1] not in gone:
            out.append(data[at:place])
        at = place
        if opens:
            around.append(number)
        else:
            around.pop()
        if outermost and abs(number) == 1:
            out.append(b"<activations>" if opens else b"</activations>")
    out.append(data[at:])
    return b"".join(out).decode()


@F.pandas_udf(T.StringType())
def without_activations(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """``cut_activations`` for a column of whole documents and a column of arrays of ordinals."""
    for xml, ordinals in batches:
        for at in range(0, len(xml), TOGETHER):
            some = slice(at, at + TOGETHER)
            yield pd.Series([cut_activations(x, o) for x, o in zip(xml.iloc[some], ordinals.iloc[some])], dtype=object)


def _plain_text(xml: Column) -> Column:
    """The same XML with CDATA sections written as escaped text."""
    parts = F.split(xml, r"<!\[CDATA\[", -1)

    def escaped(part: Column) -> Column:
        inner = F.substring_index(part, "]]>", 1)
        text = F.replace(F.replace(inner, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
        return F.concat(text, F.substring(part, F.char_length(inner) + 4, F.char_length(part)))

    rest = F.transform(F.slice(parts, 2, F.size(parts)), escaped)
    return F.when(F.contains(xml, F.lit("<![CDATA[")), F.concat(F.get(parts, F.lit(0)), F.array_join(rest, ""))).otherwise(xml)


def element_fields(element: Column) -> dict[str, Column]:
    """``model``, ``account`` and ``timestamp`` of a single ``activation`` element, as ``activation_fields`` gives them.

    For elements held one a row (see ``sources.files.xml_elements``), parsed by
    Spark itself. All are null where the element is not well-formed.
    """
    broken = F.from_xml(element, "_corrupt_record string, other string")["_corrupt_record"].isNotNull()

    def text(tag: str) -> Column:
        parts = F.xpath(_plain_text(element), F.lit(f"/{ROW_TAG}/{tag}//text()"))
        return F.when(~broken, F.translate(F.concat_ws("", parts), "\r\n", ""))

    stamp = F.xpath(element, F.lit(f"/{ROW_TAG}/@{TIME_ATTRIBUTE}"))
    return {"model": text(MODEL_TAG), "account": text(ACCOUNT_TAG),
            "timestamp": F.when(~broken, F.get(stamp, F.lit(0)))}
