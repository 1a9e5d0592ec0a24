"""Streaming jobs: per-batch results, restarts from the checkpoint, replay-safe sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from logweave.streaming import sources
from logweave.streaming.sinks import append_once
from tests.conftest import rows

KAFKA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def put_text(folder: str, name: str, text: str, mtime: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_append_once_skips_rows_already_stored_for_the_batch(spark, scratch):
    table = f"{scratch}/store"

    def stored():
        return spark.read.parquet(table) if os.path.isdir(table) else None

    def append(rows_df):
        rows_df.write.mode("append").parquet(table)

    full = spark.createDataFrame([("a", 2), ("b", 1)], "word string, total bigint")
    append_once(full.limit(1).where("word = 'a'"), 0, stored, append, ["word"])  # a partial first attempt
    append_once(full, 0, stored, append, ["word"])  # the replay
    append_once(full, 0, stored, append, ["word"])  # and another one
    assert sorted(rows(spark.read.parquet(table))) == [("a", 2, 0), ("b", 1, 0)]


def kafka_file(spark, folder, name, records):
    t = dt.datetime(2025, 6, 1)
    data = [(None, None if v is None else v.encode(), topic, p, o, t + dt.timedelta(seconds=o), 0)
            for topic, p, o, v in records]
    spark.createDataFrame(data, KAFKA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


AUDIT = ('{{"header": {{"security": {{"userId": "u", "organization": "o"}}}}, "data": [{{"id": "{id}",'
         ' "lastModified": "{lm}", "scope": {{"chainCode": "C", "propertyCode": "H"}},'
         ' "properties": {{"action": "{action}", "category": "c", "subCategory": "s",'
         ' "codes": ["1", "2", "3"], "dates": ["d1", "d2"]}}}}]}}')
