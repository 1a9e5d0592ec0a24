"""Offset ranges of each batch as the source reports them.

The messages of a batch tell its offset range only while they are all there:
where a compacted topic has lost the last ones, the greatest offset seen lies
below the one at which the next batch starts. The source itself reports where each batch
begins and ends. A listener stores these reports, and ``exact_ranges`` puts
them in place of what the messages showed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from logweave.streaming.sinks import BATCH_ID, write_batch

RANGE = "topic string, partition int, from_offset bigint, until_offset bigint"


def reported_ranges(start: str | None, end: str | None) -> list[tuple[str, int, int | None, int]]:
    """Topic, partition, first and next offset from a source's start and end in JSON.

    The first offset is None where the source gives no start (the first batch of a query). Sources without
    topics give nothing.
    """
    def offsets(text: str | None) -> dict[tuple[str, int], int]:
        read = json.loads(text) if text else None
        topics = read.items() if isinstance(read, dict) else ()
        return {(topic, int(part)): at for topic, parts in topics if isinstance(parts, dict) for part, at in parts.items()}

    first = offsets(start)
    return [(topic, part, first.get((topic, part)), until) for (topic, part), until in sorted(offsets(end).items())]


class OffsetReport(StreamingQueryListener):
    """Stores the reported ranges of one query's batches at ``table``, one folder a batch.

    Add it with ``spark.streams.addListener`` before the query starts. A batch that is reported again replaces its
    own rows.
    """

    def __init__(self, spark: SparkSession, query: str, table: str):
        self._spark, self._query, self._table = spark, query, table

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        ranges = [r for s in progress.sources for r in reported_ranges(s.startOffset, s.endOffset)]
        if progress.name == self._query and ranges:
            write_batch(self._spark.createDataFrame(ranges, RANGE).coalesce(1), progress.batchId, self._table)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def exact_ranges(seen: DataFrame, reported: DataFrame) -> DataFrame:
    """Ranges per batch with the reported bounds, and the number of messages that were there.

    ``seen`` holds what the messages of each batch show (``operators.messages.offset_ranges``), ``reported`` the
    table of ``OffsetReport``; both have ``batch_id``. Partitions that a batch left where they were do not appear.
    """
    key = [BATCH_ID, "topic", "partition"]
    told = reported.select(*key, F.col("from_offset").alias("_from"), F.col("until_offset").alias("_until"))
    both = seen.join(told, key, "full_outer")
    return (both.select(*key, F.coalesce("_from", "from_offset").alias("from_offset"),
                        F.coalesce("_until", "until_offset").alias("until_offset"),
                        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))
            .where(F.col("from_offset") < F.col("until_offset")))
