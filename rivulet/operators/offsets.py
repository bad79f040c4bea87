"""Consumer offsets: a per-batch ledger of partition ranges and restart positions.

A ledger row says which offsets of a partition a micro-batch covered: the first offset and the
exclusive end. Restarting from saved offsets means reading, per partition, every record at or
after the saved end (0 for partitions never saved).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.timefmt import floor_to_seconds


def offset_ledger(feed: DataFrame, batch_seconds: int) -> DataFrame:
    """Per (batch_start, topic, partition_id) with records: from, exclusive until, and record count."""
    staged = feed.withColumn("batch_start", floor_to_seconds("broker_ts", batch_seconds))
    return (staged.groupBy("batch_start", "topic", "partition_id")
            .agg(F.min("offset_id").alias("from_offset"), (F.max("offset_id") + 1).alias("until_offset"),
                 F.count_distinct("offset_id").alias("records")))


def saved_offsets(feed: DataFrame, before) -> DataFrame:
    """Per partition, the end offset (largest + 1) of the records that arrived before ``before``."""
    return (feed.filter(F.col("broker_ts") < F.lit(before)).groupBy("partition_id")
            .agg((F.max("offset_id") + 1).alias("start_offset")))


def records_to_read(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset; partitions without one start at 0.

    There is one start per partition, so they are broadcast and records stay where they are.
    """
    joined = records.join(F.broadcast(starts.select("partition_id", "start_offset")), "partition_id", "left")
    return joined.filter(F.col("offset_id") >= F.coalesce("start_offset", F.lit(0))).drop("start_offset")


def starting_offsets_json(starts: DataFrame, topic: str, partitions: list[int] | None = None,
                          default: int = -2) -> str:
    """Kafka ``startingOffsets`` JSON from saved (partition_id, start_offset) rows.

    ``default`` is used for listed partitions without a saved offset: -2 means earliest and
    -1 latest. The ledger holds one row per partition, so it is small enough to collect.
    """
    saved = {int(r.partition_id): int(r.start_offset) for r in starts.collect()}
    for p in partitions or []:
        saved.setdefault(int(p), default)
    return json.dumps({topic: {str(p): o for p, o in sorted(saved.items())}})
