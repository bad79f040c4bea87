"""Which records a consumer has processed, kept as ranges of offsets.

Offsets of a partition are dense, so the processed ones form few ranges even if some records arrive
days late. A state row holds a partition's ranges as ``edges``: the sorted starts and exclusive ends
of all ranges. An offset lies in a range if the number of edges up to it is odd.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEN = "topic string, partition_id int, edges array<bigint>"
PARTITION = ["topic", "partition_id"]
_STEPS = [1 << i for i in range(30, -1, -1)]


def _edges_upto(offset: Column, edges: Column) -> Column:
    """How many sorted ``edges`` are at or below ``offset``, by binary search."""
    def step(found: Column, more: Column) -> Column:
        fits = (found + more <= F.size(edges)) & (F.get(edges, found + more - 1) <= offset)
        return F.when(fits, found + more).otherwise(found)
    return F.when(edges.isNull(), 0).otherwise(F.aggregate(F.array(*map(F.lit, _STEPS)), F.lit(0), step))


def with_seen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """``records`` with ``seen``, true for those whose offset the state ``seen`` holds.

    The state has one row per partition, so Spark can broadcast it after checking its size.
    """
    state = seen.select(*PARTITION, F.col("edges").alias("_edges"))
    joined = records.join(state, PARTITION, "left")
    return joined.select(*records.columns, (_edges_upto(F.col("offset_id"), F.col("_edges")) % 2 == 1).alias("seen"))


def with_records(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The state ``seen`` after ``records``, each of which must be new to it and occur once.

    Every record adds a start and an end. Where ranges touch, an end and a start are equal and both go.
    """
    borders = records.select(*PARTITION, F.explode(F.array("offset_id", F.col("offset_id") + 1)).alias("edge")).unionByName(
        seen.select(*PARTITION, F.explode("edges").alias("edge")))
    left = borders.groupBy(*PARTITION, "edge").agg((F.count("*") % 2 == 1).alias("odd")).where("odd")
    return left.groupBy(*PARTITION).agg(F.sort_array(F.collect_list("edge")).alias("edges"))
