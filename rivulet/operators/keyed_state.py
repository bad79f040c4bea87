"""Keyed state with strategies that the user supplies.

A strategy names the columns that form a key, the columns it reads, and a function from a key's new
records and its previous state to its next state. ``next_states`` runs it over records cut into short
arrival batches, on top of the states of an earlier run if there are any, so a table and a stream
go through the same code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from rivulet.functions.arrow_rows import in_batches, rows_of
from rivulet.functions.timefmt import floor_to_seconds

ARRIVAL = ("broker_ts", "partition_id", "offset_id")


@dataclass(frozen=True)
class Strategy:
    """What a key is and how its state, a list of whole numbers, moves on.

    ``update(new, previous, batch_start)`` gets the batch's records of the key in arrival order, each a
    tuple of the columns ``reads``, the state so far (empty at first) and the start of the batch in
    epoch milliseconds. It returns the next state and is called only for batches with records of the key.
    """

    name: str
    keys: tuple[str, ...]
    reads: tuple[str, ...]
    update: Callable[[list[tuple], list[int], int], list[int]]


def next_states(records: DataFrame, strategy: Strategy, previous: DataFrame | None = None,
                batch_seconds: int = 3) -> DataFrame:
    """The state after ``records`` of every key that has some: the key columns and ``state``.

    ``records`` needs the columns of the strategy and ``broker_ts, partition_id, offset_id``.
    ``previous`` holds states of an earlier run in the layout of the result.

    Records stream through a task in order of key and arrival. Memory holds one key's state and the
    records of one batch, so a key with a large share of all records costs time but no memory.
    """
    keys, width = list(strategy.keys), len(strategy.keys)
    fields = [records.schema[k] for k in keys]
    schema = StructType([*fields, StructField("state", ArrayType(LongType()))])
    arrow = to_arrow_schema(schema)
    batch = F.unix_millis(floor_to_seconds("broker_ts", batch_seconds))
    read = [F.col(c).alias(f"_read{i}") for i, c in enumerate(strategy.reads)]
    rows = records.select(*keys, F.struct(*ARRIVAL).alias("_at"), batch.alias("_batch"),
                          F.lit(None).cast("array<bigint>").alias("_state"), *read)
    if previous is not None:
        known = previous.join(records.select(*keys).distinct(), keys, "left_semi").withColumnRenamed("state", "_state")
        rows = rows.unionByName(known.select(*keys, "_state"), allowMissingColumns=True)

    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def states() -> Iterator[tuple]:
            for key, rows in groupby(rows_of(batches), lambda row: row[:width]):
                state: list[int] = []
                for start, arrived in groupby(rows, lambda row: row[width]):
                    if start is None:  # the state of an earlier run comes first
                        state = list(next(arrived)[width + 1] or [])
                    else:
                        state = strategy.update([row[width + 2:] for row in arrived], state, start)
                yield *key, state
        return in_batches(states(), arrow)

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, "_at")  # earlier states, without an arrival, come first
    return ordered.select(*keys, "_batch", "_state", *[f"_read{i}" for i in range(len(read))]).mapInArrow(advance, schema)


def recent_times(window_ms: int, cap: int) -> Callable[[list[tuple], list[int], int], list[int]]:
    """Keep the last ``cap`` event times, dropping the front while it is older than the window."""
    def update(new: list[tuple], previous: list[int], batch_start: int) -> list[int]:
        live = next((i for i, ts in enumerate(previous) if ts >= batch_start - window_ms), len(previous))
        return [*previous[live:], *(ts for ts, in new)][-cap:]
    return update


def count_and_latest(new: list[tuple], previous: list[int], batch_start: int) -> list[int]:
    """The number of events so far and the largest event time."""
    times = [ts for ts, in new]
    return [previous[0] + len(times), max(previous[1], *times)] if previous else [len(times), max(times)]
