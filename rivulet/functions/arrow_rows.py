"""Stream rows through ``mapInArrow`` functions one by one, whatever the size of a group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

_MOST_ROWS = 5_000
_MOST_SIZE = 4 << 20


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches, one by one."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int] = lambda row: 0) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most 5,000 rows, or fewer once their sizes add up to four million."""
    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    held: list[tuple] = []
    total = 0
    for row in rows:
        held.append(row)
        total += size(row)
        if len(held) == _MOST_ROWS or total > _MOST_SIZE:
            yield batch(held)
            held, total = [], 0
    if held:
        yield batch(held)
