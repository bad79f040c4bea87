"""Evaluate expensive derived columns once per row.

Catalyst pushes a filter on a derived column below the projection that made it by copying the
column's expression into the filter, and it may inline a column into every later expression
that uses it. For cheap columns that is free; for a JSON parse or a chain of regular
expressions it multiplies the work. Columns produced by a one-row lateral view (``inline`` of a
one-element array of structs) are generator output instead: filters on them stay above the
generator and later expressions read the computed value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """``df`` with ``cols`` added, each evaluated exactly once per row."""
    fields = [c.alias(name) for name, c in cols.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
