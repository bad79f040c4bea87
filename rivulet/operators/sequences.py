"""Rows in the order of their key, where a key may hold a large share of all rows.

A window over a whole key would put its rows into one task. Here a key is cut into pieces, such as
days, each piece is a window of its own, and what a piece hands to the next one is found from one
row per piece. Pieces must follow the order of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _handed_on(df: DataFrame, key: str, result: Column, over_pieces: Column) -> DataFrame:
    """(``key``, ``_piece``, ``_handed``): what each piece gets from those before it."""
    return df.groupBy(key, "_piece").agg(result.alias("_result")).select(key, "_piece", over_pieces.alias("_handed"))


def with_previous(df: DataFrame, key: str, order: list[str], columns: list[str], piece: Column) -> DataFrame:
    """``df`` with ``previous``: ``columns`` of the row just before in ``order`` within ``key``, null for the first."""
    df = df.withColumn("_piece", piece)
    row = F.struct(*columns)
    before = F.lag("_result").over(Window.partitionBy(key).orderBy("_piece"))
    handed = _handed_on(df, key, F.max_by(row, F.struct(*order)), before)
    inside = F.lag(row).over(Window.partitionBy(key, "_piece").orderBy(*order))
    return (df.withColumn("previous", inside).join(handed, [key, "_piece"])
            .withColumn("previous", F.coalesce("previous", "_handed")).drop("_piece", "_handed"))


def with_largest_so_far(df: DataFrame, key: str, order: list[str], column: str, name: str, piece: Column) -> DataFrame:
    """``df`` with ``name``: the largest ``column`` up to and including the row in ``order`` within ``key``."""
    df = df.withColumn("_piece", piece)
    earlier = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    handed = _handed_on(df, key, F.max(column), F.max("_result").over(earlier))
    upto = Window.partitionBy(key, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn(name, F.max(column).over(upto)).join(handed, [key, "_piece"])
            .withColumn(name, F.greatest(name, "_handed")).drop("_piece", "_handed"))
