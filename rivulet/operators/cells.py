"""A wide-column store kept as a table of cell versions.

Each row is one version of one cell: (row_key, family, qualifier, version, cell_value). A cell's
newest value is the value at its largest version; at equal versions the larger value in code-point
order wins and a null loses. Reads resolve versions with one grouped max over a (version, value)
struct, which aggregates partially before the shuffle, so a hot row key never lands whole in one
task. Writes append versions (last write wins); deletes are anti-joins on exact versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ("row_key", "family", "qualifier")


def _newest(*order_cols):
    return F.max(F.struct(*order_cols))


def newest_cells(cells: DataFrame) -> DataFrame:
    """One row per cell with its newest ``version`` and ``cell_value``."""
    return (cells.groupBy(*CELL).agg(_newest("version", "cell_value").alias("_n"))
            .select(*CELL, F.col("_n.version").alias("version"), F.col("_n.cell_value").alias("cell_value")))


def column_scan(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """The newest value of one column for every row key having it."""
    picked = cells.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return (picked.groupBy("row_key").agg(_newest("version", "cell_value").alias("_n"))
            .select("row_key", F.col("_n.cell_value").alias("cell_value"), F.col("_n.version").alias("version")))


def keyed_lookup(keys: DataFrame, cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """For each requested ``row_key``, the newest value of one column, or null when missing."""
    found = column_scan(cells, family, qualifier).select("row_key", "cell_value")
    return keys.select("row_key").join(found, "row_key", "left")


def delete_versions(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove every cell row whose (row_key, family, qualifier, version) is in ``deletes``."""
    return cells.join(deletes.select(*CELL, "version").distinct(), [*CELL, "version"], "left_anti")


def newest_versions_of(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Delete requests for the newest version of every (family, qualifier) cell."""
    picked = cells.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return picked.groupBy(*CELL).agg(F.max("version").alias("version"))


def rows_wide(cells: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """One row per row key with the newest value of each (family, qualifier) as a named column."""
    aggs = []
    for family, qualifier, name in columns:
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max(F.when(hit, F.struct("version", "cell_value"))).alias(name))
    out = cells.groupBy("row_key").agg(*aggs)
    return out.select("row_key", *[F.col(f"{name}.cell_value").alias(name) for _, _, name in columns])


def put_cells(stored: DataFrame, puts: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Newest value per row key after writing ``puts`` (row_key, version, cell_value) over ``stored``.

    At equal versions a put beats a stored cell, then the larger value wins.
    """
    old = (stored.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
           .select("row_key", "version", F.lit(0).alias("_put"), "cell_value"))
    new = puts.select("row_key", "version", F.lit(1).alias("_put"), "cell_value")
    pooled = old.unionByName(new)
    return (pooled.groupBy("row_key").agg(_newest("version", "_put", "cell_value").alias("_n"))
            .select("row_key", F.col("_n.cell_value").alias("cell_value"), F.col("_n.version").alias("version")))


def as_cells(df: DataFrame, row_key: str, family: str, qualifier: str, version, value) -> DataFrame:
    """Rows shaped as cell versions, ready to append to a cell table."""
    return df.select(F.col(row_key).alias("row_key"), F.lit(family).alias("family"),
                     F.lit(qualifier).alias("qualifier"), version.cast("bigint").alias("version"),
                     value.cast("string").alias("cell_value"))


def cells_from_wide(wide: DataFrame, columns: list[tuple[str, str, str]], version) -> DataFrame:
    """Flatten wide rows (row_key plus one column per (family, qualifier)) to one row per cell.

    Null values are not cells and are dropped; every cell gets ``version``.
    """
    long = wide.unpivot("row_key", [name for _, _, name in columns], "column", "cell_value")
    names = {name: (family, qualifier) for family, qualifier, name in columns}
    family = F.coalesce(*[F.when(F.col("column") == n, F.lit(f)) for n, (f, _) in names.items()])
    qualifier = F.coalesce(*[F.when(F.col("column") == n, F.lit(q)) for n, (_, q) in names.items()])
    return (long.filter(F.col("cell_value").isNotNull())
            .select("row_key", family.alias("family"), qualifier.alias("qualifier"),
                    version.cast("bigint").alias("version"), "cell_value"))
