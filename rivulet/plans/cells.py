"""Reads of the wide-column word store kept as cell versions (see ``rivulet.operators.cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.segment import dictionary_words
from rivulet.operators import cells as ops
from rivulet.sources.tables import read_table

TABLE = "word_cells"
WIDE_COLUMNS = [("cf", "count", "cf_count"), ("cf", "last_batch", "cf_last_batch"),
                ("meta", "first_seen", "meta_first_seen"), ("meta", "source", "meta_source")]


def cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE)


def cell_latest(spark: SparkSession, base: str) -> DataFrame:
    """Every cell with its newest version and value."""
    return ops.newest_cells(cells(spark, base))


def cell_column_scan(spark: SparkSession, base: str, family: str = "cf", qualifier: str = "count") -> DataFrame:
    """The newest value of one column for every row key having it."""
    return ops.column_scan(cells(spark, base), family, qualifier)


def cell_keyed_lookup(spark: SparkSession, base: str) -> DataFrame:
    """For every dictionary word, its newest stored count, or null when none is stored."""
    keys = dictionary_words(read_table(spark, base, "dict_words")).select(F.col("word").alias("row_key"))
    return ops.keyed_lookup(keys, cells(spark, base), "cf", "count")


def cell_delete(spark: SparkSession, base: str) -> DataFrame:
    """The store after deleting the newest version of every 'cf:last_batch' cell."""
    c = cells(spark, base)
    remaining = ops.delete_versions(c, ops.newest_versions_of(c, "cf", "last_batch"))
    return ops.newest_cells(remaining)


def cell_rows_wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per row key with the newest value of each known column."""
    return ops.rows_wide(cells(spark, base), WIDE_COLUMNS)


def cell_scan(spark: SparkSession, base: str) -> DataFrame:
    """The store flattened to one row per cell, of any column, whose newest value isn't null."""
    return ops.newest_cells(cells(spark, base)).filter(F.col("cell_value").isNotNull()).select(
        "row_key", "family", "qualifier", "version", "cell_value")
