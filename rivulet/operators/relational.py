"""Small relational helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def all_values(df: DataFrame, column: str) -> Column:
    """The distinct values of ``column`` as one array, computed by a subquery of the plan that uses it.

    For columns with few values, such as calendar days and daily file names.
    """
    return df.agg(F.collect_set(column)).scalar()


def hash_sample(df: DataFrame, key_cols, fraction: float, seed: int) -> DataFrame:
    """Keep each key independently with probability ``fraction``, decided by a seeded hash.

    The decision depends only on the key and seed, never on partitioning or task retries, so
    the same input and seed give the same rows, and copies of a record share their decision.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return df.filter(u < F.lit(fraction))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str, right_name: str) -> DataFrame:
    """For each key on either side, the sorted list of each side's values (empty when missing)."""
    tagged = (left.select(F.col(key), F.col(left_value).alias("_v"), F.lit(0).alias("_side"))
              .unionByName(right.select(F.col(key), F.col(right_value).alias("_v"), F.lit(1).alias("_side"))))
    return tagged.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col("_side") == 0, F.col("_v")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 1, F.col("_v")))).alias(right_name))


def in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row when all are sorted by ``order``.

    Rows are dealt into ranges of the order, one per task, and numbered within their range. The ranges
    are saved first, so that the sizes of earlier ranges and the numbers belong to the same ranges.
    """
    ranges = saved(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))  # one row per task
    starts = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_start"))
    nth = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_nth", nth).join(F.broadcast(starts), "_range").select(
        *df.columns, (F.col("_start") + F.col("_nth")).alias(name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the session's shared folder, for rows that a plan uses more than once."""
    checkpoint_root(df.sparkSession)  # sets the folder if need be
    return df.checkpoint()
