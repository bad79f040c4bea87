"""Parquet tables of a data folder, one file or directory per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("review_feed", "behaviour_feed", "comment_feed", "contact_feed")
# Small fixed lookups: joined by broadcast, never spread.
LOOKUPS = ("games", "alarm_rules", "spam_patterns", "dict_words")
MAX_SPREAD = 64
FEED_COLUMNS = ("topic", "partition_id", "offset_id", "msg_key", "msg_value", "broker_ts")


def read_table(spark: SparkSession, base: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Parquet splits only at row-group boundaries, so a small table written as one row group scans
    in a single task. With ``spread`` (the default for every table but the small fixed lookups),
    such an input is redistributed round-robin over the session's default parallelism, at most
    64 partitions, so the per-row work after the scan runs on every core. Inputs that already
    scan in at least that many partitions, as large tables do, are left as they are.
    """
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    if spread is None:
        spread = name not in LOOKUPS
    if spread:
        target = min(spark.sparkContext.defaultParallelism, MAX_SPREAD)
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def read_feed(spark: SparkSession, base: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read a topic-feed dump, keeping the six record columns."""
    return read_table(spark, base, name, spread).select(*FEED_COLUMNS)
