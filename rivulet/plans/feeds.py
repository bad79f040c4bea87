"""Feed-level jobs over all four topic feeds: union, volume and skew reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import FEEDS, read_feed


def all_feed_records(spark: SparkSession, base: str) -> DataFrame:
    """The four feeds as one record table, duplicates and nulls kept."""
    return reduce(DataFrame.unionByName, [read_feed(spark, base, f) for f in FEEDS])


def _tagged_feeds(spark: SparkSession, base: str, columns) -> DataFrame:
    """The four feeds as one table with a ``_table`` column naming the source table."""
    parts = [read_feed(spark, base, f).select(F.lit(f).alias("_table"), *columns) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def feed_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: records, distinct records, replayed copies, null values and emptiness.

    One pass over the union of the feeds: copies are counted per record key, then per feed;
    a feed with no rows still gets a row (named after its table) from a left join.
    """
    tagged = _tagged_feeds(spark, base, ["topic", "partition_id", "offset_id", "msg_value"])
    per_key = tagged.groupBy("_table", "partition_id", "offset_id").agg(
        F.count("*").alias("_copies"), F.count(F.when(F.col("msg_value").isNull(), 1)).alias("_nulls"),
        F.first("topic").alias("_topic"))
    per_feed = per_key.groupBy("_table").agg(
        F.first("_topic", ignorenulls=True).alias("_topic"), F.sum("_copies").alias("records"),
        F.count("*").alias("distinct_records"), F.sum("_nulls").alias("null_values"))
    tables = tagged.sparkSession.createDataFrame([(f,) for f in FEEDS], "_table string")
    out = tables.join(per_feed, "_table", "left")
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    distinct = F.coalesce("distinct_records", F.lit(0)).cast("bigint")
    return out.select(F.coalesce("_topic", "_table").alias("topic"), records.alias("records"),
                      distinct.alias("distinct_records"), (records - distinct).alias("replayed"),
                      F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
                      (records == 0).alias("is_empty"))


def key_skew_report(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: the message key with the most distinct records and its share of the feed.

    Only aggregations are used (counts per key, then max and total per feed, then the smallest
    key reaching the max), so every step combines map-side and no feed is gathered in one task.
    """
    recs = _tagged_feeds(spark, base, ["topic", "partition_id", "offset_id", "msg_key"]).distinct()
    per_key = recs.groupBy("_table", "topic", "msg_key").agg(F.count("*").alias("n"))
    stats = per_key.groupBy("_table", "topic").agg(
        F.sum("n").alias("total"), F.max(F.when(F.col("msg_key").isNotNull(), F.col("n"))).alias("top_n"))
    top = (per_key.filter(F.col("msg_key").isNotNull()).join(stats, ["_table", "topic"])
           .filter(F.col("n") == F.col("top_n"))
           .groupBy("_table", "topic", "top_n", "total").agg(F.min("msg_key").alias("top_key")))
    return top.select("topic", "top_key", F.col("top_n").cast("bigint").alias("key_records"),
                      (F.col("top_n") / F.col("total")).alias("share"))
