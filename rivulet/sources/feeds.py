"""Topic-feed records: the record layout shared by every feed, and its live sources.

A feed row is (topic, partition_id, offset_id, msg_key, msg_value, broker_ts). A broker may
deliver a record twice; copies are identical, so one (partition_id, offset_id) is one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import FEED_COLUMNS

RECORD_KEY = ("partition_id", "offset_id")


def distinct_records(feed: DataFrame, columns=None) -> DataFrame:
    """One row per (partition_id, offset_id) of a single feed: replayed copies removed.

    Copies of a record are identical rows, so a plain ``distinct`` removes them; it plans as a
    hash aggregate that drops copies map-side, where keeping one row per key with
    ``dropDuplicates`` would need a sort-based aggregate over string buffers. The shuffle key
    includes the record key, which is unique per record, so it never skews. ``columns`` keeps
    only those columns (plus the record key) before the shuffle; the result is the same because
    copies agree on every column.
    """
    if columns:
        feed = feed.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return feed.distinct()


def kafka_feed(spark: SparkSession, servers: str, *, subscribe: str | None = None,
               assign: str | None = None, starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None, extra: dict | None = None) -> DataFrame:
    """A streaming feed from Kafka topics, in the feed record layout.

    ``subscribe`` takes comma-separated topics; ``assign`` a JSON partition map such as
    ``{"user_behavior":[0,1,2]}``. ``starting_offsets`` is ``earliest``, ``latest`` or a JSON map
    of saved per-partition offsets (see ``rivulet.operators.offsets.starting_offsets_json``).
    ``max_offsets_per_trigger`` caps the records read per micro-batch across all partitions.
    Needs the spark-sql-kafka package on the classpath.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if subscribe:
        reader = reader.option("subscribe", subscribe)
    if assign:
        reader = reader.option("assign", assign)
    reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (extra or {}).items():
        reader = reader.option(key, value)
    return kafka_records(reader.load())


def kafka_records(raw: DataFrame) -> DataFrame:
    """Map Kafka source rows to the feed layout (key and value decoded as UTF-8 text)."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("offset_id"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def kafka_messages(df: DataFrame, topic: str, key: str, value: str) -> DataFrame:
    """Shape rows for the Kafka sink: ``topic``, string ``key`` and string ``value`` columns."""
    return df.select(F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key"),
                     F.col(value).cast("string").alias("value"))


def feed_file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """A streaming feed from parquet files dropped into ``path``, one micro-batch per file."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path).select(*FEED_COLUMNS))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def text_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files placed in a directory, as a stream; each file is read once.

    Adds ``file_path`` so downstream code knows which file a line came from.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).withColumn("file_path", F.col("_metadata.file_path"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines sent by a TCP peer (the socket source; for demos, it is not fault-tolerant)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load())
