"""Writers for the batch jobs' outputs, in the layouts downstream readers expect.

Each overwrites its target folder as a whole; use the streaming forms for per-batch appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.timefmt import utc_date
from rivulet.sources.feeds import kafka_messages


def write_cards(cards: DataFrame, path: str) -> None:
    """One HTML card per line of text files (``contact_cards`` output)."""
    cards.select(F.col("card").alias("value")).write.mode("overwrite").text(path)


def write_daily_word_frequency(counts: DataFrame, path: str) -> None:
    """``daily_word_frequency`` output as a table partitioned by month, unique on (word, day)."""
    counts.repartition("month").write.mode("overwrite").partitionBy("month").parquet(path)


def write_quarantine(rejects: DataFrame, path: str, ts: str = "broker_ts") -> None:
    """Rejected records partitioned by the UTC day of their arrival."""
    rejects.withColumn("day", utc_date(ts)).write.mode("overwrite").partitionBy("day").parquet(path)


def write_important_logs(lines: DataFrame, path: str) -> None:
    """Append ``log_triage`` rows to the important-log table."""
    lines.write.mode("append").parquet(path)


def publish_messages(messages: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
                     key: str = "game_id", value: str = "message") -> None:
    """Send ``value`` to ``topic``, keyed by ``key``: to Kafka, or appended to a table of messages at ``path``.

    One key's messages stay in one partition of the topic, so a reader gets a game's reviews in order.
    """
    out = kafka_messages(messages, topic, key, value)
    if servers:
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    else:
        out.write.mode("append").parquet(path)
