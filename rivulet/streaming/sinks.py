"""Replay-safe micro-batch outputs and state kept in the shared checkpoint folder.

Every micro-batch writes its rows to ``<root>/batch_id=<N>`` with overwrite. Spark replays a batch
after a failure with the same id and the same input, so the replay replaces its own earlier output
and nothing is counted twice; readers see the union of batch directories (``batch_id`` becomes a
partition column). Keyed state is kept the same way: each batch writes the new rows of the keys it
touched, and the current state of a key is its row from the newest batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", partition_by=()) -> None:
    """Write one batch's rows under ``<root>/batch_id=<N>``, replacing a previous attempt."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_path(root, batch_id))


def write_text_batch(df: DataFrame, root: str, batch_id: int, column: str) -> None:
    """Write one text line per row of ``column`` under ``<root>/batch_id=<N>``."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet",
                 before: int | None = None) -> DataFrame:
    """All batch outputs under ``root`` with their ``batch_id``; optionally only batches < ``before``.

    A missing root reads as an empty table when ``schema`` is given.
    """
    try:
        df = spark.read.format(fmt).option("basePath", root).load(root)
    except AnalysisException as e:
        if schema is None or e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id int")
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if the path doesn't exist. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its newest batch (a partial top-1 per key before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


class Refreshing:
    """A lookup re-loaded between micro-batches once it is older than ``max_age_seconds``.

    ``load`` runs on the driver between batches and may return a DataFrame (cached until the next
    reload, so each batch joins a stable snapshot) or a compiled value such as a segmenter.
    """

    def __init__(self, load: Callable[[], object], max_age_seconds: float,
                 clock: Callable[[], float] = time.time):
        self._load = load
        self.max_age = max_age_seconds
        self._clock = clock
        self._df: DataFrame | None = None
        self.loaded_at: float | None = None
        self.loads = 0

    def get(self):
        now = self._clock()
        if self._df is None or now - self.loaded_at >= self.max_age:
            if isinstance(self._df, DataFrame):
                self._df.unpersist()
            value = self._load()
            self._df = value.persist() if isinstance(value, DataFrame) else value
            self.loaded_at = now
            self.loads += 1
        return self._df
