"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back.

    This cuts the lineage: later jobs read the files, also after executors were lost. The files
    stay until the folder's owner clears it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def beside_others(docs: DataFrame, used: list[str], made: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``docs``, whose other columns can't clash with the names it uses.

    The step works with the columns ``used`` and adds the columns ``made``, which replace columns of
    the same name. All others are renamed on the way in and get their names back.
    """
    names = {c: c if c in used else f"_other{i}" for i, c in enumerate(docs.columns) if c not in made}
    out = step(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]))
    return out.select(*[F.col(n).alias(c) for c, n in names.items() if n in out.columns], *made)
