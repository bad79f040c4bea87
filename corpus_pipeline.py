"""Prepare ``documents`` for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the documents its predecessor kept and the folder of the tables, and
returns a DataFrame; ``run`` writes every stage's result to the shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.decontamination import without_benchmark
from rivulet.llm.mixing import in_mixture_order
from rivulet.llm.near_duplicates import without_near_duplicates
from rivulet.llm.sharding import balanced_shards
from rivulet.llm.tables import read_table, stored
from rivulet.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the table ``labels``."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the table ``benchmark``."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with ``mix_position``, the order that mixes their sources at the target weights."""
    return in_mixture_order(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their slot in it; slots keep the order of the mixture."""
    return balanced_shards(docs, order="mix_position").drop("mix_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
