"""Batch writers round-trip their rows."""

import os

from pyspark.sql import functions as F

from rivulet.plans import contacts, outputs, reviews

from .compare import spark_rows
from .conftest import data_dir

FOLDER = data_dir("sf0.01")


def test_cards_written_one_per_line(spark, scratch_dir):
    cards = contacts.contact_cards(spark, FOLDER)
    path = os.path.join(scratch_dir, "cards")
    outputs.write_cards(cards, path)
    assert spark_rows(spark.read.text(path)) == spark_rows(cards.select(F.col("card").alias("value")))


def test_quarantine_partitioned_by_day(spark, scratch_dir):
    rejects = reviews.review_rejects(spark, FOLDER)
    path = os.path.join(scratch_dir, "quarantine")
    outputs.write_quarantine(rejects, path)
    back = spark.read.parquet(path)
    assert back.count() == rejects.count() > 0
    assert len([d for d in os.listdir(path) if d.startswith("day=")]) > 1
