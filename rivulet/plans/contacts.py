"""Contact merge: addresses and phones arriving as tagged records, joined per person.

A record is ``name<TAB>payload<TAB>tag``; tag '0' is an address ``city#postcode``, tag '1' a
phone. Nothing is trimmed or case-folded. A person with a addresses and p phones yields a x p
cards: the join is on the person, whose record count is bounded by the person's own data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import parse_contact
from rivulet.functions.timefmt import floor_to_seconds
from rivulet.operators.relational import cogroup
from rivulet.sources.feeds import distinct_records
from rivulet.sources.tables import read_feed

FEED = "contact_feed"
# Card layout: name, address and phone with their Chinese labels, no escaping.
CARD_FORMAT = "<h2>姓名：%s</h2><p>地址：%s</p><p>电话：%s</p>"


def contacts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct contact records parsed into name, payload and kind."""
    return parse_contact(distinct_records(read_feed(spark, base, FEED), ["msg_value", "broker_ts"]))


def contact_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records with fewer than three fields."""
    return contacts(spark, base).filter(F.col("status") != "ok").select(
        "partition_id", "offset_id", "msg_value", "broker_ts", "status")


def _side(df: DataFrame, kind: str, name: str) -> DataFrame:
    return df.filter(F.col("kind") == kind).withColumnRenamed("payload", name)


def card(name, address, phone) -> Column:
    return F.format_string(CARD_FORMAT, F.col(name), F.col(address), F.col(phone))


def contact_cards(spark: SparkSession, base: str) -> DataFrame:
    """One HTML card per (address, phone) pair of the same person."""
    c = contacts(spark, base)
    addr = _side(c, "address", "address").select("name", "address")
    phone = _side(c, "phone", "phone").select("name", "phone")
    pairs = addr.join(phone, "name")
    return pairs.select("name", "address", "phone", card("name", "address", "phone").alias("card"))


def contact_stream_cards(spark: SparkSession, base: str, batch_seconds: int = 2) -> DataFrame:
    """Cards for addresses and phones of a person arriving in the same 2-second batch only."""
    c = contacts(spark, base).withColumn("batch_start", floor_to_seconds("broker_ts", batch_seconds))
    addr = _side(c, "address", "address").select("batch_start", "name", "address")
    phone = _side(c, "phone", "phone").select("batch_start", "name", "phone")
    pairs = addr.join(phone, ["batch_start", "name"])
    return pairs.select("batch_start", "name", "address", "phone", card("name", "address", "phone").alias("card"))


def contact_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per name: sorted addresses and sorted phones (empty list when a side is missing)."""
    c = contacts(spark, base)
    return cogroup(_side(c, "address", "address"), _side(c, "phone", "phone"), "name",
                   "address", "phone", "addresses", "phones")


def contact_profile_upsert(spark: SparkSession, base: str) -> DataFrame:
    """One profile per person: the latest address and latest phone in arrival order."""
    c = contacts(spark, base).filter(F.col("kind").isNotNull())
    order = F.struct("broker_ts", "partition_id", "offset_id")
    return c.groupBy("name").agg(
        F.max_by(F.when(F.col("kind") == "address", F.col("payload")),
                 F.when(F.col("kind") == "address", order)).alias("address"),
        F.max_by(F.when(F.col("kind") == "phone", F.col("payload")),
                 F.when(F.col("kind") == "phone", order)).alias("phone"),
        F.max("broker_ts").alias("updated_at"))


def postcode_counts(spark: SparkSession, base: str) -> DataFrame:
    """Address records per postcode, the second '#'-separated part of the address."""
    addr = _side(contacts(spark, base), "address", "address")
    parts = F.split("address", "#", -1)
    with_code = addr.filter(F.size(parts) >= 2).select(F.get(parts, 1).alias("postcode"))
    return with_code.groupBy("postcode").agg(F.count("*").alias("addresses"))


def contact_join_full(spark: SparkSession, base: str) -> DataFrame:
    """Addresses full-outer-joined with phones on name: every (address, phone) pair of a person,
    plus each address of a person without phones and each phone of a person without addresses,
    the missing side null."""
    c = contacts(spark, base)
    addr = _side(c, "address", "address").select("name", "address")
    phone = _side(c, "phone", "phone").select("name", "phone")
    return addr.join(phone, "name", "full").select("name", "address", "phone")
