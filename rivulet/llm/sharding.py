"""Spread documents over shards of equal size that keep copies of a text together.

Balanced label propagation: documents start in a hashed shard; in every round each group of equal
texts votes for the shard that holds most of it, and its other documents move there as far as the
shard's quota allows. A last pass lays the shards end to end and cuts that order into equal parts,
so document counts differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import beside_others, read_table, stored

SHARDS = 8
ROUNDS = 4
_RANGES = 256
_SALTS = 64
_STRETCHES = 1024


def _keys(docs: DataFrame, shards: int) -> DataFrame:
    """Add the group of equal texts, a hash of the row, and the shard it starts in."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_group", F.xxhash64(text)).withColumn(
        "_hash", F.xxhash64("doc_id", F.lit(1), text)).withColumn(
        "_from", F.pmod("_hash", F.lit(shards)).cast("int"))


def _propagated(cells: DataFrame, singles: dict[int, int], total: int, shards: int, rounds: int) -> DataFrame:
    """Move ``cells`` (_group, _from, n, shard) towards the shard that holds most of their group.

    Documents of a group are interchangeable, so a cell stands for all that began in one shard.
    Groups larger than half a shard stay spread. ``singles`` counts, per shard, the documents
    without copies, which stay where they are.
    """
    quota = total / shards
    for number in range(rounds):
        votes = cells.groupBy("_group", "shard").agg(F.sum("n").alias("votes"))
        homes = votes.groupBy("_group").agg(
            F.max_by("shard", F.struct("votes", F.xxhash64("_group", "shard"))).alias("home"),
            F.sum("votes").alias("size")).where(F.col("size") <= quota / 2).drop("size")
        wishes = cells.join(homes, "_group", "left").withColumn("home", F.coalesce("home", "shard"))
        load, into, out = ({s: 0 for s in range(shards)} for _ in range(3))
        for m in wishes.groupBy("shard", "home").agg(F.sum("n").alias("n")).collect():  # one row per pair of shards
            load[m["shard"]] += m["n"]
            if m["shard"] != m["home"]:
                into[m["home"]] += m["n"]
                out[m["shard"]] += m["n"]
        if not any(into.values()):
            break
        # The share of the wishes that fits: free room, up to 2 % above the quota, and what leaves.
        share = [min(1.0, max(0.0, 1.02 * quota - load[s] - singles.get(s, 0) + 0.9 * out[s]) / max(into[s], 1))
                 for s in range(shards)]
        fits = F.get(F.array(*map(F.lit, share)), F.col("home"))
        luck = F.pmod(F.xxhash64("_group", F.lit(number)), F.lit(1_000_000)) / 1_000_000
        cells = stored(wishes.withColumn("shard", F.when(luck < fits, F.col("home")).otherwise(F.col("shard")))
                       .drop("home"), "shard-cells")
    return _settled(cells, singles, quota, shards)


def _settled(cells: DataFrame, singles: dict[int, int], quota: float, shards: int) -> DataFrame:
    """``cells`` with every group that found no room in its favourite shard put into one shard that has some."""
    groups = cells.groupBy("_group").agg((F.min("shard") != F.max("shard")).alias("split"), F.sum("n").alias("size"))
    homeless = groups.where(F.col("split") & (F.col("size") <= quota / 2)).select("_group", F.lit(True).alias("homeless"))
    cells = cells.join(homeless, "_group", "left")
    load = {r["shard"]: r["n"] for r in cells.where("homeless IS NULL").groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [max(quota - load.get(s, 0) - singles.get(s, 0), quota / 1000) for s in range(shards)]
    luck = F.pmod(F.xxhash64("_group", F.lit("room")), F.lit(1_000_000)) / 1_000_000 * sum(room)
    found = F.size(F.filter(F.array(*[F.lit(sum(room[:s + 1])) for s in range(shards - 1)]), lambda upto: upto <= luck))
    return cells.withColumn("shard", F.when(F.col("homeless"), found).otherwise(F.col("shard"))).drop("homeless")


def _slots_by(df: DataFrame, order: str, last: int) -> DataFrame:
    """Add ``slot``, which numbers the rows of each ``shard`` by the column ``order`` (at most ``last``).

    Rows are numbered inside ranges of ``order``, which are then laid end to end, so that a shard
    is spread over many tasks.
    """
    df = df.withColumn("_stretch", F.floor(F.coalesce(order, F.lit(0)) / F.lit(last + 1) * _STRETCHES))
    sizes = df.groupBy("shard", "_stretch").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_stretch")) - F.col("_n")
    starts = sizes.select(F.col("shard").alias("_in"), F.col("_stretch").alias("_of"), before.alias("_ahead"))
    nth = F.row_number().over(Window.partitionBy("shard", "_stretch").orderBy(order, "_group", "_hash")) - 1
    return df.withColumn("_turn", nth).join(starts, (F.col("shard") == F.col("_in")) & (F.col("_stretch") == F.col("_of"))).withColumn(
        "slot", (F.col("_ahead") + F.col("_turn")).cast("long"))


def _balanced(docs: DataFrame, shards: int, rounds: int, order: str | None) -> DataFrame:
    keyed = _keys(docs, shards)
    narrow = stored(keyed.groupBy("_group", "_from").agg(F.count("*").alias("n")), "shard-groups")
    size = F.sum("n").over(Window.partitionBy("_group"))
    groups = narrow.withColumn("size", size)
    singles = {r["_from"]: r["n"] for r in groups.where("size = 1").groupBy("_from").agg(F.sum("n").alias("n")).collect()}
    total = narrow.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    cells = groups.where("size > 1").select("_group", "_from", "n", F.col("_from").alias("shard"), "size")
    sizes = cells.select("_group", "_from", "size")
    moved = _propagated(cells.drop("size"), singles, total, shards, rounds)
    moved = moved.join(sizes, ["_group", "_from"]).select(
        F.col("_group").alias("_g"), F.col("_from").alias("_f"), F.col("shard").alias("_home"), "size")
    df = keyed.join(moved, (F.col("_group") == F.col("_g")) & (F.col("_from") == F.col("_f")), "left")

    # Single documents lie at both ends of a shard, so that a cut between shards meets them first.
    zone = F.when(F.col("_g").isNotNull(), 1).when(F.col("_hash") % 3 == 0, 0).otherwise(2)
    large = F.coalesce(F.col("size") > max(total // 1000, 1), F.lit(False))
    df = df.withColumn("_range", F.struct(
        F.coalesce("_home", "_from").alias("shard"), zone.alias("zone"),
        F.pmod("_group", F.lit(_RANGES)).alias("part"),
        F.when(large, F.col("_group")).otherwise(F.lit(0)).alias("large"),
        F.when(large, F.pmod(F.shiftright("_hash", 8), F.lit(_SALTS))).otherwise(0).alias("salt")))
    counts = df.groupBy("_range").agg(F.count("*").alias("_n"))
    starts = counts.select(F.col("_range").alias("_at"), (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("_range").orderBy("_group", "_hash", *([order] if order else []))) - 1
    place = F.col("_before") + F.col("_nth")
    df = df.withColumn("_nth", nth).join(starts, F.col("_range") == F.col("_at"))
    df = df.withColumn("shard", F.floor(place * shards / F.lit(max(total, 1))).cast("int"))
    if order:
        last = docs.agg(F.coalesce(F.max(order), F.lit(0)).alias("last")).first()["last"]
        return _slots_by(df, order, last).select(*docs.columns, "shard", "slot")
    return df.select(*docs.columns, "shard", (place - F.ceil(F.col("shard") * F.lit(total) / shards)).cast("long").alias("slot"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS, order: str | None = None) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) plus ``shard`` and ``slot``.

    Shards hold equally many rows, give or take one; slots count from 0 in each without gaps.
    Copies of a text share a shard unless they are more than half a shard or the cut between two
    shards falls on them. Null counts as an empty text. Repeated rows are rows of their own.
    Slots follow the column ``order``, whole numbers from 0, if it is given.
    """
    used = ["doc_id", "text", *([order] if order else [])]
    return beside_others(docs, used, ["shard", "slot"], lambda d: _balanced(d, shards, rounds, order))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, with its size in bytes and checksum."""
    text = F.coalesce("text", F.lit(""))
    # Size and checksum are taken at the scan, so that no text has to move.
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
