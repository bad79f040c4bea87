"""Order documents so that every prefix mixes the sources at their target weights.

Each source is cut into blocks of equally many documents and treated as a periodic task: with
weight w, its i-th block (from 0) may not start before slot i / w and is due by slot (i + 1) / w.
Serving, in every slot, the released block with the earliest deadline keeps each source less than
one block away from its weight at all times. Weights are whole shares of a frame of slots, so the
order repeats with the frame: one frame is scheduled, and every block finds its slot by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import beside_others, read_table

FRAME = 1000
BLOCK_DOCS = 8
_BUCKETS = 1024


def target_shares(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5,
                  frame: int = FRAME) -> DataFrame:
    """(``source``, ``slots``): how many of ``frame`` slots each source gets, at least one.

    Without ``weights``, a source weighs its number of documents to the power ``exponent``, which
    lifts small sources. Sources that ``weights`` leaves out weigh as little as possible. The
    frame grows to twenty slots a source if there are more than ``frame`` / 20 of them.
    """
    sources = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(exponent))
    else:
        given = [F.when(F.col("source") == s, F.lit(float(w))) for s, w in weights.items()]
        weight = F.coalesce(*given, F.lit(0.0))
    every = Window.partitionBy()
    length = F.greatest(F.lit(frame), 20 * F.count("*").over(every))
    sources = sources.select("source", weight.alias("w"), length.alias("frame"))
    # One slot each, and the rest by weight: whole parts first, then the largest remainders.
    share = (F.col("frame") - F.count("*").over(every)) * F.col("w") / F.greatest(F.sum("w").over(every), F.lit(1e-300))
    sources = sources.withColumn("share", share).withColumn("whole", F.floor("share"))
    left = F.col("frame") - F.count("*").over(every) - F.sum("whole").over(every)
    rank = F.row_number().over(Window.orderBy(F.desc(F.col("share") - F.col("whole")), "source"))
    return sources.select("source", "frame", (1 + F.col("whole") + F.when(rank <= left, 1).otherwise(0)).cast("int").alias("slots"))


def frame_schedule(shares: DataFrame) -> DataFrame:
    """The slots of one frame: (``source``, ``nth`` block of the source, ``slot``, ``slots``, ``frame``)."""
    task = F.struct("source", "slots")
    tasks = shares.agg(F.array_sort(F.collect_list(task)).alias("tasks"), F.sum("slots").cast("int").alias("frame"))

    def serve(state: Column, slot: Column) -> Column:
        """Give ``slot`` to the released block with the earliest deadline."""
        waiting = F.filter(
            F.zip_with("tasks", state["done"], lambda t, d: F.struct(
                F.ceil((d + 1) * F.col("frame") / t["slots"]).alias("deadline"),
                F.floor(d * F.col("frame") / t["slots"]).alias("release"), t["source"].alias("source"), d.alias("nth"),
                t["slots"].alias("slots"))),
            lambda b: (b["release"] <= slot) & (b["nth"] < b["slots"]))
        chosen = F.array_min(waiting)
        return F.transform(F.array(chosen), lambda c: F.struct(
            F.zip_with("tasks", state["done"], lambda t, d: d + F.when(t["source"].eqNullSafe(c["source"]), 1).otherwise(0)).alias("done"),
            F.concat(state["order"], F.array(F.struct(c["source"].alias("source"), c["nth"].alias("nth"),
                                                      slot.alias("slot"), c["slots"].alias("slots")))).alias("order")))[0]

    start = F.struct(F.transform("tasks", lambda t: F.lit(0)).alias("done"),
                     F.array().cast("array<struct<source:string,nth:int,slot:int,slots:int>>").alias("order"))
    served = F.aggregate(F.sequence(F.lit(0), F.col("frame") - 1), start, serve, lambda s: s["order"])
    return tasks.where(F.size("tasks") > 0).select("frame", F.inline(served))


def numbered(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """``df`` with gapless numbers from 0 within ``keys``, in a hashed order of ``order``.

    Rows are numbered inside 1024 ranges of the hash and the ranges are then laid end to end, so
    a key that holds a third of all rows is spread over many tasks.
    """
    df = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.shiftrightunsigned("_hash", 54))
    place = [*keys, "_bucket"]
    sizes = df.groupBy(*place).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_n")
    starts = sizes.select(*[F.col(k).alias(f"_at_{k}") for k in place], before.alias("_before"))
    df = df.withColumn("_nth", F.row_number().over(Window.partitionBy(*place).orderBy("_hash")) - 1)
    same = [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in place]
    on = same[0]
    for c in same[1:]:
        on = on & c
    return df.join(starts, on).withColumn(name, F.col("_before") + F.col("_nth")).drop(
        "_hash", "_bucket", "_nth", "_before", *[f"_at_{k}" for k in place])


def _mixed(docs: DataFrame, weights: dict[str, float] | None, exponent: float, block_docs: int) -> DataFrame:
    schedule = frame_schedule(target_shares(docs, weights, exponent)).select(
        F.col("source").alias("_source"), F.col("nth").alias("_nth_block"), "slot", "slots", "frame")
    slots = schedule.select(F.col("_source").alias("_of"), F.col("slots").alias("_slots")).distinct()
    df = numbered(docs, ["source"], [F.col("doc_id")], "_number")
    df = df.withColumn("mix_block", F.floor(F.col("_number") / block_docs))
    df = df.join(F.broadcast(slots), F.col("source").eqNullSafe(F.col("_of")))  # one row per source
    df = df.join(F.broadcast(schedule), F.col("source").eqNullSafe(F.col("_source"))  # one row per slot of a frame
                 & (F.col("mix_block") % F.col("_slots") == F.col("_nth_block")))
    return df.select(*[F.col(c) for c in docs.columns], "mix_block",
                     (F.floor(F.col("mix_block") / F.col("_slots")) * F.col("frame") + F.col("slot")).alias("mix_slot"),
                     (F.col("_number") % block_docs).cast("int").alias("mix_place"))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5,
          block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``source``) plus ``mix_block``, ``mix_slot`` and ``mix_place``.

    Reading in order of ``mix_slot`` and ``mix_place`` gives the mixture. Every row has its place,
    repeated rows too. When a source ends, its later slots stay empty and the others go on in
    proportion. Documents of a source come in hashed order; a null source is a source of its own.
    """
    return beside_others(docs, ["doc_id", "source"], ["mix_block", "mix_slot", "mix_place"],
                         lambda d: _mixed(d, weights, exponent, block_docs))


def in_mixture_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """All rows of ``docs``, sorted by their place in the mixture, which ``mix_position`` holds.

    Positions grow along the mixture and differ for all rows; they have gaps where sources have ended.
    """
    position = F.col("mix_slot") * BLOCK_DOCS + F.col("mix_place")
    return beside_others(docs, ["doc_id", "source"], ["mix_position"], lambda d: _mixed(d, weights, 0.5, BLOCK_DOCS).withColumn(
        "mix_position", position).orderBy("mix_position"))


def mixture_order(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every row of ``documents`` in the mixture of its sources."""
    return mixed(read_table(spark, folder, "documents").select("doc_id", "source"))
