"""Benchmark passages inside documents, found by spaced seeds.

A seed is a fixed mask over consecutive words: only the words at its marked places are hashed, so
a substituted word at any other place doesn't hide the passage. Documents and benchmark items that
share a seed hash are aligned there and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import with_columns_once
from rivulet.llm.tables import beside_others, read_table, stored

# However an item of eight words or more is changed within the limits below, one of these masks fits between the changes.
MASKS = ("11101", "100111", "1101001")
WINDOW = 13
MATCH_SHARE = 0.75
# Items of fewer words have to occur unchanged; those of fewer than five are too short to tell from chance.
CHANGEABLE_WORDS = 8
_FILTER_BITS = 22


def words_of(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _seeds(words: str, place: str) -> Column:
    """Hashes of all masks laid at ``place``; a mask that leaves the text gives null."""
    return F.array(*[F.when(
        F.col(place) + len(mask) <= F.size(words),
        F.xxhash64(F.lit(i), *[F.get(words, F.col(place) + k) for k, bit in enumerate(mask) if bit == "1"]))
        for i, mask in enumerate(MASKS)])


def _placed_seeds(df: DataFrame, words: str, place: str) -> DataFrame:
    """One row per place and mask of every text, with the hash in ``seed``."""
    shortest = min(map(len, MASKS))
    df = df.where(F.size(words) >= shortest).withColumn(
        place, F.explode(F.sequence(F.lit(0), F.size(words) - shortest)))
    return df.withColumn("seed", F.explode(_seeds(words, place))).where(F.col("seed").isNotNull())


def _may_be_in(keys: DataFrame, value: str) -> Column:
    """Whether the 64-bit hash ``value`` may be one of those in ``keys`` (one column); false only if it isn't.

    The test looks at one bit of a table of half a megabyte, whatever the number of keys.
    """
    key = F.col(keys.columns[0])
    cells = F.lit((1 << (_FILTER_BITS - 6)) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))
    used = keys.groupBy(F.shiftrightunsigned(key, 6).bitwiseAND(cells).alias("id")).agg(F.bit_or(bit).alias("bits"))
    table = keys.sparkSession.range(1 << (_FILTER_BITS - 6)).join(used, "id", "left").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda c: c["bits"])).scalar()
    cell = F.get(table, F.shiftrightunsigned(value, 6).bitwiseAND(cells).cast("int"))
    return F.getbit(cell, F.col(value).bitwiseAND(F.lit(63)).cast("int")) == 1


def _verified(aligned: DataFrame, window: int, share: float) -> DataFrame:
    """``aligned`` texts and items that share a passage there, with ``matched_words``.

    ``shift`` is the place in ``_words`` at which ``item_words`` start.
    """
    length = F.size("item_words")
    span = F.least(length, F.lit(window))
    needed = F.when(length < CHANGEABLE_WORDS, length).otherwise(share * span)
    equal = F.transform("item_words", lambda w, i: F.when((i + F.col("shift") >= 0) & (F.get("_words", i + F.col("shift")) == w), 1).otherwise(0))
    aligned = with_columns_once(aligned, {"_equal": equal})

    def slide(state: Column, i: Column) -> Column:
        """Move the window's end to word ``i``."""
        here = state["here"] + F.get("_equal", i) - F.when(i >= span, F.get("_equal", i - span)).otherwise(0)
        return F.struct(here.alias("here"), F.greatest(state["best"], here).alias("best"))
    best = F.aggregate(F.sequence(F.lit(0), length - 1), F.struct(F.lit(0).alias("here"), F.lit(0).alias("best")), slide)["best"]
    return aligned.where(best >= needed).withColumn("matched_words", F.aggregate("_equal", F.lit(0), lambda t, x: t + x))


def _overlaps(docs: DataFrame, benchmark: DataFrame, window: int, share: float) -> DataFrame:
    items = benchmark.where(F.col("item_id").isNotNull()).select(
        "item_id", F.xxhash64("item_id", "text").alias("item_key"), words_of("text").alias("item_words")).dropDuplicates(["item_key"])
    seeds = _placed_seeds(items, "item_words", "item_place").select("seed", "item_key", "item_place")
    keyed = docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))

    # Only keys and places meet the seeds; an alignment with many hits is verified once.
    words = {"_words": words_of("text")}
    placed = _placed_seeds(with_columns_once(keyed.select("_text_key", "text"), words).drop("text"), "_words", "_place").select(
        "_text_key", "_place", "seed").where(_may_be_in(seeds.select("seed"), "seed"))
    alignments = placed.join(seeds, "seed").select("_text_key", "item_key", (F.col("_place") - F.col("item_place")).alias("shift")).distinct()
    alignments = stored(alignments, "alignments")
    texts = keyed.select("_text_key", "text").where(_may_be_in(alignments.select("_text_key"), "_text_key")).dropDuplicates(["_text_key"])
    aligned = with_columns_once(texts, words).drop("text").join(alignments, "_text_key").join(items, "item_key")
    found = stored(_verified(aligned, window, share).groupBy("_text_key", "item_id").agg(
        F.max("matched_words").alias("matched_words")), "overlaps")
    return keyed.drop("text").where(_may_be_in(found.select("_text_key"), "_text_key")).join(found, "_text_key").drop("_text_key")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       share: float = MATCH_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item (``item_id``, ``text``) that share a passage.

    A pair is reported if, at some alignment, at least ``share`` of ``window`` consecutive words
    are equal; for an item of fewer words, of all its words. With the default limits, no such pair is missed.
    Items of five to seven words have to occur unchanged, and those of fewer are left out. All columns of
    ``docs`` but ``text`` are kept, with ``item_id`` and ``matched_words``, the most equal words at one
    alignment, which replace columns of these names. Repeated rows are reported each. Null and empty texts
    share nothing, and items without an id are left out.
    """
    return beside_others(docs, ["text"], ["item_id", "matched_words"], lambda d: _overlaps(d, benchmark, window, share))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text shares no passage with the benchmark, unchanged."""
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    leaked = benchmark_overlaps(docs.select(key.alias("_text_key"), "text"), benchmark).select("_text_key").distinct()
    return docs.join(leaked, key == F.col("_text_key"), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, one row per document and item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_overlaps(docs, read_table(spark, folder, "benchmark"))
