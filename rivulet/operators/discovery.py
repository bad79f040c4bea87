"""Find words that a dictionary lacks, from how strings of characters occur.

The parts of a word occur together more often than by chance (cohesion), and many different
characters stand before and after it (freedom). Both follow from counts of short strings, which are
added up where the texts are read, so no string's occurrences gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import with_columns_once
from rivulet.operators.relational import saved

LONGEST = 4
HAN = "\\x{4E00}-\\x{9FBF}"


def _strings(texts: DataFrame, text: str) -> DataFrame:
    """How often each Han string occurs with which neighbours: ``string, before, after, n``.

    At every position, strings of one to four characters start. ``after`` is set only for the longest of them,
    as the others are followed by a character of the next longer string. An edge of the text is an empty neighbour.
    """
    df = with_columns_once(texts, {"_chars": F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))})
    chars = F.col("_chars")
    places = F.transform(chars, lambda c, i: F.struct(
        F.when(i > 0, F.get(chars, i - 1)).otherwise("").alias("before"),
        F.when(c.rlike(f"[{HAN}]"), F.array_join(F.slice(chars, i + 1, F.lit(LONGEST + 1)), "")).alias("ahead")))
    df = df.select(F.inline(places)).where("ahead IS NOT NULL")
    df = with_columns_once(df, {"_run": F.regexp_extract("ahead", f"\\A[{HAN}]{{1,{LONGEST}}}", 0)})
    df = df.select("before", "ahead", F.length("_run").alias("_length"), F.explode(F.sequence(F.lit(1), F.length("_run"))).alias("_n"))
    after = F.when(F.col("_n") == F.col("_length"), F.substring("ahead", F.col("_n") + 1, F.lit(1)))
    return df.groupBy(F.substring("ahead", F.lit(1), F.col("_n")).alias("string"), "before", after.alias("after")).agg(F.count("*").alias("n"))


def _entropies(neighbours: DataFrame, name: str) -> DataFrame:
    """Per string, the entropy of its neighbours, from ``string, neighbour, n`` (a pair may have several rows)."""
    pairs = neighbours.groupBy("string", "neighbour").agg(F.sum("n").alias("n"))
    return pairs.groupBy("string").agg((F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias(name))


def word_like_strings(texts: DataFrame, text: str, least: int, cohesion: float, freedom: float) -> DataFrame:
    """Strings of two to four Han characters that occur ``least`` times or more and reach both measures.

    The result has ``word, cnt, cohesion, freedom``. ``cohesion`` is the smallest ratio, over all cuts into
    two parts, of the string's frequency to what its parts would give by chance. ``freedom`` is the smaller
    entropy (natural logarithm) of the characters before and after it.
    """
    seen = saved(_strings(texts, text))
    counts = seen.groupBy("string").agg(F.sum("n").alias("cnt"))
    total = counts.where(F.length("string") == 1).agg(F.sum("cnt")).scalar()
    frequent = saved(counts.where(F.col("cnt") >= least))
    words = frequent.where(F.length("string") > 1)
    cuts = words.select("string", "cnt", F.explode(F.sequence(F.lit(1), F.length("string") - 1)).alias("at")).select(
        "string", "cnt", F.substring("string", F.lit(1), F.col("at")).alias("left"),
        F.substring("string", F.col("at") + 1, F.lit(LONGEST)).alias("right"))
    for side in ("left", "right"):  # a part is at least as frequent as the whole
        cuts = cuts.join(frequent.select(F.col("string").alias(side), F.col("cnt").alias(f"{side}_cnt")), side)
    chance = F.col("left_cnt").cast("double") * F.col("right_cnt")
    tight = cuts.groupBy("string").agg(F.first("cnt").alias("cnt"), F.min(F.col("cnt") * total / chance).alias("cohesion")).where(
        F.col("cohesion") >= cohesion)

    before = seen.select("string", F.col("before").alias("neighbour"), "n")
    # Where the next character is Han, the string and that character are a longer string.
    size = F.length("string")
    longer = seen.where(size > 2).select(F.substring("string", F.lit(1), size - 1).alias("string"),
                                         F.substring("string", size, F.lit(1)).alias("neighbour"), "n")
    after = seen.where("after IS NOT NULL").select("string", F.col("after").alias("neighbour"), "n").unionByName(longer)
    for name, neighbours in (("_before", before), ("_after", after)):
        tight = tight.join(_entropies(neighbours.join(tight.select("string"), "string", "left_semi"), name), "string")
    return tight.select(F.col("string").alias("word"), "cnt", "cohesion", F.least("_before", "_after").alias("freedom")).where(
        F.col("freedom") >= freedom)
