"""Document quality from rules that vote, weighed by their estimated accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import with_columns_once
from rivulet.llm.tables import read_table, stored
from rivulet.llm.weak_votes import fit_votes

WINDOW = 5
RULES = ("symbols", "plain_words", "mark_runs", "capitals", "repeats", "lines", "word_length", "common_words")
# Frequent short words of English, German, French and Spanish running text.
COMMON_WORDS = ("the", "of", "and", "to", "in", "is", "that", "der", "die", "das", "und", "ist", "ein",
                "von", "le", "la", "les", "de", "et", "des", "un", "une", "el", "los", "que", "y", "en")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text``) plus the measures that the rules look at.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and for the votes: words in capitals
    throughout, distinct common words, words of letters with at most one punctuation mark behind
    them, and runs of two or more marks. Words lie between spaces, tabs and line
    ends. ``n_repeat_words`` counts the words inside five-word windows that occur at least twice
    in the text; windows are compared by a 64-bit hash. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    df = with_columns_once(docs, {
        "_words": F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0),
    })
    size = F.size("_words")
    df = with_columns_once(df, {"_windows": F.when(size > WINDOW, F.transform(
        F.sequence(F.lit(0), size - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])))})
    # Only texts with a repeated window are sorted to find where the repeats lie.
    df = with_columns_once(df, {"_sorted": F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))})
    df = with_columns_once(df, {"_repeats": F.sort_array(F.transform(
        F.filter("_sorted", lambda x, k: F.coalesce(F.get("_sorted", k - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"]))})
    covered = F.aggregate(
        F.zip_with("_repeats", F.slice("_repeats", 2, F.greatest(F.size("_repeats"), F.lit(0))),
                   lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    return with_columns_once(df, {
        "n_words": size.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_capital_words": F.regexp_count(text, F.lit("(?<!\\p{L})\\p{Lu}{2,}+(?!\\p{L})")).cast("long"),
        "n_common_words": F.size(F.array_intersect("_words", F.array(*map(F.lit, COMMON_WORDS)))).cast("long"),
        "n_plain_words": F.regexp_count(text, F.lit("(?<!\\S)\\p{L}++[.,;:?!]?(?!\\S)")).cast("long"),
        "n_mark_runs": F.regexp_count(text, F.lit("[\\p{Punct}]{2,}+")).cast("long"),
    }).drop("_words", "_lines", "_windows", "_sorted", "_repeats")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def quality_votes(measures: DataFrame) -> DataFrame:
    """The votes of all rules: 1 for a good document, -1 for a bad one, 0 to abstain."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    mean = F.col("word_chars") / n
    long_enough = F.col("n_words") >= 20
    votes = {
        "symbols": _vote(F.col("n_symbols") * 50 <= n, F.col("n_symbols") * 4 >= n),
        "plain_words": _vote(F.col("n_plain_words") * 10 >= n * 8, F.col("n_plain_words") * 10 <= n * 7),
        "mark_runs": _vote(F.col("n_mark_runs") * 20 <= n, F.col("n_mark_runs") * 4 >= n),
        "capitals": _vote(F.col("n_capital_words") * 20 <= n, F.col("n_capital_words") * 2 >= n),
        "repeats": _vote(F.col("n_repeat_words") * 20 <= n, F.col("n_repeat_words") * 5 > n),
        "lines": _vote(F.lit(False), F.col("n_dup_lines") * 10 >= F.col("n_lines") * 3),
        "word_length": _vote(mean.between(3.5, 9), (mean < 2.5) | (mean > 14)),
        "common_words": _vote(F.col("n_common_words") >= 2, long_enough & (F.col("n_common_words") == 0)),
    }
    return measures.select("*", *[v.alias(f"vote_{name}") for name, v in votes.items()])


def quality_filter(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document (``doc_id``, ``text``) with its measures, posterior quality and verdict.

    ``base_failed`` marks texts of fewer than ten words or with over a fifth of their words in
    repeated windows. ``kept`` is true where that did not fail and the posterior probability of
    good quality, given the votes of all rules, reaches ``threshold``. Accuracies of the rules are
    estimated over all documents. Null and empty texts fail; repeated rows are judged alike.
    """
    votes = [f"vote_{name}" for name in RULES]
    judged = stored(quality_votes(text_measures(docs.select("doc_id", "text")).drop("text")), "quality-votes")
    model = fit_votes(judged, votes)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "quality", model.posterior([F.col(v) for v in votes])).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return quality_filter(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")
