"""Where regular expressions match in a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import with_columns_once

_BLOCK = 64


def with_matches(df: DataFrame, text: str, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """``df`` with one array column per pattern: its matches as (start, end, value) structs.

    Matches are the leftmost non-overlapping ones; start and end count code points, end exclusive.
    ``patterns`` maps a column name to the regular expression and a cheap condition that holds
    for every text with a match, so most texts are not searched. Starts are running totals of the
    lengths between and inside matches, kept per block of 64 so that thousands of matches in one
    text stay cheap.
    """
    empty = F.array().cast("array<string>")
    df = with_columns_once(df, {f"_hits_{k}": F.when(
        likely, F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(empty)
        for k, (p, likely) in patterns.items()})
    df = with_columns_once(df, {f"_sizes_{k}": F.when(F.size(f"_hits_{k}") > 0, F.zip_with(
        F.split(text, p, -1), f"_hits_{k}",
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(hit), F.lit(0)).alias("hit"))))
        for k, (p, _) in patterns.items()})

    def total(sizes: Column) -> Column:
        return F.aggregate(sizes, F.lit(0), lambda s, x: s + x["gap"] + x["hit"])

    def blocks(k: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(f"_sizes_{k}") / _BLOCK).cast("int")),
                           lambda b: total(F.slice(f"_sizes_{k}", b * _BLOCK + 1, F.lit(_BLOCK))))

    df = with_columns_once(df, {f"_blocks_{k}": blocks(k) for k in patterns})

    def match(k: str) -> Column:
        def at(hit: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            start = (F.aggregate(F.slice(f"_blocks_{k}", F.lit(1), block), F.lit(0), lambda s, x: s + x)
                     + total(F.slice(f"_sizes_{k}", block * _BLOCK + 1, i % _BLOCK))
                     + F.get(f"_sizes_{k}", i)["gap"])
            return F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("value"))
        return F.transform(f"_hits_{k}", at)

    df = with_columns_once(df, {k: match(k) for k in patterns})
    return df.drop(*[f"_{part}_{k}" for part in ("hits", "sizes", "blocks") for k in patterns])
