"""Spam gate for reviews: a script check, a length limit and macro-expanded regex rules.

Rules come from a pattern table with per-list macros (``<name>`` -> regex). A rule's macros are
pasted in verbatim, in one pass and without parentheses, exactly as the rule lists are written.
Rules naming an unknown macro, or not compiling as Java regular expressions, are skipped and
reported. The rule list is a small, fixed lookup: it is collected once and
compiled into literal ``rlike`` tests in rule order, so each review is matched inside the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import with_columns_once
from rivulet.functions.text import TAG_SPAN, col, has_han, jvm_trim, utf16_length

MACRO_REF = r"<[^\W\d]\w*>"
CHAIN = 100   # rules per CASE chain; longer lists are split into several chains


@dataclass(frozen=True)
class SpamRule:
    pattern_id: int
    list_name: str
    pattern: str
    topic: str | None


def expand_rules(spark: SparkSession, patterns: DataFrame):
    """Expand macros in the rule rows; returns (rules in pattern_id order, skipped rows DataFrame)."""
    rows = patterns.collect()  # a fixed lookup table
    rows.sort(key=lambda r: r.pattern_id)
    macros: dict[tuple[str, str], str] = {}
    for r in rows:
        if r.kind == "macro" and r.name is not None:
            macros[(r.list_name, r.name)] = r.pattern
    # Names of the table first, whatever characters they hold; then anything that looks like a name.
    names = sorted({name for _, name in macros}, key=len, reverse=True)
    reference = re.compile("|".join([*map(re.escape, names), MACRO_REF]))
    candidates, skipped = [], []
    for r in rows:
        if r.kind != "rule":
            continue
        refs = reference.findall(r.pattern)
        unknown = [m for m in refs if (r.list_name, m) not in macros]
        if unknown:
            skipped.append((r.pattern_id, r.list_name, r.pattern, "unknown_macro", ",".join(unknown)))
            continue
        expanded = reference.sub(lambda m: macros[(r.list_name, m.group(0))], r.pattern)
        candidates.append((r.pattern_id, r.list_name, expanded, r.topic))
    checked = []
    if candidates:
        df = spark.createDataFrame(candidates, "pattern_id int, list_name string, pattern string, topic string")
        compiles = F.expr("try_reflect('java.util.regex.Pattern', 'matches', pattern, '')").isNotNull()
        checked = sorted(df.select("*", compiles.alias("ok")).collect(), key=lambda r: r.pattern_id)
    rules = []
    for r in checked:
        if r.ok:
            rules.append(SpamRule(r.pattern_id, r.list_name, r.pattern, r.topic))
        else:
            skipped.append((r.pattern_id, r.list_name, r.pattern, "bad_syntax", None))
    skipped_df = spark.createDataFrame(
        skipped, "pattern_id int, list_name string, pattern string, reason string, detail string")
    return rules, skipped_df


def first_match(text, rules: list[SpamRule]) -> Column:
    """Struct (pattern_id, topic) of the first rule found in ``text``, or null."""
    text = col(text)
    result = None
    for start in range(0, len(rules), CHAIN):
        chain = None
        for rule in rules[start:start + CHAIN]:
            hit = F.struct(F.lit(rule.pattern_id).alias("pattern_id"), F.lit(rule.topic).cast("string").alias("topic"))
            cond = text.rlike(rule.pattern)
            chain = F.when(cond, hit) if chain is None else chain.when(cond, hit)
        result = chain if result is None else F.coalesce(result, chain)
    if result is None:
        return F.lit(None).cast("struct<pattern_id:int,topic:string>")
    return result


def gate_text(review) -> Column:
    """The text the rules see: tags removed and trimmed, only when the review has a tag."""
    r = col(review)
    return F.when(r.rlike(TAG_SPAN), jvm_trim(F.regexp_replace(r, TAG_SPAN, ""))).otherwise(r)


def spam_verdict(df: DataFrame, review: str, rules: list[SpamRule], max_units: int = 10_000,
                 script_first: str = "\\u4e00", script_last: str = "\\u9fbf") -> DataFrame:
    """Add ``verdict`` ('no_han', 'too_long', 'spam', 'clean'), ``pattern_id`` and ``topic``."""
    staged = with_columns_once(df, {"_text": gate_text(review),
                                    "_han": has_han(review, script_first, script_last)})
    staged = with_columns_once(staged, {"_long": utf16_length("_text") >= max_units})
    eligible = F.col("_han") & ~F.col("_long")
    staged = with_columns_once(staged, {"_hit": F.when(eligible, first_match("_text", rules))})
    verdict = (F.when(~F.col("_han"), "no_han")
               .when(F.col("_long"), "too_long")
               .when(F.col("_hit").isNotNull(), "spam")
               .otherwise("clean"))
    spam = F.col("verdict") == "spam"
    return (with_columns_once(staged, {"verdict": verdict})
            .withColumn("pattern_id", F.when(spam, F.col("_hit.pattern_id")))
            .withColumn("topic", F.when(spam, F.col("_hit.topic")))
            .drop("_text", "_hit", "_han", "_long"))
