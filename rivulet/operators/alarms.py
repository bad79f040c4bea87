"""Keyword alarm rules: active keywords, n-gram hits, scores and threshold alarms.

A review hits a keyword when the keyword equals 1 to 4 adjacent tokens joined with no separator
(not a substring test). Hits are found by building each review's distinct n-grams once and
equi-joining them with the (small) keyword table on (game_id, keyword), instead of looping over
rules x keywords x n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.arrow_rows import in_batches, rows_of
from rivulet.functions.text import col, nonempty_split
from rivulet.operators.relational import saved

RULE_FIELDS = ("rule_name", "game_id", "game_name", "threshold", "words", "rule_type", "state", "updated_at")


def current_rules(rules: DataFrame) -> DataFrame:
    """Each rule_id's row with the highest revision (rows equal in (rule_id, revision) are copies)."""
    present = [c for c in RULE_FIELDS if c in rules.columns]
    latest = rules.groupBy("rule_id").agg(F.max(F.struct("revision", *present)).alias("_r"))
    return latest.select("rule_id", F.col("_r.revision").alias("revision"), *[F.col(f"_r.{c}").alias(c) for c in present])


def active_rules(rules: DataFrame) -> DataFrame:
    """Current revisions with state 0 and a positive threshold (0 or below would always fire)."""
    return current_rules(rules).filter((F.col("state") == 0) & (F.col("threshold") > 0))


def keyword_list(words) -> Column:
    """Distinct non-empty keywords of a space-separated rule, case kept."""
    return F.array_distinct(nonempty_split(col(words), " "))


def rule_keywords(rules: DataFrame) -> DataFrame:
    """One row per (rule_id, keyword) of the active rules."""
    act = active_rules(rules)
    return act.select("rule_id", F.explode(keyword_list("words")).alias("keyword"),
                      "game_id", "rule_name", "rule_type", "threshold")


def ngram_list(tokens, max_n: int = 4) -> Column:
    """Concatenations of 1 to ``max_n`` adjacent tokens, repeats kept (one array per length, joined)."""
    t = col(tokens)
    n = F.size(t)
    parts = [t]

    def gram_of(k):
        return lambda i: F.concat(*[F.get(t, i + j) for j in range(k)])

    for k in range(2, max_n + 1):
        parts.append(F.when(n >= k, F.transform(F.sequence(F.lit(0), n - k), gram_of(k)))
                     .otherwise(F.array().cast("array<string>")))
    return F.when(n > 0, F.concat(*parts)).otherwise(F.array().cast("array<string>"))


def ngrams(tokens, max_n: int = 4) -> Column:
    """Distinct concatenations of 1 to ``max_n`` adjacent tokens."""
    return F.array_distinct(ngram_list(tokens, max_n))


def keyword_hits(reviews: DataFrame, keywords: DataFrame, tokens: str = "tokens", max_n: int = 4,
                 keep=()) -> DataFrame:
    """One row per (review, rule_id, keyword) hit. ``reviews`` needs game_id and a token array.

    N-grams that equal no keyword at all are dropped before exploding (a hashed IN test; the rules
    are a small lookup), so only candidate hits reach the join, which matches them per game.
    """
    grams = ngram_list(tokens, max_n)
    listed = [r.keyword for r in keywords.select("keyword").distinct().collect()]
    grams = F.filter(grams, lambda g: g.isin(listed)) if listed else F.array().cast("array<string>")
    exploded = reviews.select(*keep, "game_id", F.explode(F.array_distinct(grams)).alias("keyword"))
    return exploded.join(keywords.select("game_id", "rule_id", "keyword"), ["game_id", "keyword"])


def hit_counts(reviews: DataFrame, keywords: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Per active (game_id, rule_id, keyword), the number of that game's reviews hitting it (0 if none)."""
    counts = keyword_hits(reviews, keywords, tokens).groupBy("rule_id", "keyword").agg(F.count("*").alias("hits"))
    return (keywords.select("game_id", "rule_id", "keyword").join(counts, ["rule_id", "keyword"], "left")
            .select("game_id", "rule_id", "keyword", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def score_expr(rule_type, total, n_keywords) -> Column:
    """Mean over all keywords for rule type 0, else the sum."""
    return F.when(col(rule_type) == 0, col(total) / col(n_keywords)).otherwise(col(total).cast("double"))


def rule_scores(counts: DataFrame, keywords: DataFrame) -> DataFrame:
    """One row per active rule: score and whether it reaches the threshold."""
    meta = keywords.groupBy("rule_id").agg(F.first("game_id").alias("game_id"), F.first("rule_type").alias("rule_type"),
                                           F.first("threshold").alias("threshold"))
    agg = counts.groupBy("rule_id").agg(F.sum("hits").alias("_total"), F.count("*").alias("_n"))
    out = meta.join(agg, "rule_id").withColumn("score", score_expr("rule_type", "_total", "_n"))
    return out.select("rule_id", "game_id", "rule_type", "threshold", "score",
                      (F.col("score") >= F.col("threshold")).alias("fires"))


def rule_limits(keywords: DataFrame) -> DataFrame:
    """Per rule: game_id, rule_type, threshold, its sorted keywords and ``limit``, the sum of hits at which it fires."""
    rules = keywords.groupBy("rule_id").agg(
        F.first("game_id").alias("game_id"), F.first("rule_type").alias("rule_type"), F.first("threshold").alias("threshold"),
        F.array_sort(F.collect_set("keyword")).alias("keywords"))
    return rules.withColumn("limit", F.col("threshold").cast("long") * hits_per_point())


def hits_per_point() -> Column:
    """How many hits raise the score of a rule (``rule_type``, ``keywords``) by one: a mean over k keywords needs k."""
    return F.when(F.col("rule_type") == 0, F.size("keywords")).otherwise(1)


def _in_order(totals: DataFrame, columns: list[str]) -> DataFrame:
    """``totals`` with each rule's batches together and in order."""
    return totals.repartition("rule_id").sortWithinPartitions("rule_id", "batch_start").select("rule_id", "batch_start", "hits", *columns)


def alarm_spans(totals: DataFrame) -> DataFrame:
    """Which span between two alarms each batch belongs to.

    ``totals`` has one row per rule and batch with hits: ``rule_id, batch_start, hits, limit``. The result has
    ``rule_id, batch_start, span, total``. Spans are numbered from 0, and ``total`` is set for the batch that
    ends one with an alarm. An alarm drops what exceeds the limit, so batches are added up in order; they
    stream through a task that remembers one sum.
    """
    layout = "rule_id int, batch_start timestamp, span bigint, total bigint"
    schema = pa.schema([("rule_id", pa.int32()), ("batch_start", pa.timestamp("us", "UTC")), ("span", pa.int64()), ("total", pa.int64())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans() -> Iterator[tuple]:
            for rule_id, rows in groupby(rows_of(batches), itemgetter(0)):
                total = span = 0
                for _, start, hits, limit in rows:
                    total += hits
                    fires = total >= limit
                    yield rule_id, start, span, total if fires else None
                    if fires:
                        total, span = 0, span + 1
        return in_batches(spans(), schema)

    return _in_order(totals, ["limit"]).mapInArrow(add_up, layout)


def alarm_counts(totals: DataFrame) -> DataFrame:
    """How often each rule would fire at each of its ``limits`` (an array): ``rule_id, alarms``, an array alike.

    ``totals`` has one row per rule and batch: ``rule_id, batch_start, hits, limits``.
    """
    schema = pa.schema([("rule_id", pa.int32()), ("alarms", pa.list_(pa.int64()))])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> Iterator[tuple]:
            for rule_id, rows in groupby(rows_of(batches), itemgetter(0)):
                alarms = None
                for _, _, hits, limits in rows:
                    if alarms is None:
                        limits_of_rule = np.array(limits)
                        totals_of_rule, alarms = np.zeros((2, len(limits)), np.int64)
                    totals_of_rule += hits
                    fires = totals_of_rule >= limits_of_rule
                    alarms += fires
                    totals_of_rule[fires] = 0
                yield rule_id, alarms.tolist()
        return in_batches(counts(), schema)

    return _in_order(totals, ["limits"]).mapInArrow(add_up, "rule_id int, alarms array<bigint>")


def _span_counts(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Hits per rule and span: ``rule_id, span, alarm`` (null if the span is still open) and ``counts`` by keyword.

    ``hits`` has ``rule_id, batch_start, keyword, hits`` and is used twice.
    """
    totals = hits.groupBy("rule_id", "batch_start").agg(F.sum("hits").alias("hits"))
    spans = alarm_spans(totals.join(rules.select("rule_id", "limit"), "rule_id"))
    # The batch that ends a span has its alarm; the hits after the last alarm belong to none yet.
    counted = hits.join(spans, ["rule_id", "batch_start"]).groupBy("rule_id", "span", "keyword").agg(
        F.sum("hits").alias("hits"), F.max(F.when(F.col("total").isNotNull(), F.struct("batch_start", "total"))).alias("alarm"))
    return counted.groupBy("rule_id", "span").agg(
        F.max("alarm").alias("alarm"), F.map_from_entries(F.collect_list(F.struct("keyword", "hits"))).alias("counts"))


def _alarm_rows(span_counts: DataFrame, rules: DataFrame) -> DataFrame:
    fired = span_counts.where("alarm IS NOT NULL").select("rule_id", "alarm.*", "counts").join(rules, "rule_id")
    score = F.when(F.col("rule_type") == 0, F.col("total") / F.size("keywords")).otherwise(F.col("total").cast("double"))
    freq = F.array_join(F.transform("keywords", lambda k: F.concat(
        k, F.lit(":"), F.coalesce(F.try_element_at("counts", k), F.lit(0)).cast("string"), F.lit(" "))), "")
    return fired.select("batch_start", "game_id", "rule_id", score.alias("score"),
                        freq.alias("words_freq"), F.lit(0).alias("has_sent"), F.lit(-1).alias("is_problem"))


def threshold_alarms(batch_hits: DataFrame, keywords: DataFrame) -> DataFrame:
    """Alarm rows from per-batch keyword hits (batch_start, rule_id, keyword, hits).

    Counts carry across batches; after each batch a rule whose score reaches its threshold fires
    and all its counts reset (overshoot is dropped). Only one total per rule and batch is added up in
    order; the counts of single keywords are then summed between alarms by ordinary aggregation.
    """
    rules = rule_limits(keywords)
    # Saved, as the reviews would otherwise be read and tokenised for each use.
    hits = saved(batch_hits.join(keywords.select("rule_id", "keyword").distinct(), ["rule_id", "keyword"], "left_semi")
                 .groupBy("rule_id", "batch_start", "keyword").agg(F.sum("hits").alias("hits")))
    return _alarm_rows(_span_counts(hits, rules), rules)


def carried_alarms(batch_hits: DataFrame, keywords: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alarm rows of new hits on top of the counts ``carried`` from before, and the counts to carry on.

    Counts have ``game_id, rule_id, keyword, count``. One of a keyword that its rule has no longer, or for another
    game, is dropped. Carried counts go with the first new hits of their rule.
    """
    rules = rule_limits(keywords)
    live = keywords.select("game_id", "rule_id", "keyword").distinct()
    new = saved(batch_hits.join(live, ["rule_id", "keyword"], "left_semi")
                .groupBy("rule_id", "batch_start", "keyword").agg(F.sum("hits").alias("hits")))
    first = new.groupBy("rule_id").agg(F.min("batch_start").alias("batch_start"))
    old = saved(carried.join(live, ["game_id", "rule_id", "keyword"], "left_semi").join(first, "rule_id", "left"))
    joined = old.where("batch_start IS NOT NULL").select("rule_id", "batch_start", "keyword", F.col("count").alias("hits"))
    spans = saved(_span_counts(new.unionByName(joined), rules))
    still = spans.where("alarm IS NULL").select("rule_id", F.explode("counts").alias("keyword", "count")).join(live, ["rule_id", "keyword"])
    idle = old.where("batch_start IS NULL")
    columns = ["game_id", "rule_id", "keyword", "count"]
    return _alarm_rows(spans, rules), still.select(*columns).unionByName(idle.select(*columns))


def alarm_evidence(hits: DataFrame, keywords: DataFrame) -> DataFrame:
    """The records behind each alarm: ``rule_id, batch_start`` of the alarm, the record's key and its keywords.

    ``hits`` has one row per record, rule and keyword: ``partition_id, offset_id, batch_start, rule_id, keyword``.
    """
    hits = saved(hits.select("partition_id", "offset_id", "batch_start", "rule_id", "keyword"))
    totals = hits.groupBy("rule_id", "batch_start").agg(F.count("*").alias("hits"))
    spans = saved(alarm_spans(totals.join(rule_limits(keywords).select("rule_id", "limit"), "rule_id")))
    fired = spans.where("total IS NOT NULL").select("rule_id", "span", F.col("batch_start").alias("alarm_at"))
    counted = spans.join(fired, ["rule_id", "span"]).select("rule_id", "batch_start", "alarm_at")
    return hits.join(counted, ["rule_id", "batch_start"]).groupBy("rule_id", "alarm_at", "partition_id", "offset_id").agg(
        F.array_sort(F.collect_set("keyword")).alias("keywords")).withColumnRenamed("alarm_at", "batch_start")


def lowest_thresholds(batch_hits: DataFrame, keywords: DataFrame, most_alarms: int, tries: int = 64) -> DataFrame:
    """Per rule, how often it fires, and the lowest whole threshold at which it fires at most ``most_alarms`` times.

    ``batch_hits`` has ``batch_start, rule_id, hits``. The result has ``rule_id, game_id, threshold, alarms, advised,
    advised_alarms``. A higher threshold never gives more alarms, so each pass over the hits tries ``tries``
    thresholds per rule, and the next one looks between the last two that differ.
    """
    rules = rule_limits(keywords).withColumn("_point", hits_per_point())
    totals = saved(batch_hits.groupBy("rule_id", "batch_start").agg(F.sum("hits").alias("hits")))
    # Above all hits together, no rule fires.
    known = rules.join(totals.groupBy("rule_id").agg(F.sum("hits").alias("_all")), "rule_id", "left").select(
        *rules.columns, F.lit(0).cast("long").alias("_low"), (F.coalesce("_all", F.lit(0)) + 1).alias("advised"),
        F.lit(0).cast("long").alias("advised_alarms"), F.lit(0).cast("long").alias("alarms"))
    while True:
        width = F.col("advised") - F.col("_low")
        tried = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(tries)), lambda i: F.col("_low") + F.ceil(width * i / tries)))
        asked = known.withColumn("_tried", tried)
        limits = F.transform(F.concat(F.array(F.col("threshold").cast("long")), "_tried"), lambda t: t * F.col("_point"))
        found = alarm_counts(totals.join(asked.select("rule_id", limits.alias("limits")), "rule_id"))
        answers = asked.join(found.withColumnRenamed("alarms", "_found"), "rule_id", "left").withColumn("_tries", F.zip_with(
            "_tried", F.slice(F.coalesce("_found", F.array_repeat(F.lit(0).cast("long"), F.size("_tried") + 1)), F.lit(2), F.size("_tried")),
            lambda t, n: F.struct(t.alias("at"), n.alias("alarms"))))
        good = F.array_min(F.filter("_tries", lambda t: t["alarms"] <= most_alarms))
        too_low = F.array_max(F.filter("_tries", lambda t: t["alarms"] > most_alarms))
        known = saved(answers.select(
            *rules.columns, F.coalesce(too_low["at"], F.col("_low")).alias("_low"), good["at"].alias("advised"),
            good["alarms"].alias("advised_alarms"), F.coalesce(F.get("_found", F.lit(0)), F.lit(0)).alias("alarms")))
        if known.where("advised - _low > 1").isEmpty():
            return known.select("rule_id", "game_id", "threshold", "alarms", "advised", "advised_alarms")
