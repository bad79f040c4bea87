"""Jobs of the game-review monitor.

Raw review messages are validated, kept for monitored games, screened by the spam gate,
segmented with the user dictionary, matched against keyword alarm rules and turned into
threshold alarms. Lookups (games, rules, spam patterns, dictionary) are small fixed tables;
joins against them are left to Spark's size-checked broadcast, and the two that are compiled
into expressions (dictionary, spam rules) are collected with an explicit size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.records import validate_reviews
from rivulet.functions.segment import add_tokens
from rivulet.functions.text import is_int32_digits, strip_blocks_and_tags
from rivulet.functions.timefmt import floor_to_seconds, utc_date
from rivulet.operators import alarms
from rivulet.operators.html import PARAGRAPH_SCHEMA, page_paragraphs
from rivulet.operators.spam import expand_rules, spam_verdict
from rivulet.sources.feeds import distinct_records
from rivulet.sources.tables import read_feed, read_table

FEED = "review_feed"
ALARM_BATCH_SECONDS = 3
RULE_CHECK_SECONDS = 1800
KEY = ["partition_id", "offset_id"]


def review_records(spark: SparkSession, base: str) -> DataFrame:
    return distinct_records(read_feed(spark, base, FEED))


def validated(spark: SparkSession, base: str) -> DataFrame:
    """Distinct review records with status, game_id and review."""
    return validate_reviews(review_records(spark, base))


def accepted(spark: SparkSession, base: str) -> DataFrame:
    return validated(spark, base).filter(F.col("status") == "ok")


def monitored_games(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "games").filter(F.col("monitored")).select("game_id", "game_name")


def monitored_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Accepted reviews of monitored games."""
    return accepted(spark, base).join(monitored_games(spark, base).select("game_id"), "game_id", "left_semi")


def tokenised(reviews: DataFrame, spark: SparkSession, base: str, text: str = "review",
              out: str = "tokens") -> DataFrame:
    """Add the dictionary tokens of ``text`` (tabs count as spaces)."""
    dict_df = read_table(spark, base, "dict_words")
    staged = reviews.withColumn("_seg_text", F.regexp_replace(F.col(text), "\t", " "))
    return add_tokens(staged, "_seg_text", out, dict_df).drop("_seg_text")


def keywords(spark: SparkSession, base: str) -> DataFrame:
    return alarms.rule_keywords(read_table(spark, base, "alarm_rules"))


# --- validation ---------------------------------------------------------------------------

def review_validate(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct review record: status, and parsed game_id and review when accepted."""
    return validated(spark, base).select("partition_id", "offset_id", "status", "game_id", "review")


def review_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine rows: rejected records with their status and arrival time."""
    return (validated(spark, base).filter(F.col("status") != "ok")
            .select("topic", "partition_id", "offset_id", "msg_key", "msg_value", "broker_ts", "status"))


def reviews_per_game(spark: SparkSession, base: str) -> DataFrame:
    return accepted(spark, base).groupBy("game_id").agg(F.count("*").alias("reviews"))


def hourly_reviews_by_game(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted(spark, base).withColumn("hour", floor_to_seconds("broker_ts", 3600))
    return acc.groupBy("game_id", "hour").agg(F.count("*").alias("reviews"))


def top_k_longest_reviews(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` longest accepted reviews (code points), ties by partition then offset.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k (TakeOrderedAndProject), not a sort.
    """
    acc = accepted(spark, base).select("partition_id", "offset_id", "game_id", F.length("review").alias("length"))
    order = [F.desc("length"), F.asc("partition_id"), F.asc("offset_id")]
    top = acc.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rnk"),
                      "partition_id", "offset_id", "game_id", "length")


def review_intake_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Records read, distinct records, accepted, rejected and accepted characters, in one pass.

    Validation runs where the records are read; only (key, copies, accepted, length) is shuffled.
    """
    v = validate_reviews(read_feed(spark, base, FEED))
    ok = F.col("status") == "ok"
    per_record = v.groupBy(*KEY).agg(
        F.count("*").alias("copies"),
        F.max(ok.cast("int")).alias("ok"),
        F.max(F.when(ok, F.length("review"))).alias("chars"))
    return per_record.agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count("*").cast("bigint").alias("distinct_records"),
        F.sum("ok").cast("bigint").alias("accepted"),
        (F.count("*") - F.sum("ok")).cast("bigint").alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("ok") == 1, F.col("chars"))), F.lit(0)).cast("bigint").alias("accepted_chars"))


def game_review_page_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per game with reviews or stored pages: review and page counts (null when none)."""
    reviews = reviews_per_game(spark, base)
    pages = read_table(spark, base, "review_pages").groupBy("game_id").agg(F.count("*").alias("pages"))
    return reviews.join(pages, "game_id", "full").select("game_id", "reviews", "pages")


# --- spam gate ------------------------------------------------------------------------------

def gated(spark: SparkSession, base: str) -> DataFrame:
    """Review messages (string gameId and review) with the spam gate's verdict."""
    rules, _ = expand_rules(spark, read_table(spark, base, "spam_patterns"))
    msgs = validated(spark, base).filter(F.col("is_message"))
    return spam_verdict(msgs, "raw_review", rules)


def review_spam_gate(spark: SparkSession, base: str) -> DataFrame:
    """Per review message: verdict ('no_han', 'too_long', 'spam', 'clean') and first matching rule."""
    return gated(spark, base).select("partition_id", "offset_id", "verdict", "pattern_id", "topic")


def skipped_spam_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rules left out of the gate: unknown macros or patterns that do not compile."""
    _, skipped = expand_rules(spark, read_table(spark, base, "spam_patterns"))
    return skipped


def quarantine_by_topic_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and game: share of its review records rejected for each reason.

    Reasons are the validation status ('invalid:<status>'), the script and length gate
    ('gate:no_han', 'gate:too_long') and each spam topic ('spam:<topic>'). The game is the parsed
    gameId, else the message key when it is a game id, else null. ``reviews`` counts all of that game's
    distinct records that day.
    """
    rules, _ = expand_rules(spark, read_table(spark, base, "spam_patterns"))
    v = validated(spark, base)
    g = spam_verdict(v, "raw_review", rules)
    key_game = F.when(is_int32_digits("msg_key"), F.col("msg_key").try_cast("int"))
    gid = F.coalesce(F.col("game_id"), key_game)
    reason = (F.when(F.col("status") != "ok", F.concat(F.lit("invalid:"), F.col("status")))
              .when(F.col("verdict").isin("no_han", "too_long"), F.concat(F.lit("gate:"), F.col("verdict")))
              .when(F.col("verdict") == "spam", F.concat(F.lit("spam:"), F.coalesce("topic", F.lit("?")))))
    staged = g.select(utc_date("broker_ts").alias("day"), gid.alias("game_id"), reason.alias("reason"))
    counts = staged.groupBy("day", "game_id", "reason").agg(F.count("*").alias("rejected"))
    out = counts.withColumn("reviews", F.sum("rejected").over(Window.partitionBy("day", "game_id")))
    return out.filter(F.col("reason").isNotNull()).select("day", "game_id", "reason", "rejected", "reviews",
                      (F.col("rejected") / F.col("reviews")).alias("share"))


# --- tokenised messages ---------------------------------------------------------------------

def tokenised_review_messages(spark: SparkSession, base: str) -> DataFrame:
    """Accepted reviews of monitored games with their tokens and a keyed JSON message."""
    acc = accepted(spark, base).join(monitored_games(spark, base), "game_id")
    tok = tokenised(acc, spark, base)
    seg = F.array_join("tokens", "\t")
    message = F.to_json(F.struct(F.col("game_id").alias("gameId"), F.col("review").alias("review"),
                                 seg.alias("reviewSeg"), F.col("game_name").alias("gameName")),
                        {"ignoreNullFields": "false"})
    return tok.select("partition_id", "offset_id", "game_id", "game_name", "review",
                      seg.alias("review_seg"), message.alias("message"))


def tokenised_review_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records dropped before tokenising, with the reason (validation status or 'unmonitored_game')."""
    v = validated(spark, base)
    games = monitored_games(spark, base).select("game_id", F.lit(True).alias("_monitored"))
    j = v.join(games, "game_id", "left")
    reason = F.when(F.col("status") != "ok", F.col("status")).when(F.col("_monitored").isNull(), "unmonitored_game")
    return j.select("partition_id", "offset_id", "broker_ts", reason.alias("reason")).filter(F.col("reason").isNotNull())


# --- rules ----------------------------------------------------------------------------------

def active_rule_keywords(spark: SparkSession, base: str) -> DataFrame:
    return keywords(spark, base).select("rule_id", "keyword", "game_id", "rule_name", "rule_type", "threshold")


def games_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every game with its number of active rules (current revision in state 0), 0 when none."""
    current = alarms.current_rules(read_table(spark, base, "alarm_rules")).filter(F.col("state") == 0)
    per_game = current.groupBy("game_id").agg(F.count_distinct("rule_id").alias("active_rules"))
    games = read_table(spark, base, "games")
    return (games.join(per_game, "game_id", "left")
            .select("game_id", "game_name", "monitored", F.coalesce("active_rules", F.lit(0)).cast("bigint").alias("active_rules")))


def rules_with_games(spark: SparkSession, base: str) -> DataFrame:
    """Each rule's current revision with its game's stored name and flag (null for unknown games)."""
    current = alarms.current_rules(read_table(spark, base, "alarm_rules"))
    games = read_table(spark, base, "games").select("game_id", "game_name", "monitored")
    return (current.select("rule_id", "revision", "game_id", F.col("game_name").alias("rule_game_name"))
            .join(games, "game_id", "left")
            .select("rule_id", "revision", "game_id", "rule_game_name", "game_name", "monitored"))


def _hit_reviews(spark: SparkSession, base: str) -> DataFrame:
    return tokenised(monitored_reviews(spark, base), spark, base)


def rule_keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per active (game, rule, keyword): reviews of the game containing the keyword as adjacent tokens."""
    return alarms.hit_counts(_hit_reviews(spark, base), keywords(spark, base))


def rule_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per active rule: mean (type 0) or sum of keyword hits, and whether it reaches the threshold."""
    kw = keywords(spark, base)
    return alarms.rule_scores(alarms.hit_counts(_hit_reviews(spark, base), kw), kw)


def _batch_hits(reviews: DataFrame, kw: DataFrame, batch_seconds: int) -> DataFrame:
    staged = reviews.withColumn("batch_start", floor_to_seconds("broker_ts", batch_seconds))
    hits = alarms.keyword_hits(staged, kw, keep=("batch_start",))
    return hits.groupBy("rule_id", "batch_start", "keyword").agg(F.count("*").alias("hits"))


def threshold_alarms(spark: SparkSession, base: str, batch_seconds: int = ALARM_BATCH_SECONDS) -> DataFrame:
    """Alarm rows raised over 3-second batches; an alarm resets the rule's counts."""
    kw = keywords(spark, base)
    return alarms.threshold_alarms(_batch_hits(_hit_reviews(spark, base), kw, batch_seconds), kw)


def alarm_evidence(spark: SparkSession, base: str, batch_seconds: int = ALARM_BATCH_SECONDS) -> DataFrame:
    """For every alarm, the reviews whose hits raised it, with the keywords they hit."""
    kw = keywords(spark, base)
    reviews = _hit_reviews(spark, base).withColumn("batch_start", floor_to_seconds("broker_ts", batch_seconds))
    found = alarms.alarm_evidence(alarms.keyword_hits(reviews, kw, keep=(*KEY, "batch_start")), kw)
    texts = monitored_reviews(spark, base).select(*KEY, "game_id", "review")
    return found.join(texts, KEY).select("rule_id", "batch_start", *KEY, "game_id", "review", "keywords")


def alarm_threshold_advice(spark: SparkSession, base: str, most_alarms: int = 4,
                           batch_seconds: int = ALARM_BATCH_SECONDS) -> DataFrame:
    """Per rule: how often it fires, and the lowest threshold at which it would fire at most ``most_alarms`` times."""
    kw = keywords(spark, base)
    return alarms.lowest_thresholds(_batch_hits(_hit_reviews(spark, base), kw, batch_seconds), kw, most_alarms)


def game_distinctive_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Per monitored game, the ``k`` dictionary words that its reviews contain more often than all reviews do.

    The score weighs how many reviews contain a word with the log of how much more common it is here.
    """
    reviews = add_tokens(monitored_reviews(spark, base), "review", "_words", read_table(spark, base, "dict_words"), dictionary_only=True)
    words = reviews.select("game_id", F.explode(F.array_distinct("_words")).alias("word"))
    counts = words.groupBy("game_id", "word").agg(F.count("*").alias("reviews"))
    sizes = monitored_reviews(spark, base).groupBy("game_id").agg(F.count("*").alias("_game"))
    shares = counts.groupBy("word").agg(F.sum("reviews").alias("_word"))
    here = F.col("reviews") / F.col("_game")
    anywhere = F.col("_word") / sizes.agg(F.sum("_game")).scalar()
    scored = counts.join(sizes, "game_id").join(shares, "word").where(here > anywhere).withColumn(
        "score", F.round(F.col("reviews") * F.log(here / anywhere), 6))
    w = Window.partitionBy("game_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k).select("game_id", "rnk", "word", "reviews", "score")


def review_monitor(spark: SparkSession, base: str, batch_seconds: int = ALARM_BATCH_SECONDS) -> DataFrame:
    """The whole monitor: validate, keep monitored games, drop gated and spam reviews, tokenise,
    count rule keywords per batch and emit alarm-table rows."""
    rules, _ = expand_rules(spark, read_table(spark, base, "spam_patterns"))
    reviews = spam_verdict(monitored_reviews(spark, base), "review", rules).filter(F.col("verdict") == "clean")
    kw = keywords(spark, base)
    fired = alarms.threshold_alarms(_batch_hits(tokenised(reviews, spark, base), kw, batch_seconds), kw)
    return alarm_table_rows(fired, alarms.active_rules(read_table(spark, base, "alarm_rules")), read_table(spark, base, "games"))


def alarm_table_rows(fired: DataFrame, rules: DataFrame, games: DataFrame) -> DataFrame:
    """Alarms with the names of their rule and game, in the layout of the alarm table."""
    return (fired.join(rules.select("rule_id", "rule_name", "words"), "rule_id")
            .join(games.select("game_id", "game_name"), "game_id", "left")
            .select("batch_start", "game_id", "game_name", "words", "words_freq", "rule_id", "rule_name",
                    "score", "has_sent", "is_problem"))


def rule_reload(spark: SparkSession, base: str, check_seconds: int = RULE_CHECK_SECONDS) -> DataFrame:
    """Keyword counters after rules reload mid-stream.

    Rules are re-read at every multiple of ``check_seconds``; a revision takes effect at the first
    check at or after it was saved. A (game, rule, keyword) counter that survives a reload keeps its
    count, a new one starts at 0 and a removed one is dropped. The result is each counter live after
    the last reload, with the time it became live and the reviews counted since then.
    """
    rules = read_table(spark, base, "alarm_rules")
    step = int(check_seconds) * 1_000_000
    m = F.unix_micros("updated_at")
    eff = F.timestamp_micros(m + F.pmod(F.lit(step) - F.pmod(m, F.lit(step)), F.lit(step)))
    staged = rules.withColumn("eff", eff)
    fields = ["revision", "game_id", "threshold", "words", "state"]
    w = Window.partitionBy("rule_id").orderBy("eff").rowsBetween(Window.unboundedPreceding, 0)
    versions = (staged.select("rule_id", "eff", F.max(F.struct(*fields)).over(w).alias("cur"))
                .groupBy("rule_id", "eff").agg(F.max("cur").alias("cur")))
    versions = versions.withColumn("idx", F.dense_rank().over(Window.partitionBy("rule_id").orderBy("eff")))
    last = versions.groupBy("rule_id").agg(F.max("idx").alias("last_idx"))
    live = versions.filter((F.col("cur.state") == 0) & (F.col("cur.threshold") > 0))
    triples = live.select("rule_id", "eff", "idx", F.col("cur.game_id").alias("game_id"),
                          F.explode(alarms.keyword_list("cur.words")).alias("keyword"))
    wr = Window.partitionBy("rule_id", "game_id", "keyword").orderBy(F.desc("idx"))
    runs = triples.join(last, "rule_id").withColumn("_rn", F.row_number().over(wr))
    trailing = runs.filter(F.col("idx") + F.col("_rn") - 1 == F.col("last_idx"))
    since = trailing.groupBy("rule_id", "game_id", "keyword").agg(F.min("eff").alias("active_since"))
    reviews = _hit_reviews(spark, base)
    hits = alarms.keyword_hits(reviews, since, keep=("broker_ts",))
    counted = (hits.join(since.select("rule_id", "keyword", "active_since"), ["rule_id", "keyword"])
               .filter(F.col("broker_ts") >= F.col("active_since"))
               .groupBy("rule_id", "keyword").agg(F.count("*").alias("hits")))
    return (since.join(counted, ["rule_id", "keyword"], "left")
            .select("game_id", "rule_id", "keyword", "active_since",
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


# --- stored pages ---------------------------------------------------------------------------

def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages with script and style blocks and all tags removed, trimmed; entities kept."""
    pages = read_table(spark, base, "review_pages")
    return pages.select("page_id", strip_blocks_and_tags("html").alias("text"))


def _page_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    pages = (read_table(spark, base, "review_pages")
             .filter((F.col("http_status") == 200) & F.col("html").isNotNull())
             .select("page_id", "game_id", "html"))
    return pages.mapInPandas(page_paragraphs, PARAGRAPH_SCHEMA)


def review_page_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Review paragraphs of fetched pages as review messages with string gameId and review.

    ``rivulet.plans.outputs.publish_messages`` sends them to the raw review topic, keyed by game.
    """
    message = F.to_json(F.struct(F.col("game_id").cast("string").alias("gameId"), F.col("review").alias("review")))
    paras = _page_paragraphs(spark, base).where("position IS NOT NULL")
    return paras.select("page_id", "position", "game_id", "review", message.alias("message"))


def unreadable_pages(spark: SparkSession, base: str) -> DataFrame:
    """Fetched pages whose markup can't be read: page_id and game_id."""
    return _page_paragraphs(spark, base).where("position IS NULL").select("page_id", "game_id")
