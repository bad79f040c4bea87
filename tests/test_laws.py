"""Laws and error bounds for jobs without a single exact answer, plus a model of the spam gate."""

import math
import re
import warnings

import pytest
from pyspark.sql import functions as F
from rivulet.plans import behaviour, reviews
from rivulet.plans.outputs import publish_messages

from . import models as M
from .conftest import data_dir

FOLDER = data_dir("sf0.01")


def test_approx_item_daily_users_within_bounds(spark):
    exact = {(r.item, r.day): r.users for r in behaviour.item_daily_users(spark, FOLDER).collect()}
    approx = {(r.item, r.day): r.approx_users for r in behaviour.approx_item_daily_users(spark, FOLDER).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_approx_daily_active_users_within_two_percent(spark):
    ev = behaviour.events(spark, FOLDER, dedupe=False).withColumn("day", F.to_date("broker_ts"))
    exact = {r.day: r.n for r in ev.groupBy("day").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.day: r.approx_users for r in behaviour.approx_daily_active_users(spark, FOLDER).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - n) <= 0.02 * n for d, n in exact.items())


def test_behaviour_sample_laws(spark):
    feed = M.rows(FOLDER, "behaviour_feed")
    keys = {(r["partition_id"], r["offset_id"]) for r in feed}
    first = behaviour.behaviour_sample(spark, FOLDER).collect()
    again = behaviour.behaviour_sample(spark, FOLDER).collect()
    got = [(r.partition_id, r.offset_id) for r in first]
    assert len(got) == len(set(got)) and set(got) <= keys
    assert sorted(got) == sorted((r.partition_id, r.offset_id) for r in again)
    n, k = len(keys), len(got)
    assert abs(k - n / 2) <= 5 * math.sqrt(n) / 2 + 1
    per_part = {}
    for p, _ in keys:
        per_part[p] = per_part.get(p, 0) + 1
    kept = {}
    for p, _ in got:
        kept[p] = kept.get(p, 0) + 1
    for p, total in per_part.items():
        if n >= 10_000 and total >= 1000:
            assert 0.45 <= kept.get(p, 0) / total <= 0.55


def _spam_model(pattern_rows, review):
    macros = {(r["list_name"], r["name"]): r["pattern"] for r in pattern_rows if r["kind"] == "macro"}
    rules = []
    for r in sorted(pattern_rows, key=lambda r: r["pattern_id"]):
        if r["kind"] != "rule":
            continue
        refs = re.findall(r"<[A-Za-z_][A-Za-z0-9_]*>", r["pattern"])
        if any((r["list_name"], m) not in macros for m in refs):
            continue
        expanded = re.sub(r"<[A-Za-z_][A-Za-z0-9_]*>", lambda m: macros[(r["list_name"], m.group(0))], r["pattern"])
        try:
            with warnings.catch_warnings():
                warnings.simplefilter("ignore", FutureWarning)
                rules.append((r["pattern_id"], r["topic"], re.compile(expanded)))
        except re.error:
            continue
    if not re.search("[一-龿]", review):
        return "no_han", None
    text = review
    if re.search(r"<[^>]+>", review):
        text = M.jvm_trim(re.sub(r"<[^>]+>", "", review))
    if len(text.encode("utf-16-le")) // 2 >= 10_000:
        return "too_long", None
    for pid, _, rx in rules:
        if rx.search(text):
            return "spam", pid
    return "clean", None


def test_review_spam_gate_matches_model(spark):
    patterns = M.rows(FOLDER, "spam_patterns")
    expected = {}
    for r in M.distinct_records(M.rows(FOLDER, "review_feed")):
        try:
            obj = M.json.loads(r["msg_value"]) if r["msg_value"] is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("gameId"), str) and isinstance(obj.get("review"), str):
            expected[(r["partition_id"], r["offset_id"])] = _spam_model(patterns, obj["review"])
    got = {(r.partition_id, r.offset_id): (r.verdict, r.pattern_id) for r in reviews.review_spam_gate(spark, FOLDER).collect()}
    assert got == expected
    assert {v for v, _ in got.values()} >= {"clean", "spam", "no_han"}


def test_skipped_rules_are_reported(spark):
    skipped = {(r.pattern_id, r.reason) for r in reviews.skipped_spam_rules(spark, FOLDER).collect()}
    reasons = {reason for _, reason in skipped}
    assert reasons == {"unknown_macro", "bad_syntax"}


def test_quarantine_shares_are_fractions(spark):
    rows = reviews.quarantine_by_topic_day(spark, FOLDER).collect()
    assert rows
    per = {}
    for r in rows:
        assert 0 < r.share <= 1 and r.rejected <= r.reviews
        per[(r.day, r.game_id)] = per.get((r.day, r.game_id), 0) + r.rejected
    totals = {(r.day, r.game_id): r.reviews for r in rows}
    assert all(per[k] <= totals[k] for k in per)


def test_review_monitor_alarms_fire_at_threshold(spark):
    rows = reviews.review_monitor(spark, FOLDER).collect()
    rules = M.active_keywords(M.rows(FOLDER, "alarm_rules"))
    for r in rows:
        rule, kws = rules[r.rule_id]
        assert r.score >= rule["threshold"] and r.has_sent == 0 and r.is_problem == -1
        counts = dict(part.split(":") for part in r.words_freq.split(" ") if part)
        assert sorted(counts) == kws


def test_rule_reload_counts_never_exceed_current_counts(spark):
    reload_rows = {(r.rule_id, r.keyword): r.hits for r in reviews.rule_reload(spark, FOLDER).collect()}
    current = {(r.rule_id, r.keyword): r.hits for r in reviews.rule_keyword_counts(spark, FOLDER).collect()}
    assert set(reload_rows) == set(current)
    assert all(reload_rows[k] <= current[k] for k in current)


def test_page_reviews_become_keyed_messages(spark, scratch_dir):
    pages = [(1, 7, 200, '<div class="item-text-body"><p> Very &amp; good <p>Bad'), (2, 8, 404, '<div class="item-text-body"><p>x'), (3, 8, 200, None)]
    spark.createDataFrame(pages, "page_id long, game_id int, http_status int, html string").write.parquet(f"{scratch_dir}/review_pages.parquet")
    found = reviews.review_page_reviews(spark, scratch_dir)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 7, "Very & good", '{"gameId":"7","review":"Very & good"}'), (1, 2, 7, "Bad", '{"gameId":"7","review":"Bad"}')]
    publish_messages(found, "game_reviews", path=f"{scratch_dir}/topic")
    sent = spark.read.parquet(f"{scratch_dir}/topic").collect()
    assert sorted((r.topic, r.key, r.value) for r in sent) == sorted(("game_reviews", "7", r.message) for r in found.collect())
    assert reviews.unreadable_pages(spark, scratch_dir).count() == 0
