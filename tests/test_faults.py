"""Odd inputs that once gave wrong rows or stopped a job. All rows are made up for the tests."""

from datetime import datetime

import pytest

from rivulet.functions.records import validate_reviews
from rivulet.operators.spam import expand_rules
from rivulet.plans import behaviour, cells, reviews
from rivulet.streaming.sinks import read_or_empty

FEED = "topic string, partition_id int, offset_id bigint, msg_key string, msg_value string, broker_ts timestamp"
WHEN = datetime(2024, 3, 5, 12)


def write_feed(spark, folder, name, values, key=None):
    rows = [("t", 0, i, key, v, WHEN) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{folder}/{name}.parquet")


def test_text_after_a_json_value_is_not_json(spark):
    good = '{"gameId":"7","review":"ok"}'
    cases = {good: "ok", f" {good}\n": "ok", good + ' {"a":1}': "bad_json", good + "}": "bad_json",
             good + ",1": "bad_json", good + '],["~end~"': "bad_json", "123 abc": "bad_json", "[1] [2]": "bad_json",
             "[1]": "not_object", "12": "not_object", "": "bad_json", "null": "not_object"}
    df = spark.createDataFrame([(v,) for v in cases], "msg_value string")
    assert {r.msg_value: r.status for r in validate_reviews(df).collect()} == cases


def test_extreme_event_times_keep_their_events(spark, scratch_dir):
    far = 2**63
    write_feed(spark, scratch_dir, "behaviour_feed", [f"{-far}\tu\t1", f"{far - 1}\tu\t2", "0\tu\t3", "-1\tu\t4"])
    days = {tuple(r["items"]): str(r.day) for r in behaviour.user_daily_items(spark, scratch_dir).collect()}
    assert days == {(1, 2): "None", (3,): "1970-01-01", (4,): "1969-12-31"}
    assert [r.time_text is None for r in behaviour.event_time_buckets(spark, scratch_dir).orderBy("offset_id").collect()] == [
        True, True, False, False]
    late = behaviour.late_event_report(spark, scratch_dir).first()
    assert (late.events, late.late_events, late.future_events, late.max_lateness_ms) == (4, 3, 1, far - 1)


def test_an_empty_user_id_is_a_user(spark, scratch_dir):
    write_feed(spark, scratch_dir, "behaviour_feed", ["1\t\t1"])
    assert behaviour.approx_item_daily_users(spark, scratch_dir).first().approx_users == 1
    assert behaviour.approx_daily_active_users(spark, scratch_dir).first().approx_users == 1


def test_rejected_reviews_without_a_game_are_counted(spark, scratch_dir):
    write_feed(spark, scratch_dir, "review_feed", ["{", None, '{"gameId":"7","review":"很好"}'])
    spark.createDataFrame([], "pattern_id int, list_name string, kind string, name string, pattern string, topic string").write.parquet(
        f"{scratch_dir}/spam_patterns.parquet")
    rows = [tuple(r) for r in reviews.quarantine_by_topic_day(spark, scratch_dir).collect()]
    assert rows == [(WHEN.date(), None, "invalid:bad_json", 2, 2, 1.0)]


def test_cell_scan_keeps_every_column(spark, scratch_dir):
    spark.createDataFrame([("w", "new", "column", 1, "x"), ("w", "cf", "count", 1, None)],
                          "row_key string, family string, qualifier string, version bigint, cell_value string").write.parquet(
        f"{scratch_dir}/word_cells.parquet")
    assert [tuple(r) for r in cells.cell_scan(spark, scratch_dir).collect()] == [("w", "new", "column", 1, "x")]


def test_macros_may_have_any_name(spark):
    rows = [(1, "store", "macro", "<应用-1>", "a+", None), (2, "store", "rule", None, "^<应用-1>$", "ads")]
    rules, skipped = expand_rules(spark, spark.createDataFrame(
        rows, "pattern_id int, list_name string, kind string, name string, pattern string, topic string"))
    assert [r.pattern for r in rules] == ["^a+$"] and skipped.count() == 0


def test_only_a_missing_path_reads_as_empty(spark, scratch_dir):
    assert read_or_empty(spark, f"{scratch_dir}/none", "a int").count() == 0
    with open(f"{scratch_dir}/broken.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_or_empty(spark, f"{scratch_dir}/broken.parquet", "a int").count()
