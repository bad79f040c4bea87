"""Rule reload on tables built here: surviving keywords keep counts, new ones start at 0."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from rivulet.plans import reviews

UTC = dt.timezone.utc


def at(h, m):
    return dt.datetime(2024, 3, 1, h, m, tzinfo=UTC)


def write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


def test_rule_reload_keeps_surviving_counts(spark, scratch_dir):
    # a game, a dictionary, one rule with two revisions and five reviews, all made up for the test
    ts = pa.timestamp("us", tz="UTC")
    write(scratch_dir, "games", [{"game_id": 1, "game_name": "g", "monitored": True, "added_at": at(0, 0)}],
          pa.schema([("game_id", pa.int32()), ("game_name", pa.string()), ("monitored", pa.bool_()), ("added_at", ts)]))
    write(scratch_dir, "dict_words", [{"word": w, "added_by": "admin", "added_at": at(0, 0)} for w in ("lag", "bug", "crash")],
          pa.schema([("word", pa.string()), ("added_by", pa.string()), ("added_at", ts)]))
    rule = {"rule_id": 1, "rule_name": "r", "game_id": 1, "game_name": "g", "threshold": 100, "rule_type": 1, "state": 0}
    write(scratch_dir, "alarm_rules",
          [dict(rule, words="lag crash", revision=1, updated_at=at(0, 0)),
           dict(rule, words="lag bug", revision=2, updated_at=at(1, 10))],
          pa.schema([("rule_id", pa.int32()), ("rule_name", pa.string()), ("game_id", pa.int32()), ("game_name", pa.string()),
                     ("threshold", pa.int32()), ("words", pa.string()), ("rule_type", pa.int32()), ("state", pa.int32()),
                     ("revision", pa.int32()), ("updated_at", ts)]))
    texts = [(at(0, 10), "lag"), (at(0, 20), "lag crash"), (at(0, 40), "lag"), (at(1, 40), "bug lag"), (at(1, 50), "crash")]
    write(scratch_dir, "review_feed",
          [{"topic": "game_reviews", "partition_id": 0, "offset_id": i, "msg_key": "1",
            "msg_value": json.dumps({"gameId": "1", "review": t}), "broker_ts": when} for i, (when, t) in enumerate(texts)],
          pa.schema([("topic", pa.string()), ("partition_id", pa.int32()), ("offset_id", pa.int64()), ("msg_key", pa.string()),
                     ("msg_value", pa.string()), ("broker_ts", ts)]))
    got = {(r.keyword, r.hits, r.active_since.replace(tzinfo=None)) for r in reviews.rule_reload(spark, scratch_dir).collect()}
    assert got == {("lag", 4, dt.datetime(2024, 3, 1, 0, 0)), ("bug", 1, dt.datetime(2024, 3, 1, 1, 30))}


def test_alarm_stream_counters_survive_rule_reload(spark, scratch_dir):
    # two micro-batches of made-up reviews; the rule's keywords change between them
    from rivulet.sources.feeds import feed_file_stream
    from rivulet.sources.tables import read_table
    from rivulet.streaming import jobs

    ts = pa.timestamp("us", tz="UTC")
    feed_schema = pa.schema([("topic", pa.string()), ("partition_id", pa.int32()), ("offset_id", pa.int64()),
                             ("msg_key", pa.string()), ("msg_value", pa.string()), ("broker_ts", ts)])
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    batches = [[(at(0, 10), "lag crash"), (at(0, 20), "lag")], [(at(1, 40), "bug lag"), (at(1, 50), "crash")]]
    offset = 0
    for n, texts in enumerate(batches):
        rows = []
        for when, t in texts:
            rows.append({"topic": "game_reviews", "partition_id": 0, "offset_id": offset, "msg_key": "1",
                         "msg_value": json.dumps({"gameId": "1", "review": t}), "broker_ts": when})
            offset += 1
        pq.write_table(pa.Table.from_pylist(rows, schema=feed_schema), os.path.join(src, f"b{n}.parquet"))
    games = spark.createDataFrame([(1, "g", True)], "game_id int, game_name string, monitored boolean")
    words = spark.createDataFrame([(w,) for w in ("lag", "bug", "crash")], "word string")
    rule = "rule_id int, rule_name string, game_id int, game_name string, threshold int, words string, rule_type int, state int, revision int"
    versions = [spark.createDataFrame([(1, "r", 1, "g", 100, "lag crash", 1, 0, 1)], rule),
                spark.createDataFrame([(1, "r", 1, "g", 100, "lag bug", 1, 0, 2)], rule)]
    loads = []

    def rules():
        loads.append(1)
        return versions[min(len(loads), 2) - 1]

    folder = os.path.join(scratch_dir, "job")
    schema = read_table(spark, data_dir_for_schema(), "review_feed").schema
    q = jobs.threshold_alarm_stream(spark, feed_file_stream(spark, src, schema), folder, rules, lambda: games,
                                    lambda: words, rule_refresh_seconds=0)
    q.awaitTermination()
    last = spark.read.parquet(os.path.join(folder, "state", "batch_id=1"))
    assert {(r.keyword, r["count"]) for r in last.collect()} == {("lag", 3), ("bug", 1)}


def data_dir_for_schema():
    from .conftest import data_dir
    return data_dir("sf0.001")
