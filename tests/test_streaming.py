"""Streaming forms against their batch forms, fed one file of feed records per micro-batch.

The tests split the given tables into weekly parquet files in a fresh scratch folder and
replay them through file streams.
"""

import datetime as dt
import os
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rivulet.operators import alarms
from rivulet.operators.offset_ranges import SEEN, with_records, with_seen
from rivulet.plans import behaviour, contacts, logs, reviews
from rivulet.sources.feeds import feed_file_stream
from rivulet.sources.tables import read_table
from rivulet.streaming import jobs
from rivulet.streaming.sinks import read_batches, write_batch

from .compare import norm
from .conftest import data_dir

FOLDER = data_dir("sf0.01")
UTC = dt.timezone.utc


def split_by_week(table: str, out_dir: str, late: bool) -> list[str]:
    """Write the table's rows as one parquet file per arrival week, in arrival order.

    With ``late``, partition 0 lags by weeks and comes with the last file, which also repeats many earlier records.
    """
    t = pq.read_table(f"{FOLDER}/{table}.parquet")
    week = [(ts.as_py() - dt.datetime(2024, 3, 1, tzinfo=UTC)).days // 7 for ts in t.column("broker_ts")]
    if late:
        last = max(week)
        again = t.filter(pa.compute.equal(pa.compute.bit_wise_and(t.column("offset_id"), 3), 0))
        week = [last if p == 0 else w for p, w in zip(t.column("partition_id").to_pylist(), week)] + [last] * len(again)
        t = pa.concat_tables([t, again])
    t = t.append_column("_week", pa.array(week))
    paths = []
    for w in sorted(set(week)):
        part = t.filter(pa.compute.equal(t.column("_week"), w)).drop(["_week"])
        path = os.path.join(out_dir, f"week{w:02d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def staged_stream(spark, table, scratch, late=False):
    src = os.path.join(scratch, "in")
    os.makedirs(src, exist_ok=True)
    files = split_by_week(table, src, late)
    schema = read_table(spark, FOLDER, table).schema
    return src, files, schema


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_history_stream_matches_batch_and_survives_restart(spark, scratch_dir):
    src, files, schema = staged_stream(spark, "behaviour_feed", scratch_dir, late=True)
    hidden = os.path.join(scratch_dir, "later")
    os.makedirs(hidden)
    for f in files[2:]:
        os.rename(f, os.path.join(hidden, os.path.basename(f)))
    folder = os.path.join(scratch_dir, "job")
    now = behaviour.HISTORY_NOW
    initial = read_table(spark, FOLDER, "user_history")
    q = jobs.history_update_stream(spark, feed_file_stream(spark, src, schema), folder, initial=initial, now=now,
                                   snapshot_every=1)
    q.awaitTermination()
    for name in os.listdir(hidden):
        os.rename(os.path.join(hidden, name), os.path.join(src, name))
    q = jobs.history_update_stream(spark, feed_file_stream(spark, src, schema), folder, now=now, snapshot_every=1)
    q.awaitTermination()
    assert read_batches(spark, f"{folder}/snapshot_ids").count() >= 2
    expected = behaviour.behaviour_history_update(spark, FOLDER)
    state = jobs.current_histories(spark, folder).join(expected.select("user_id"), "user_id", "left_semi")
    assert rows(state.select("user_id", "history", "expires_at")) == rows(expected)
    rejected = read_batches(spark, f"{folder}/rejects")
    assert rejected.count() == rejected.select("partition_id", "offset_id").distinct().count() > 0


def test_batch_replay_replaces_output(spark, scratch_dir):
    root = os.path.join(scratch_dir, "out")
    df = spark.createDataFrame([("a", 1)], "w string, n long")
    write_batch(df, root, 3)
    write_batch(df, root, 3)
    assert read_batches(spark, root).agg(F.sum("n")).first()[0] == 1


def test_log_triage_stream_reads_each_file_once(spark, scratch_dir):
    log_dir = os.path.join(scratch_dir, "logs")
    t = pq.read_table(f"{FOLDER}/app_logs.parquet").to_pylist()
    files = {}
    for r in t:
        files.setdefault((r["host"], r["file_name"]), []).append((r["line_no"], r["line"]))
    for (host, name), lines in files.items():
        os.makedirs(os.path.join(log_dir, host), exist_ok=True)
        with open(os.path.join(log_dir, host, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)) + "\n")
    folder = os.path.join(scratch_dir, "job")
    jobs.log_triage_stream(spark, log_dir, folder).awaitTermination()
    jobs.log_triage_stream(spark, log_dir, folder).awaitTermination()
    got = read_batches(spark, f"{folder}/important").drop("batch_id")
    assert rows(got) == rows(logs.log_triage(spark, FOLDER))
    rejected = read_batches(spark, f"{folder}/rejects").drop("batch_id")
    assert rows(rejected) == rows(logs.log_rejects(spark, FOLDER))


def test_contact_cards_join_within_batch_only(spark, scratch_dir):
    src, files, schema = staged_stream(spark, "contact_feed", scratch_dir)
    folder = os.path.join(scratch_dir, "job")
    jobs.contact_card_stream(spark, feed_file_stream(spark, src, schema), folder).awaitTermination()
    got = spark.read.text(f"{folder}/cards").select("value")
    c = contacts.contacts(spark, FOLDER).withColumn(
        "wk", F.floor((F.unix_seconds("broker_ts") - int(dt.datetime(2024, 3, 1, tzinfo=UTC).timestamp())) / (7 * 86400)))
    a = c.filter(F.col("kind") == "address").select("wk", "name", F.col("payload").alias("address"))
    p = c.filter(F.col("kind") == "phone").select("wk", "name", F.col("payload").alias("phone"))
    expected = a.join(p, ["wk", "name"]).select(contacts.card("name", "address", "phone").alias("value"))
    assert rows(got) == rows(expected)


def test_review_monitor_stream_matches_batch_and_survives_restart(spark, scratch_dir):
    src, files, schema = staged_stream(spark, "review_feed", scratch_dir)
    hidden = os.path.join(scratch_dir, "later.parquet")
    os.rename(files[-1], hidden)
    folder = os.path.join(scratch_dir, "job")

    def run():
        jobs.threshold_alarm_stream(spark, feed_file_stream(spark, src, schema), folder,
                                    *(lambda t=t: read_table(spark, FOLDER, t) for t in ("alarm_rules", "games", "dict_words", "spam_patterns"))
                                    ).awaitTermination()
    run()
    os.rename(hidden, files[-1])
    run()
    expected = rows(reviews.review_monitor(spark, FOLDER))
    assert rows(read_batches(spark, f"{folder}/alarms").drop("batch_id")) == expected and expected


def test_counts_carry_on_and_follow_the_rules(spark):
    """Rule 1 needs 5 hits; keyword 'old' is no longer its own, and rule 2 has no new hits."""
    kw = spark.createDataFrame([(1, "a", 7, "r", 1, 5), (1, "b", 7, "r", 1, 5), (2, "a", 8, "s", 0, 9)],
                               "rule_id int, keyword string, game_id int, rule_name string, rule_type int, threshold int")
    counts = "game_id int, rule_id int, keyword string, count long"
    carried = spark.createDataFrame([(7, 1, "a", 3), (7, 1, "old", 9), (8, 2, "a", 4)], counts)
    hits = spark.createDataFrame([(1, dt.datetime(2024, 3, 1, 0, 0, s), "b", n) for s, n in [(0, 1), (3, 2), (6, 1)]],
                                 "rule_id int, batch_start timestamp, keyword string, hits long")
    fired, left = alarms.carried_alarms(hits, kw, carried)
    assert [(r.batch_start.second, r.rule_id, r.score, r.words_freq) for r in fired.collect()] == [(3, 1, 6.0, "a:3 b:3 ")]
    assert rows(left) == [(7, 1, "b", 1), (8, 2, "a", 4)]


def test_keyed_state_stream_matches_batch_and_survives_restart(spark, scratch_dir):
    src, files, schema = staged_stream(spark, "behaviour_feed", scratch_dir)
    hidden = os.path.join(scratch_dir, "later.parquet")
    os.rename(files[-1], hidden)
    found = []
    for strategy in behaviour.STRATEGIES:
        folder = os.path.join(scratch_dir, strategy.name)
        for file, target in ((None, None), (hidden, files[-1])):
            if file:
                os.rename(file, target)
            jobs.keyed_state_stream(spark, feed_file_stream(spark, src, schema), folder, strategy, snapshot_every=2).awaitTermination()
        os.rename(files[-1], hidden)
        states = jobs.keyed_states(spark, folder, strategy)
        item = F.col("item") if "item" in strategy.keys else F.lit(None)
        found += rows(states.select(F.lit(strategy.name), "user_id", item, "state"))
    assert sorted(found, key=repr) == rows(behaviour.keyed_state_strategy(spark, FOLDER))


def test_processed_offsets_stay_few_ranges(spark):
    seen = spark.createDataFrame([], SEEN)
    layout = "topic string, partition_id int, offset_id long"
    for batch in ([0, 1, 2, 5, 6], [4, 9, 1, 5], [3, 7, 8, 0]):
        marked = with_seen(spark.createDataFrame([("t", 1, o) for o in batch] + [("t", 2, 5)], layout), seen)
        new = marked.where("NOT seen").drop("seen")
        assert {r.offset_id for r in new.where("partition_id = 1").collect()} == set(batch) - {
            o for r in seen.where("partition_id = 1").collect() for a, b in zip(r.edges[::2], r.edges[1::2]) for o in range(a, b)}
        seen = spark.createDataFrame(with_records(seen, new).collect(), SEEN)
    assert rows(seen) == [("t", 1, (0, 10)), ("t", 2, (5, 6))]


def test_large_log_files_keep_their_line_numbers(spark, scratch_dir):
    """A file read in pieces of a few kilobytes gets the numbers of the whole file."""
    os.makedirs(f"{scratch_dir}/logs/h1")
    lines = [f"[warn]\tm\t{i}" + "x" * (i % 50) for i in range(3000)] + ["", "\r", "[error]\tm\tend"]
    with open(f"{scratch_dir}/logs/h1/20240301.log", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        jobs.log_triage_stream(spark, f"{scratch_dir}/logs", f"{scratch_dir}/job").awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = read_batches(spark, f"{scratch_dir}/job/important").orderBy("line_no").collect()
    assert [(r.line_no, r.content) for r in got] == [(i + 1, line.split("\t")[2]) for i, line in enumerate(lines) if "\t" in line]


def test_running_count_stream_matches_batch(spark, scratch_dir):
    src, files, schema = staged_stream(spark, "behaviour_feed", scratch_dir)
    folder = os.path.join(scratch_dir, "job")
    jobs.running_count_stream(spark, feed_file_stream(spark, src, schema), folder).awaitTermination()
    got = read_batches(spark, f"{folder}/running").drop("batch_id")
    assert rows(got) == rows(behaviour.running_total_changed(spark, FOLDER))


def test_item_total_stream_final_batch(spark, scratch_dir):
    src, files, schema = staged_stream(spark, "behaviour_feed", scratch_dir, late=True)
    folder = os.path.join(scratch_dir, "job")
    jobs.item_total_stream(spark, feed_file_stream(spark, src, schema), folder).awaitTermination()
    log = read_batches(spark, f"{folder}/totals")
    last = log.agg(F.max("batch_id")).first()[0]
    got = log.filter(F.col("batch_id") == last).select("item", "total")
    expected = behaviour.events(spark, FOLDER).groupBy("item").agg(F.count("*").alias("total"))
    assert rows(got) == rows(expected)


def test_contact_profile_stream_matches_batch(spark, scratch_dir):
    src, files, schema = staged_stream(spark, "contact_feed", scratch_dir, late=True)
    folder = os.path.join(scratch_dir, "job")
    jobs.contact_profile_stream(spark, feed_file_stream(spark, src, schema), folder, snapshot_every=2).awaitTermination()
    assert rows(jobs.contact_profiles(spark, folder)) == rows(contacts.contact_profile_upsert(spark, FOLDER))


def test_review_intake_stream_quarantine_and_metrics(spark, scratch_dir):
    from rivulet.operators.spam import expand_rules
    src, files, schema = staged_stream(spark, "review_feed", scratch_dir)
    folder = os.path.join(scratch_dir, "job")
    rules, _ = expand_rules(spark, read_table(spark, FOLDER, "spam_patterns"))
    jobs.review_intake_stream(spark, feed_file_stream(spark, src, schema), folder, rules).awaitTermination()
    metrics = read_batches(spark, f"{folder}/metrics").agg(
        F.sum("records").alias("records"), F.sum("distinct_records").alias("distinct_records"),
        F.sum("accepted").alias("accepted"), F.sum("accepted_chars").alias("accepted_chars")).first()
    expected = reviews.review_intake_metrics(spark, FOLDER).first()
    assert (metrics.records, metrics.distinct_records, metrics.accepted, metrics.accepted_chars) == (
        expected.records, expected.distinct_records, expected.accepted, expected.accepted_chars)
    quarantined = read_batches(spark, f"{folder}/quarantine").count()
    assert quarantined == expected.rejected
    spam = read_batches(spark, f"{folder}/spam_quarantine").select("partition_id", "offset_id", "verdict", "pattern_id")
    gate = reviews.review_spam_gate(spark, FOLDER).filter(F.col("verdict") != "clean").select(
        "partition_id", "offset_id", "verdict", "pattern_id")
    assert rows(spam) == rows(gate)


def test_tokenised_review_stream_matches_batch(spark, scratch_dir):
    src, files, schema = staged_stream(spark, "review_feed", scratch_dir, late=True)
    folder = os.path.join(scratch_dir, "job")
    jobs.tokenised_review_stream(spark, feed_file_stream(spark, src, schema), folder,
                                 lambda: read_table(spark, FOLDER, "games"),
                                 lambda: read_table(spark, FOLDER, "dict_words")).awaitTermination()
    got = read_batches(spark, f"{folder}/messages").select("key", "value")
    expected = reviews.tokenised_review_messages(spark, FOLDER).select(
        F.col("game_id").cast("string").alias("key"), F.col("message").alias("value"))
    assert rows(got) == rows(expected)
