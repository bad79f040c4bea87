"""Operator edge cases on small inputs built here (all rows are made up for the tests)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.functions.records import parse_behaviour, parse_contact, validate_reviews
from rivulet.functions.segment import Segmenter
from rivulet.functions.text import jvm_trim, strip_blocks_and_tags, utf16_length
from rivulet.operators import alarms, cells, history
from rivulet.operators.spam import SpamRule, spam_verdict

from . import models as M

UTC = dt.timezone.utc


def test_review_validation_cases(spark):
    rows = [('{"gameId":"7","review":"ok"}',), ('{"gameId":7,"review":"ok"}',), ('{"gameId":"x","review":"ok"}',),
            ('{"gameId":"7","review":"\\t"}',), ('{"gameId":"7"',), ('[1]',), (None,),
            ('{"review":"ok","gameId":"0007","extra":1}',), ('{"gameId":"99999999999","review":"a"}',),
            ('{"gameId":"7","review":"　"}',), ('{"gameId":"7","review":"ok"} trailing',)]
    got = [(r.status, r.game_id) for r in validate_reviews(spark.createDataFrame(rows, "msg_value string")).collect()]
    assert got == [("ok", 7), ("bad_fields", None), ("bad_game_id", None), ("blank_review", None), ("bad_json", None),
                   ("not_object", None), ("bad_json", None), ("ok", 7), ("bad_game_id", None), ("ok", 7),
                   ("bad_json", None)]


def test_behaviour_parse_cases(spark):
    rows = [("1\tu\t2",), ("1\tu\t2\t\t",), ("1 u 2",), ("x\tu\t2",), ("1\tu\t2\r",), ("-5\t\t3\textra",), ("",), (None,)]
    got = [(r.status, r.ts_ms, r.user_id, r.item) for r in parse_behaviour(spark.createDataFrame(rows, "msg_value string")).collect()]
    assert got == [("ok", 1, "u", 2), ("ok", 1, "u", 2), ("too_few_fields", None, None, None), ("bad_ts", None, None, None),
                   ("bad_item", None, None, None), ("ok", -5, "", 3), ("no_value", None, None, None),
                   ("no_value", None, None, None)]


def test_contact_parse_tags(spark):
    rows = [("n\tcity#1\t0",), ("n\t123\t1",), ("n\tx\t2",), ("n\tx",)]
    got = [(r.status, r.kind) for r in parse_contact(spark.createDataFrame(rows, "msg_value string")).collect()]
    assert got == [("ok", "address"), ("ok", "phone"), ("ok", None), ("too_few_fields", None)]


def test_segmenter_takes_the_longest_match(spark):
    words = ["ab", "abc", "c", "d😀", "x y"]
    seg = Segmenter.from_words(words)
    df = spark.createDataFrame([(1, "abcd ab\tcab d😀e"), (2, ""), (3, "x y")], "id int, t string")
    got = {r.id: r.tok for r in df.select("id", seg.tokens("t").alias("tok")).collect()}
    expected = {i: M.segment(t, {w for w in words if " " not in w}) for i, t in [(1, "abcd ab\tcab d😀e"), (2, ""), (3, "x y")]}
    assert got == expected


def test_ngram_hits_are_adjacent_concatenations(spark):
    reviews = spark.createDataFrame([(1, ["a", "b", "c", "d", "e"]), (1, ["abc"])], "game_id int, tokens array<string>")
    kw = spark.createDataFrame([(1, 10, k) for k in ["abcd", "abcde", "ac", "ab"]], "game_id int, rule_id int, keyword string")
    got = sorted((r.keyword, r.hits) for r in alarms.hit_counts(reviews, kw).collect())
    assert got == [("ab", 1), ("abcd", 1), ("abcde", 0), ("ac", 0)]


def test_rule_scores_mean_and_sum(spark):
    kw = spark.createDataFrame([(1, 1, 0, 2, "lag"), (1, 1, 0, 2, "crash"), (2, 1, 1, 2, "lag"), (2, 1, 1, 2, "crash")],
                               "rule_id int, game_id int, rule_type int, threshold int, keyword string")
    counts = spark.createDataFrame([(1, 1, "lag", 3), (1, 1, "crash", 0), (1, 2, "lag", 3), (1, 2, "crash", 0)],
                                   "game_id int, rule_id int, keyword string, hits long")
    got = {r.rule_id: (r.score, r.fires) for r in alarms.rule_scores(counts, kw).collect()}
    assert got == {1: (1.5, False), 2: (3.0, True)}


def test_threshold_fold_resets_and_drops_overshoot(spark):
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    hits = [(1, t0 + dt.timedelta(seconds=3 * i), "lag", n) for i, n in enumerate([2, 2, 9, 1, 1, 1])]
    bh = spark.createDataFrame(hits, "rule_id int, batch_start timestamp, keyword string, hits long")
    kw = spark.createDataFrame([(1, 5, 1, 4, "lag")], "rule_id int, game_id int, rule_type int, threshold int, keyword string")
    got = sorted((r.batch_start, r.score, r.words_freq) for r in alarms.threshold_alarms(bh, kw).collect())
    assert [(b.replace(tzinfo=None), s, w) for b, s, w in got] == [
        (dt.datetime(2024, 3, 1, 0, 0, 3), 4.0, "lag:4 "), (dt.datetime(2024, 3, 1, 0, 0, 6), 9.0, "lag:9 ")]


def test_strip_html_keeps_entities(spark):
    df = spark.createDataFrame([("<SCRIPT>x<y</SCRIPT><p> hi &amp; bye </p>",), ("<script>open <b>t</b>",), (None,)], "h string")
    assert [r.t for r in df.select(strip_blocks_and_tags("h").alias("t")).collect()] == ["hi &amp; bye", "open t", None]


def test_jvm_trim_and_utf16(spark):
    df = spark.createDataFrame([("\t\n a b \u0001",), ("😀a",)], "s string")
    got = [(r.t, r.n) for r in df.select(jvm_trim("s").alias("t"), utf16_length("s").alias("n")).collect()]
    assert got == [("a b", 8), ("😀a", 3)]


def test_spam_gate_script_length_and_first_rule(spark):
    rules = [SpamRule(1, "store", "刷帖{2,}", "灌水"), SpamRule(2, "store", "刷帖", "other")]
    df = spark.createDataFrame([("abc",), ("好" * 9999,), ("好" * 10000,), ("<b>刷帖刷帖</b>",), ("中<i>x</i>",),
                                ("<p>中</p>" + "x" * 10,)], "r string")
    got = [(r.verdict, r.pattern_id) for r in spam_verdict(df, "r", rules).collect()]
    assert got == [("no_han", None), ("clean", None), ("too_long", None), ("spam", 2), ("clean", None), ("clean", None)]


def test_recent_history_cap_and_cutoff(spark):
    entries = spark.createDataFrame([("u", 1, 99), ("u", 1, 100), ("u", 2, 101), ("u", 2, 102), ("u", 2, 102), ("u", 3, 0)],
                                    "user_id string, item long, ts long")
    got = history.recent_history(entries, 100, 2).collect()[0].history
    assert [(e.item, e.ts) for e in got] == [(1, 100), (2, 102), (2, 102)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 20)), min_size=1, max_size=40))
def test_frequency_buffer_property(spark, steps):
    # arrival gaps and ts values are generated; the window is 10 ms and the cap 3
    arrivals, t = [], 0
    for gap, ts in steps:
        t += gap
        arrivals.append((t, ts))
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [("u", 1, ts, base + dt.timedelta(milliseconds=a), 0, i) for i, (a, ts) in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "user_id string, item long, ts long, broker_ts timestamp, partition_id int, offset_id long")
    got = history.frequency_buffers(df, 10, 3).collect()[0].buffer
    expected = M.frequency_buffer([(M.millis(base) + a, ts) for a, ts in arrivals], 10, 3)
    assert list(got) == expected


def test_cells_newest_put_and_delete(spark):
    stored = spark.createDataFrame([("w", "cf", "count", 5, "2"), ("w", "cf", "count", 5, None), ("w", "cf", "count", 3, "9"),
                                    ("v", "cf", "count", 1, "1")],
                                   "row_key string, family string, qualifier string, version long, cell_value string")
    assert {(r.row_key, r.cell_value) for r in cells.column_scan(stored, "cf", "count").collect()} == {("w", "2"), ("v", "1")}
    puts = spark.createDataFrame([("w", 5, "7")], "row_key string, version long, cell_value string")
    assert {(r.row_key, r.cell_value) for r in cells.put_cells(stored, puts, "cf", "count").collect()} == {("w", "7"), ("v", "1")}
    remaining = cells.delete_versions(stored, cells.newest_versions_of(stored, "cf", "count"))
    assert {(r.row_key, r.cell_value) for r in cells.newest_cells(remaining).collect()} == {("w", "9")}


def _alarm_rows(df):
    return sorted((r.batch_start.replace(tzinfo=None), r.rule_id, round(r.score, 9), r.words_freq) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", "c"]), st.integers(1, 4)), min_size=1, max_size=60),
       st.sampled_from([1, 2, 3, 4, 5, 6, 10_000_000]), st.sampled_from([0, 1]))
def test_alarm_fold_matches_sequential(spark, hits, threshold, rule_type):
    # batch numbers, keywords and hit counts are generated; keyword "c" belongs to no rule
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(7, t0 + dt.timedelta(seconds=3 * b), k, n) for b, k, n in hits]
    bh = spark.createDataFrame(rows, "rule_id int, batch_start timestamp, keyword string, hits long")
    kw = spark.createDataFrame([(7, 1, rule_type, threshold, "a"), (7, 1, rule_type, threshold, "b")],
                               "rule_id int, game_id int, rule_type int, threshold int, keyword string")
    batches = {}
    for b, k, n in hits:
        if k != "c":
            batches.setdefault(t0 + dt.timedelta(seconds=3 * b), {}).setdefault(k, 0)
            batches[t0 + dt.timedelta(seconds=3 * b)][k] += n
    expected = sorted((b.replace(tzinfo=None), 7, round(s, 9), f)
                      for b, s, f in M.threshold_fold(sorted(batches.items()), ["a", "b"], rule_type, threshold))
    assert _alarm_rows(alarms.threshold_alarms(bh, kw)) == expected
