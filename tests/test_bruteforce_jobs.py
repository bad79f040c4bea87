"""Jobs checked against plain-Python models on whole sf0.01 tables (see tests/models.py)."""

from collections import Counter, defaultdict

import pytest

from rivulet.plans import behaviour, reviews

from . import models as M
from .compare import norm
from .conftest import data_dir

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def words(folder):
    return M.dictionary(M.rows(folder, "dict_words"))


@pytest.fixture(scope="module")
def comment_rows(folder):
    return M.distinct_records(M.rows(folder, "comment_feed"))


@pytest.fixture(scope="module")
def monitored_reviews(folder):
    games = {g["game_id"]: g for g in M.rows(folder, "games")}
    out = []
    for r in M.distinct_records(M.rows(folder, "review_feed")):
        parsed = M.review(r["msg_value"])
        if parsed and parsed[0] in games and games[parsed[0]]["monitored"]:
            out.append((r, parsed[0], parsed[1], games[parsed[0]]["game_name"]))
    return out


def test_tokenised_review_messages(spark, folder, words, monitored_reviews):
    expected = {(r["partition_id"], r["offset_id"]): (gid, name, rev, "\t".join(M.segment(rev.replace("\t", " "), words)))
                for r, gid, rev, name in monitored_reviews}
    got = {}
    for row in reviews.tokenised_review_messages(spark, folder).collect():
        got[(row.partition_id, row.offset_id)] = (row.game_id, row.game_name, row.review, row.review_seg)
        msg = M.json.loads(row.message)
        assert msg == {"gameId": row.game_id, "review": row.review, "reviewSeg": row.review_seg, "gameName": row.game_name}
    assert got == expected


def _hits(monitored_reviews, words, rules):
    hits = Counter()
    per_batch = defaultdict(Counter)
    by_game = defaultdict(list)
    for rid, (rule, kws) in rules.items():
        by_game[rule["game_id"]].append((rid, kws))
    for r, gid, rev, _ in monitored_reviews:
        grams = M.ngrams(M.segment(rev, words))
        batch = M.floor_ts(r["broker_ts"], 3)
        for rid, kws in by_game.get(gid, []):
            for k in kws:
                if k in grams:
                    hits[(rid, k)] += 1
                    per_batch[rid][(batch, k)] += 1
    return hits, per_batch


def test_rule_keyword_counts_and_scores(spark, folder, words, monitored_reviews):
    rules = M.active_keywords(M.rows(folder, "alarm_rules"))
    hits, _ = _hits(monitored_reviews, words, rules)
    expected = {(rule["game_id"], rid, k): hits.get((rid, k), 0) for rid, (rule, kws) in rules.items() for k in kws}
    got = {(r.game_id, r.rule_id, r.keyword): r.hits for r in reviews.rule_keyword_counts(spark, folder).collect()}
    assert got == expected
    scores = {}
    for rid, (rule, kws) in rules.items():
        total = sum(hits.get((rid, k), 0) for k in kws)
        score = total / len(kws) if rule["rule_type"] == 0 else float(total)
        scores[rid] = (rule["game_id"], rule["rule_type"], rule["threshold"], round(score, 9), score >= rule["threshold"])
    got_scores = {r.rule_id: (r.game_id, r.rule_type, r.threshold, round(r.score, 9), r.fires)
                  for r in reviews.rule_scores(spark, folder).collect()}
    assert got_scores == scores


def test_threshold_alarms(spark, folder, words, monitored_reviews):
    rules = M.active_keywords(M.rows(folder, "alarm_rules"))
    _, per_batch = _hits(monitored_reviews, words, rules)
    expected = set()
    for rid, (rule, kws) in rules.items():
        batches = defaultdict(dict)
        for (batch, k), n in per_batch.get(rid, {}).items():
            batches[batch][k] = n
        for batch, score, freq in M.threshold_fold(sorted(batches.items()), kws, rule["rule_type"], rule["threshold"]):
            expected.add((norm(batch), rule["game_id"], rid, round(score, 9), freq, 0, -1))
    got = {tuple(norm(x) for x in r) for r in reviews.threshold_alarms(spark, folder).collect()}
    assert got == expected
    assert expected, "the data should raise some alarms"


def test_frequency_buffer_matches_full_replay(spark, folder):
    per_key = defaultdict(list)
    for r in M.distinct_records(M.rows(folder, "behaviour_feed")):
        ev = M.behaviour_event(r["msg_value"])
        if ev:
            per_key[(ev[1], ev[2])].append((r["broker_ts"], r["partition_id"], r["offset_id"], ev[0]))
    expected = {}
    for key, evs in per_key.items():
        evs.sort()
        expected[key] = M.frequency_buffer([(M.millis(t), ts) for t, _, _, ts in evs], 72 * 3600 * 1000, 25)
    got = {(r.user_id, r.item): list(r.buffer) for r in behaviour.frequency_buffer(spark, folder).collect()}
    assert got == expected
