"""Jobs that derive new knowledge from the feeds, checked against plain-Python models on whole tables."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from rivulet.operators.keyed_state import Strategy, next_states
from rivulet.plans import behaviour, logs, reviews

from . import models as M
from .compare import norm
from .conftest import data_dir

UTC = dt.timezone.utc
HOURS_72 = 72 * 3_600_000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def events(folder):
    """(broker_ts, partition, offset, ts, user, item) in order of arrival."""
    found = []
    for r in M.distinct_records(M.rows(folder, "behaviour_feed")):
        event = M.behaviour_event(r["msg_value"])
        if event:
            found.append((r["broker_ts"], r["partition_id"], r["offset_id"], *event))
    return sorted(found)


@pytest.fixture(scope="module")
def by_user(events):
    """Each user's events in order of their time."""
    users = defaultdict(list)
    for e in sorted(events, key=lambda e: (e[3], e[1], e[2])):
        users[e[4]].append(e)
    return users


@pytest.fixture(scope="module")
def words(folder):
    return M.dictionary(M.rows(folder, "dict_words"))


@pytest.fixture(scope="module")
def game_reviews(folder):
    monitored = {g["game_id"] for g in M.rows(folder, "games") if g["monitored"]}
    parsed = [(r, M.review(r["msg_value"])) for r in M.distinct_records(M.rows(folder, "review_feed"))]
    return [(r, *p) for r, p in parsed if p and p[0] in monitored]


@pytest.fixture(scope="module")
def rule_hits(folder, words, game_reviews):
    """rule_id -> (rule, keywords, batch -> [(review record, keywords hit)])."""
    rules = {i: (rule, kws, defaultdict(list)) for i, (rule, kws) in M.active_keywords(M.rows(folder, "alarm_rules")).items()}
    for r, game, text in game_reviews:
        grams = None
        for rule, kws, batches in rules.values():
            if rule["game_id"] == game:
                grams = grams if grams is not None else M.ngrams(M.segment(text, words))
                hit = sorted(grams.intersection(kws))
                if hit:
                    batches[M.floor_ts(r["broker_ts"], 3)].append((r, text, hit))
    return rules


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def normed(expected):
    return sorted((tuple(norm(x) for x in r) for r in expected), key=repr)


def in_batches(events):
    out = defaultdict(list)
    for e in events:
        out[M.millis(M.floor_ts(e[0], 3))].append(e)
    return out.items()


def test_keyed_state_strategy(spark, folder, events):
    frequency, activity = defaultdict(list), {}
    for start, batch in in_batches(events):
        new = defaultdict(list)
        for *_, ts, user, item in batch:
            new[user, item].append(ts)
            n, latest = activity.get(user, (0, ts))
            activity[user] = n + 1, max(latest, ts)
        for key, times in new.items():
            state = frequency[key]
            while state and state[0] < start - HOURS_72:
                state.pop(0)
            frequency[key] = (state + times)[-25:]
    expected = [("frequency", *key, state) for key, state in frequency.items()]
    expected += [("activity", user, None, list(state)) for user, state in activity.items()]
    assert rows(behaviour.keyed_state_strategy(spark, folder)) == normed(expected)


def test_a_strategy_of_ones_own_goes_on_from_earlier_states(spark, folder, events):
    """Keyed by partition and item; the state lists how many records each batch brought."""
    own = Strategy("batch sizes", ("partition_id", "item"), (), lambda new, previous, start: [*previous, len(new)])
    table = behaviour.events(spark, folder)
    middle = events[len(events) // 2][0].replace(second=0, microsecond=0)
    first = next_states(table.where(table.broker_ts < middle), own)
    then = next_states(table.where(table.broker_ts >= middle), own, previous=first)
    expected = defaultdict(list)
    for _, batch in in_batches(events):
        for key, n in Counter((e[1], e[5]) for e in batch).items():
            expected[key].append(n)
    renewed = {tuple(r[:2]) for r in rows(then)}
    assert renewed and renewed <= set(expected)
    kept = [r for r in rows(first) if tuple(r[:2]) not in renewed]
    assert sorted(rows(then) + kept, key=repr) == normed((*key, sizes) for key, sizes in expected.items())


def test_next_item_candidates(spark, folder, by_user):
    moves = defaultdict(Counter)
    for found in by_user.values():
        for a, b in zip(found, found[1:]):
            if a[5] != b[5]:
                moves[a[5]][b[5]] += 1
    expected = []
    for item, following in moves.items():
        best = sorted(following.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected += [(item, i + 1, other, n, n / sum(following.values())) for i, (other, n) in enumerate(best)]
    assert rows(behaviour.next_item_candidates(spark, folder)) == normed(expected)


def test_user_sessions(spark, folder, by_user):
    expected = []
    for user, found in by_user.items():
        visits = []
        for e in found:
            if e[3] > 0:
                if not visits or e[3] - visits[-1][-1][3] > 30 * 60_000:
                    visits.append([])
                visits[-1].append(e)
        expected += [(user, v[0][3], v[-1][3], len(v), len({e[5] for e in v})) for v in visits]
    assert rows(behaviour.user_sessions(spark, folder)) == normed(expected)


def test_features_at_event(spark, folder, events):
    known, expected = defaultdict(list), []
    for at, partition, offset, ts, user, item in events:
        live = [(t, i) for t, i in known[user] if t > 0 and t >= M.millis(at) - HOURS_72]
        counts = Counter(i for _, i in live)
        expected.append((partition, offset, user, item, ts, min(counts[item], 25), sum(min(n, 25) for n in counts.values()),
                         len([n for n in counts.values() if n]), max((t for t, _ in live), default=None)))
        known[user].append((ts, item))
    assert rows(behaviour.features_at_event(spark, folder)) == normed(expected)


def test_log_problem_summary(spark, folder):
    found = defaultdict(list)
    for r in M.rows(folder, "app_logs"):
        f = M.jvm_split(r["line"], "\t")
        if len(f) >= 3 and f[0] in ("[error]", "[warn]"):
            day = None
            if re.fullmatch(r"[0-9]{8}\.log", r["file_name"]):
                day = dt.datetime.strptime(r["file_name"][:8], "%Y%m%d").date()
            found[f[0], f[1], M.jvm_trim(re.sub("[0-9]+", "#", f[2]))].append((r["host"], day))
    expected = [(*key, len(v), len({h for h, _ in v}), min((d for _, d in v if d), default=None), max((d for _, d in v if d), default=None))
                for key, v in found.items()]
    assert rows(logs.log_problem_summary(spark, folder)) == normed(expected)


def fold(batches, limit):
    """Spans of batches that end with an alarm."""
    spans, total, since = [], 0, []
    for start, hits in sorted(batches.items()):
        since.append(start)
        total += sum(len(kws) for _, _, kws in hits)
        if total >= limit:
            spans.append(since)
            total, since = 0, []
    return spans


def test_alarm_evidence(spark, folder, rule_hits):
    expected = []
    for rule_id, (rule, kws, batches) in rule_hits.items():
        for span in fold(batches, rule["threshold"] * (len(kws) if rule["rule_type"] == 0 else 1)):
            expected += [(rule_id, span[-1], r["partition_id"], r["offset_id"], rule["game_id"], text, hit)
                         for start in span for r, text, hit in batches[start]]
    found = reviews.alarm_evidence(spark, folder)
    assert rows(found) == normed(expected) and expected
    per_alarm = Counter()
    for r in found.collect():
        per_alarm[r.rule_id, r.batch_start] += len(r.keywords)
    counted = {(r.rule_id, r.batch_start): sum(int(c.rsplit(":", 1)[1]) for c in re.findall(r"[^ ]+:[0-9]+", r.words_freq))
               for r in reviews.threshold_alarms(spark, folder).collect()}
    assert dict(per_alarm) == counted


def test_alarm_threshold_advice(spark, folder, rule_hits):
    expected = []
    for rule_id, (rule, kws, batches) in rule_hits.items():
        point = len(kws) if rule["rule_type"] == 0 else 1
        advised = next(t for t in range(1, 10**6) if len(fold(batches, t * point)) <= 4)
        expected.append((rule_id, rule["game_id"], rule["threshold"], len(fold(batches, rule["threshold"] * point)), advised,
                         len(fold(batches, advised * point))))
    assert rows(reviews.alarm_threshold_advice(spark, folder)) == normed(expected)


def best(scored, k):
    """(rank, word, …) of the ``k`` highest scores, ties by word."""
    return [(i + 1, *row) for i, row in enumerate(sorted(scored, key=lambda row: (-row[-1], row[0]))[:k])]


def test_game_distinctive_words(spark, folder, words, game_reviews):
    sizes, per_game, everywhere = Counter(), defaultdict(Counter), Counter()
    for _, game, text in game_reviews:
        found = set(M.segment(text, words)) & words
        sizes[game] += 1
        per_game[game].update(found)
        everywhere.update(found)
    expected = []
    for game, counts in per_game.items():
        scored = [(w, n, round(n * math.log(n / sizes[game] / (everywhere[w] / len(game_reviews))), 6))
                  for w, n in counts.items() if n / sizes[game] > everywhere[w] / len(game_reviews)]
        expected += [(game, *row) for row in best(scored, 20)]
    assert rows(reviews.game_distinctive_words(spark, folder)) == normed(expected)


def comment_texts(folder):
    return [(r["broker_ts"], r["msg_value"]) for r in M.distinct_records(M.rows(folder, "comment_feed")) if r["msg_value"]]
