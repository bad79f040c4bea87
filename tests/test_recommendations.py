"""Recommended items: what they are learned from, and how users and items fall into groups."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rivulet.operators import recommendations
from rivulet.operators.recommendations import fitted_weights, item_groups, recommend
from rivulet.plans import behaviour

from .conftest import data_dir

MOVES = "item long, next_item long, n long"


def had(spark, pairs):
    return spark.createDataFrame([(u, i, n) for (u, i), n in pairs.items()], "user_id string, item long, n long")


def test_groups_equal_a_search_over_links(spark):
    r = random.Random(5)
    pairs = {(f"u{r.randrange(60)}", r.randrange(90)): 1 for _ in range(80)}
    pairs |= {(f"chain{i // 2}", 1000 + (i + 1) // 2): 1 for i in range(60)}  # each user links two items of a long chain
    group = {i: i for _, i in pairs}
    for _ in group:
        for user in {u for u, _ in pairs}:
            mine = [i for u, i in pairs if u == user]
            least = min(group[i] for i in mine)
            group |= dict.fromkeys(mine, least)
    found = {x.item: x.group for x in item_groups(had(spark, pairs)).collect()}
    assert found.keys() == group.keys()
    assert len(set(zip(found.values(), (group[i] for i in found), strict=True))) == len(set(group.values())) == len(set(found.values()))


def test_own_group_comes_first_and_others_fill_up(spark):
    pairs = {("a", 1): 3, ("b", 1): 1, ("b", 2): 1, ("c", 2): 1, ("c", 3): 1}
    pairs |= {(f"x{u}", 100 + i): 1 for u in range(9) for i in range(12)}
    rows = recommend(had(spark, pairs), spark.createDataFrame([(1, 2, 1)], MOVES), (0.4, 0.3, 0.3)).collect()
    by_user = {u: sorted((x.rnk, x.item, x.score) for x in rows if x.user_id == u) for u in "abc"}
    for user, found in by_user.items():
        assert [n for n, _, _ in found] == list(range(1, 11)), user
        assert {i for _, i, _ in found[:3]} == {1, 2, 3} and [i for _, i, _ in found[3:]] == list(range(100, 107))
        assert [s for *_, s in found] == sorted((s for *_, s in found), reverse=True)
    assert [i for _, i, _ in by_user["a"]][:3] == [1, 2, 3]  # own habit, usual next item, the rest
    few = recommend(had(spark, {("a", 1): 1, ("b", 2): 1}), spark.createDataFrame([], MOVES), (0.0, 0.0, 1.0))
    assert sorted((x.user_id, x.rnk, x.item) for x in few.collect()) == [("a", 1, 1), ("a", 2, 2), ("b", 1, 2), ("b", 2, 1)]


def test_more_comparisons_are_shared_by_more_tasks(spark, monkeypatch):
    r = random.Random(3)
    pairs = {(f"u{u}", i): r.randrange(1, 9) for u in range(150) for i in {0, *r.sample(range(1, 60), 6)}}  # all had item 0
    moves = {(i, j): r.randrange(1, 9) for i in range(60) for j in r.sample(range(60), 7) if i != j and r.random() < 0.9}
    monkeypatch.setattr(recommendations, "TASK_ROWS", 50, raising=False)
    weights = (0.3, 0.5, 0.2)
    found = (recommend(had(spark, pairs), spark.createDataFrame([(*m, n) for m, n in moves.items()], MOVES), weights, 10, 3)
             .withColumn("task", F.spark_partition_id()).collect())
    assert len({x.task for x in found}) > int(spark.conf.get("spark.sql.shuffle.partitions"))

    after = {i: sorted(((-n, b) for (a, b), n in moves.items() if a == i))[:3] for i in range(60)}
    leaving = Counter()
    for (a, _), n in moves.items():
        leaving[a] += n
    users = Counter(i for _, i in pairs)
    for user in {u for u, _ in pairs}:
        mine = {i: n for (u, i), n in pairs.items() if u == user}
        score = {i: weights[2] * n / len(pairs) for i, n in users.items()}
        for i, n in mine.items():
            score[i] += weights[0] * n / sum(mine.values())
            for negative, b in after[i]:
                if b in score:
                    score[b] += weights[1] * n / sum(mine.values()) * -negative / leaving[i]
        rows = sorted((x for x in found if x.user_id == user), key=lambda x: x.rnk)
        assert len({x.item for x in rows}) == 10
        assert all(abs(x.score - score[x.item]) < 1e-9 for x in rows)
        assert all(abs(x.score - best) < 1e-9 for x, best in zip(rows, sorted(score.values(), reverse=True), strict=False))


def test_weights_follow_what_users_do(spark):
    habits = {(f"u{u}", i): 5 if i == u else 1 for u in range(20) for i in (u, 50)}
    later = spark.createDataFrame([(f"u{u}", u) for u in range(20)], "user_id string, item long")
    none = spark.createDataFrame([], MOVES)
    own, _, popular = fitted_weights(had(spark, habits), none, later)
    assert own > popular
    assert sum(fitted_weights(had(spark, habits), none, later.limit(0))) == 1


def test_recommendations_are_as_good_as_popular_items(spark):
    folder = data_dir("sf0.01")
    cut = behaviour.RECOMMEND_AT.timestamp() * 1000
    events = behaviour.events(spark, folder).toPandas()
    before, after = events[events.ts_ms < cut], events[events.ts_ms >= cut]
    later = set(zip(after.user_id, after.item, strict=True))
    popular = before.drop_duplicates(["user_id", "item"]).groupby("item").size().nlargest(10).index
    rows = behaviour.recommended_items(spark, folder).collect()
    assert {r.user_id for r in rows} == set(before.user_id) and len(rows) == 10 * before.user_id.nunique()
    hits = sum((r.user_id, r.item) in later for r in rows)
    assert hits >= 0.9 * sum((u, i) in later for u in set(before.user_id) for i in popular)
