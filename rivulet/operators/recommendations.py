"""Items that users are likely to turn to next, learned from what all users did.

How likely a user is to turn to an item is a weighted mean of three shares: the item's share of the
user's own events, how often users go on to it from the items this user had, and its share among all
users. Users and items that are linked by nothing form groups of their own, and a user gets the items
of their own group first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.relational import saved

EVIDENCE = ("own", "following", "popular")
# Weights to choose from, in tenths. Popularity always counts, so every item of a group gets a score.
WEIGHTS = [(own / 10, following / 10, (10 - own - following) / 10)
           for own in range(10) for following in range(10 - own)]
TASK_ROWS = 1_000_000  # rows that one task compares when users' items meet those that follow them


def item_groups(had: DataFrame) -> DataFrame:
    """(``item``, ``group``): items have one group if users link them, directly or over other items.

    ``had`` holds the (``user_id``, ``item``) pairs. Each turn merges every item with the neighbour that a random
    order puts first. An order serves three turns: two join all that share a neighbour, new ones shorten chains.
    """
    first = had.groupBy("user_id").agg(F.min("item").alias("b"))
    links = saved(had.join(first, "user_id").select(F.col("item").alias("a"), "b").where("a != b").distinct())
    groups = had.select("item", F.col("item").alias("group")).distinct()
    turn = 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64(F.lit(turn // 3), "b"), "b")
        chosen = saved(both.unionByName(both.select("a", F.col("a").alias("b")))
                       .groupBy("a").agg(F.min(order)["b"].alias("into")))
        groups = saved(groups.join(chosen, groups["group"] == chosen["a"], "left")
                       .select("item", F.coalesce("into", "group").alias("group")))
        links = saved(links.join(chosen, "a").select(F.col("into").alias("a"), "b")
                      .join(chosen.withColumnsRenamed({"a": "b", "into": "_into"}), "b")
                      .select("a", F.col("_into").alias("b")).where("a != b").distinct())
        turn += 1
    return groups


def _leads(had: DataFrame, moves: DataFrame, neighbours: int) -> DataFrame:
    """(``item``, ``next_item``, ``share``): each item with itself and with the ``neighbours`` that follow it most often."""
    best = Window.partitionBy("item").orderBy(F.desc("n"), "next_item")
    totals = moves.groupBy("item").agg(F.sum("n").alias("_from"))
    after = (moves.withColumn("_nth", F.row_number().over(best)).where(F.col("_nth") <= neighbours).join(totals, "item")
             .select("item", "next_item", (F.col("n") / F.col("_from")).alias("share")))
    return after.unionByName(had.select("item", F.col("item").alias("next_item"), F.lit(0.0).alias("share")).distinct())


def _blocks(had: DataFrame, neighbours: int) -> int:
    """How many blocks of users keep the rows that one task compares near ``TASK_ROWS``."""
    return 1 + had.count() * neighbours // TASK_ROWS


def _evidence(had: DataFrame, leads: DataFrame, blocks: int) -> DataFrame:
    """(``user_id``, ``item``, ``own``, ``following``) for the items that those a user had lead to.

    Every pair of a user and an item becomes as many rows as the item has leads. So users are dealt into blocks,
    one per task (``_block``), and only what a block needs is moved: its users' items, and the leads of each of
    these items once. Further columns of ``leads`` describe ``next_item`` and are passed on.
    """
    about = [c for c in leads.columns if c not in ("item", "next_item", "share")]
    size = had.groupBy("user_id").agg(F.sum("n").alias("_all"))
    own = had.join(size, "user_id").select(
        F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("_block"), "item",
        F.struct("user_id", (F.col("n") / F.col("_all")).alias("_own")).alias("_user"))
    lists = leads.groupBy("item").agg(F.collect_list(F.struct("next_item", "share", *about)).alias("_leads"))
    needed = own.select("_block", "item").distinct().repartition(blocks, "item").join(lists.repartition(blocks, "item"), "item")
    met = (own.unionByName(needed, allowMissingColumns=True).repartitionById(blocks, F.col("_block")).groupBy("_block", "item")
           .agg(F.collect_list("_user").alias("_users"), F.first("_leads", ignorenulls=True).alias("_leads")))
    rows = (met.select("_block", "item", "_leads", F.inline("_users"))
            .select("_block", "user_id", "item", "_own", F.inline("_leads")))
    return (rows.groupBy("_block", "user_id", F.col("next_item").alias("item"), *about)
            .agg(F.sum(F.when(F.col("next_item") == rows["item"], F.col("_own")).otherwise(0.0)).alias("own"),
                 F.sum(F.col("_own") * F.col("share")).alias("following")))


def _popularity(had: DataFrame, groups: DataFrame) -> DataFrame:
    """(``item``, ``group``, ``users``, ``popular``): its users, and their share in those of the group's items."""
    users = had.groupBy("item").agg(F.count("*").alias("users")).join(groups, "item")
    sizes = users.groupBy("group").agg(F.sum("users").alias("_all"))
    return users.join(sizes, "group").select("item", "group", "users", (F.col("users") / F.col("_all")).alias("popular"))


def fitted_weights(had: DataFrame, moves: DataFrame, later: DataFrame, neighbours: int = 50) -> tuple[float, ...]:
    """The ``WEIGHTS`` that make the (``user_id``, ``item``) pairs of ``later`` likeliest.

    Pairs with a user or an item not in ``had`` are left out; if none are left, all evidence weighs about the same.
    """
    everyone = had.groupBy("item").agg(F.count("*").alias("users"))
    popular = everyone.crossJoin(F.broadcast(everyone.agg(F.sum("users").alias("_all")))).select(  # one row of totals
        "item", (F.col("users") / F.col("_all")).alias("popular"))
    known = later.join(had.select("user_id").distinct(), "user_id", "left_semi").join(popular, "item")
    pair, blocks = ["user_id", "item"], _blocks(had, neighbours)
    evidence = _evidence(had, _leads(had, moves, neighbours), blocks).drop("_block")
    rows = (known.repartition(blocks, *pair).join(evidence.repartition(blocks, *pair), pair, "left")
            .fillna(0.0, ["own", "following"]))
    fit = rows.agg(*[F.sum(F.log(reduce(lambda a, b: a + b, [F.col(e) * w for e, w in zip(EVIDENCE, weights, strict=True)]))).alias(str(i))
                     for i, weights in enumerate(WEIGHTS)]).first()
    if fit[0] is None:
        return (0.3, 0.3, 0.4)
    return WEIGHTS[max(range(len(WEIGHTS)), key=lambda i: fit[i])]


def recommend(had: DataFrame, moves: DataFrame, weights: tuple[float, ...], k: int = 10, neighbours: int = 50) -> DataFrame:
    """(``user_id``, ``rnk``, ``item``, ``score``): the ``k`` likeliest items of every user, known ones included.

    ``had`` counts events (``n``) per ``user_id`` and ``item``, ``moves`` how often users went from ``item`` to
    ``next_item``. Per item, the ``neighbours`` most frequent next items are looked at. Items outside the
    user's group have score 0 and come last, those with most users first.
    """
    items = saved(_popularity(had, item_groups(had)))
    # Items without any evidence of the user's own rank by popularity, so the first k of a group will do.
    by_users = [F.desc("users"), "item"]
    in_group = (items.withColumn("_nth", F.row_number().over(Window.partitionBy("group").orderBy(*by_users)))
                .where(F.col("_nth") <= k).select("group", F.col("item").alias("next_item")))
    small = items.groupBy("group").count().where(F.col("count") < k).select("group")
    anywhere = items.orderBy(*by_users).limit(2 * k).select(F.col("item").alias("next_item"))
    groups = items.select("item", "group")
    filled = groups.join(in_group, "group").unionByName(
        groups.join(small, "group", "left_semi").crossJoin(F.broadcast(anywhere)))  # at most 2k rows
    near = F.col("group") == F.col("_group")
    leads = (_leads(had, moves, neighbours).unionByName(filled.select("item", "next_item", F.lit(0.0).alias("share")))
             .groupBy("item", "next_item").agg(F.max("share").alias("share"))
             .join(groups.withColumnRenamed("group", "_group"), "item")
             .join(items.withColumnRenamed("item", "next_item"), "next_item")
             .select("item", "next_item", "share", "users", F.when(near, F.col("popular")).alias("popular")))
    likely = reduce(lambda a, b: a + b, [F.col(e) * w for e, w in zip(EVIDENCE, weights, strict=True)])
    scored = (_evidence(had, leads, _blocks(had, neighbours))
              .withColumn("score", F.coalesce(likely, F.lit(0.0))))  # other groups' items have no popularity here
    order = Window.partitionBy("_block", "user_id").orderBy(F.desc("score"), *by_users)
    return (scored.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k)
            .select("user_id", "rnk", "item", "score"))
