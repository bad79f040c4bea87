"""Jobs over the user-behaviour feed: parsing, histories, buffers, totals, reach and offsets.

Records are ``ts<TAB>user<TAB>item`` with ts in epoch milliseconds. A replayed copy of a record
(same partition and offset) counts once, except where counting distinct values makes copies
irrelevant, in which case the dedupe shuffle is skipped.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.records import behaviour_events, parse_behaviour
from rivulet.functions.timefmt import (day_start, floor_to_seconds, month_text, utc_date, utc_date_of_millis,
                                       utc_text)
from rivulet.operators import history as hist
from rivulet.operators import offsets as offs
from rivulet.operators.keyed_state import Strategy, count_and_latest, next_states, recent_times
from rivulet.operators.recommendations import fitted_weights, recommend
from rivulet.operators.relational import all_values, hash_sample, saved
from rivulet.operators.sequences import with_largest_so_far, with_previous
from rivulet.sources.feeds import distinct_records
from rivulet.sources.tables import read_feed, read_table

FEED = "behaviour_feed"
HISTORY_NOW = datetime(2024, 3, 31, tzinfo=timezone.utc)     # clock of the history merge
SNAPSHOT = datetime(2024, 3, 1, tzinfo=timezone.utc)         # when stored histories are read
RESUME_BEFORE = datetime(2024, 3, 16, tzinfo=timezone.utc)   # records before this were consumed
RECOMMEND_AT = datetime(2024, 3, 25, tzinfo=timezone.utc)  # recommendations use events before this
HISTORY_WINDOW = timedelta(hours=72)
HISTORY_CAP = 25
ARRIVAL = ("broker_ts", "partition_id", "offset_id")
# Two days short of the largest timestamp, in milliseconds, so that day bounds fit as well.
MAX_EVENT_MS = (2**63 - 1) // 1000 - 2 * 86_400_000


def _ms(t: datetime) -> int:
    return int(t.timestamp() * 1000)


EVENT_COLUMNS = ("partition_id", "offset_id", "broker_ts", "ts_ms", "user_id", "item")


def records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct behaviour-feed records."""
    return distinct_records(read_feed(spark, base, FEED))


def events(spark: SparkSession, base: str, dedupe: bool = True) -> DataFrame:
    """Behaviour events: partition_id, offset_id, broker_ts, ts_ms, user_id and item.

    Replayed copies are identical rows, so parsing before removing them gives the same events;
    the dedupe shuffle then moves a few typed columns of valid records instead of raw payloads.
    """
    ev = behaviour_events(read_feed(spark, base, FEED, spread=True)).select(*EVENT_COLUMNS)
    return ev.distinct() if dedupe else ev


def parse_behaviour_events(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record with its parse status; ts_ms, user_id and item for 'ok' records."""
    parsed = parse_behaviour(read_feed(spark, base, FEED, spread=True))
    return parsed.select("partition_id", "offset_id", "status", "ts_ms", "user_id", "item").distinct()


def behaviour_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine rows: records that do not parse as events, with the reason."""
    parsed = parse_behaviour(read_feed(spark, base, FEED))
    return parsed.filter(F.col("status") != "ok").select("topic", "partition_id", "offset_id", "msg_key",
                                                         "msg_value", "broker_ts", "status").distinct()


def frequency_buffer(spark: SparkSession, base: str, window: timedelta = HISTORY_WINDOW,
                     cap: int = HISTORY_CAP) -> DataFrame:
    """Per (user_id, item), the last ``cap`` event times in arrival order, expired prefixes trimmed."""
    ev = events(spark, base).select("user_id", "item", F.col("ts_ms").alias("ts"), *ARRIVAL)
    return hist.frequency_buffers(ev, int(window.total_seconds() * 1000), cap, ARRIVAL)


STRATEGIES = (
    Strategy("frequency", ("user_id", "item"), ("ts_ms",), recent_times(int(HISTORY_WINDOW.total_seconds() * 1000), HISTORY_CAP)),
    Strategy("activity", ("user_id",), ("ts_ms",), count_and_latest))


def keyed_state_strategy(spark: SparkSession, base: str, strategies: tuple[Strategy, ...] = STRATEGIES) -> DataFrame:
    """The final state of every key under each strategy, over 3-second arrival batches of events.

    ``frequency`` keeps the latest event times per user and item, ``activity`` the number of events and
    the latest time per user.
    """
    ev = events(spark, base)
    results = [next_states(ev, s).select(
        F.lit(s.name).alias("strategy"), *[F.col(c) if c in s.keys else F.lit(None).cast(ev.schema[c].dataType).alias(c)
                                           for c in ("user_id", "item")], "state") for s in strategies]
    return reduce(DataFrame.unionByName, results)


def history_lookup(spark: SparkSession, base: str, snapshot: datetime = SNAPSHOT) -> DataFrame:
    """For every user with events, their stored history if still live at ``snapshot``, else null."""
    users = events(spark, base, dedupe=False).select("user_id").distinct()
    stored = (read_table(spark, base, "user_history").filter(F.col("expires_at") > F.lit(snapshot))
              .select("user_id", F.filter("history", lambda e: e["ts"] > 0).alias("history")))
    return users.join(stored, "user_id", "left")


def history_state_audit(spark: SparkSession, base: str, snapshot: datetime = SNAPSHOT,
                        cap: int = HISTORY_CAP) -> DataFrame:
    """Per stored history: entry count, non-positive times, entries over the per-item cap, order, expiry."""
    h = read_table(spark, base, "user_history")
    entries = F.coalesce(F.col("history"), F.array().cast(f"array<{hist.ENTRY}>"))
    items = F.array_sort(F.transform(entries, lambda e: e["item"]))
    start = F.struct(F.lit(None).cast("bigint").alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("over"))

    def step(acc, x):
        run = F.when(x.eqNullSafe(acc["prev"]), acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(x.alias("prev"), run.alias("run"),
                        (acc["over"] + F.when(run > cap, 1).otherwise(0)).alias("over"))

    over = F.aggregate(items, start, step, lambda acc: acc["over"])
    return h.select(
        "user_id",
        F.size(entries).alias("n_entries"),
        F.size(F.filter(entries, lambda e: e["ts"] <= 0)).alias("n_nonpositive"),
        over.alias("n_over_cap"),
        (F.array_sort(entries) == entries).alias("sorted"),
        (F.col("expires_at") <= F.lit(snapshot)).alias("expired"))


def user_daily_items(spark: SparkSession, base: str) -> DataFrame:
    """Per (user_id, UTC day of the event time), the sorted items of every event that day.

    Events too far off for a date (5.8 million years) share the day null.

    Events are first counted per (user, day, item), so a hot user's day is gathered as its
    distinct items with repeat counts rather than one row per event, then expanded in order.
    """
    ev = events(spark, base).withColumn("day", utc_date_of_millis("ts_ms"))
    per_item = ev.groupBy("user_id", "day", "item").agg(F.count("*").alias("n"))
    gathered = per_item.groupBy("user_id", "day").agg(F.sort_array(F.collect_list(F.struct("item", "n"))).alias("_c"))
    items = F.flatten(F.transform("_c", lambda e: F.array_repeat(e["item"], e["n"].cast("int"))))
    return gathered.select("user_id", "day", items.alias("items"))


def top_items_per_user(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Per user, the ``k`` items with the most events (ties to the smaller item)."""
    counts = events(spark, base).groupBy("user_id", "item").agg(F.count("*").alias("events"))
    w = Window.partitionBy("user_id").orderBy(F.desc("events"), F.asc("item"))
    ranked = counts.withColumn("rnk", F.row_number().over(w)).filter(F.col("rnk") <= k)
    return ranked.select("user_id", "rnk", "item", "events")


def _by_day(ts: str = "ts_ms") -> Column:
    """The day of an event time as a number, which cuts a busy user's events into pieces."""
    return F.floor(F.col(ts) / F.lit(86_400_000))


def _moves(ev: DataFrame) -> DataFrame:
    """(item, next_item) for each event directly followed, in time, by one of the same user with another item."""
    followed = with_previous(ev, "user_id", ["ts_ms", "partition_id", "offset_id"], ["item"], _by_day())
    return followed.select(F.col("previous.item").alias("item"), F.col("item").alias("next_item")).where("item != next_item")


def next_item_candidates(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per item, the ``k`` items that users most often turn to next, with their share of all transitions.

    A transition is an event directly followed, in time, by an event of the same user with another item.
    """
    moves = _moves(events(spark, base).select("user_id", "item", "ts_ms", "partition_id", "offset_id"))
    pairs = moves.groupBy("item", "next_item").agg(F.count("*").alias("transitions"))
    w = Window.partitionBy("item").orderBy(F.desc("transitions"), "next_item")
    ranked = pairs.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k)
    totals = moves.groupBy("item").agg(F.count("*").alias("_all"))
    return ranked.join(totals, "item").select("item", "rnk", "next_item", "transitions",
                                              (F.col("transitions") / F.col("_all")).alias("share"))


def recommended_items(spark: SparkSession, base: str, cut: datetime = RECOMMEND_AT, tune: timedelta = timedelta(days=7),
                      k: int = 10) -> DataFrame:
    """For every user with events before ``cut``, the ``k`` items they are likeliest to turn to from then on.

    Only events before ``cut`` are learned from. What users did in the last ``tune`` of them decides how much
    a user's own habits, usual next items and popularity weigh.
    """
    ev = saved(events(spark, base).where(F.col("ts_ms") < _ms(cut)).select("user_id", "item", "ts_ms", "partition_id", "offset_id"))

    def learned(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (saved(rows.groupBy("user_id", "item").agg(F.count("*").alias("n"))),
                saved(_moves(rows).groupBy("item", "next_item").agg(F.count("*").alias("n"))))

    recent = F.col("ts_ms") >= _ms(cut - tune)
    weights = fitted_weights(*learned(ev.where(~recent)), ev.where(recent).select("user_id", "item").distinct())
    return recommend(*learned(ev), weights, k)


def user_sessions(spark: SparkSession, base: str, silence: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Each user's visits: runs of events with no more than ``silence`` between them, by event time.

    Events without a positive time are left out.
    """
    ev = events(spark, base).select("user_id", "item", "ts_ms", "partition_id", "offset_id").where("ts_ms > 0")
    order = ["ts_ms", "partition_id", "offset_id"]
    ev = with_previous(ev, "user_id", order, ["ts_ms"], _by_day())
    quiet = F.col("ts_ms") - F.col("previous.ts_ms") > int(silence.total_seconds() * 1000)
    ev = ev.withColumn("_opens", F.when(F.col("previous").isNull() | quiet, F.col("ts_ms")))
    ev = with_largest_so_far(ev, "user_id", order, "_opens", "start_ts", _by_day())
    return ev.groupBy("user_id", "start_ts").agg(
        F.max("ts_ms").alias("end_ts"), F.count("*").alias("events"), F.count_distinct("item").alias("items"))


def features_at_event(spark: SparkSession, base: str, window: timedelta = HISTORY_WINDOW, cap: int = HISTORY_CAP) -> DataFrame:
    """For every event, what the user's history held when it arrived: counts by item and in all, and the latest time."""
    return hist.features_on_arrival(events(spark, base), int(window.total_seconds() * 1000), cap)


def event_time_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Each event with its UTC time text, day, month and [day_start, day_end) bounds.

    These are null for an event whose time is too far off for a timestamp (292,000 years).
    """
    readable = F.when(F.col("ts_ms").between(-MAX_EVENT_MS, MAX_EVENT_MS), F.col("ts_ms"))
    ev = events(spark, base).withColumn("event_time", F.timestamp_millis(readable))
    ev = ev.withColumn("day", utc_date("event_time"))
    return ev.select("partition_id", "offset_id", "event_time", utc_text("event_time").alias("time_text"),
                     "day", month_text("day").alias("month"), day_start("day").alias("day_start"),
                     day_start(F.date_add("day", 1)).alias("day_end"))


def late_event_report(spark: SparkSession, base: str, late_ms: int = 3_600_000) -> DataFrame:
    """Per arrival day: events, late ones (over ``late_ms``), ones from the future, worst lateness."""
    ev = events(spark, base)
    # A difference beyond 64 bits counts as the largest one.
    most = F.when(F.col("ts_ms") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63 - 1)))
    lateness = F.coalesce(F.try_subtract(F.unix_millis("broker_ts"), F.col("ts_ms")), most)
    ev = ev.withColumn("day", utc_date("broker_ts")).withColumn("_late", lateness)
    return ev.groupBy("day").agg(
        F.count("*").alias("events"),
        F.count(F.when(F.col("_late") > late_ms, 1)).alias("late_events"),
        F.count(F.when(F.col("_late") < 0, 1)).alias("future_events"),
        F.max("_late").alias("max_lateness_ms"))


def running_total_all(spark: SparkSession, base: str) -> DataFrame:
    """After each daily batch, the running event total of every item seen so far.

    Each item is expanded over the days with events, from its first one.
    """
    ev = events(spark, base).withColumn("day", utc_date("broker_ts"))
    counts = ev.groupBy("item", "day").agg(F.count("*").alias("cnt"))
    first = counts.groupBy("item").agg(F.min("day").alias("first_day")).withColumn("days", all_values(ev, "day"))
    grid = first.select("item", F.explode(F.filter("days", lambda d: d >= F.col("first_day"))).alias("day"))
    filled = grid.join(counts, ["item", "day"], "left").fillna(0, ["cnt"])
    w = Window.partitionBy("item").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("day", "item", F.sum("cnt").over(w).cast("bigint").alias("total"))


def running_total_changed(spark: SparkSession, base: str, bucket_seconds: int = 3600) -> DataFrame:
    """One row per event with the running count of its item in arrival order.

    The count is split in two so a hot item is never ranked in one task: events before the
    event's hour come from a small per-(item, hour) cumulative table, and the position within
    the hour from a window partitioned by (item, hour).
    """
    ev = events(spark, base).withColumn("_bucket", floor_to_seconds("broker_ts", bucket_seconds))
    per_bucket = ev.groupBy("item", "_bucket").agg(F.count("*").alias("_n"))
    wb = Window.partitionBy("item").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("item", "_bucket", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    wr = Window.partitionBy("item", "_bucket").orderBy(*ARRIVAL)
    ranked = ev.withColumn("_rn", F.row_number().over(wr))
    out = ranked.join(before, ["item", "_bucket"])
    return out.select("partition_id", "offset_id", "item", (F.col("_before") + F.col("_rn")).cast("bigint").alias("running"))


def item_daily_users(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users per (item, UTC day of arrival). Copies need no dedupe here."""
    ev = events(spark, base, dedupe=False).withColumn("day", utc_date("broker_ts"))
    return ev.groupBy("item", "day").agg(F.count_distinct("user_id").alias("users"))


def approx_item_daily_users(spark: SparkSession, base: str, lg_entries: int = 14) -> DataFrame:
    """Approximate distinct users per (item, day) with a theta sketch (exact below 2^lg entries)."""
    ev = events(spark, base, dedupe=False).withColumn("day", utc_date("broker_ts"))
    return ev.groupBy("item", "day").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_entries)).cast("double").alias("approx_users"))


def approx_daily_active_users(spark: SparkSession, base: str, lg_entries: int = 16) -> DataFrame:
    """Approximate distinct active users per UTC day of arrival."""
    ev = events(spark, base, dedupe=False).withColumn("day", utc_date("broker_ts"))
    return ev.groupBy("day").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_entries)).cast("double").alias("approx_users"))


def behaviour_history_update(spark: SparkSession, base: str, now: datetime = HISTORY_NOW,
                             window: timedelta = HISTORY_WINDOW, cap: int = HISTORY_CAP) -> DataFrame:
    """New history of every user touched by the feed: stored entries and events merged,
    invalid and expired entries dropped, the newest ``cap`` per item kept."""
    ev = events(spark, base).select("user_id", "item", F.col("ts_ms").alias("ts"))
    stored = read_table(spark, base, "user_history")
    merged = hist.merge_history(ev, stored, _ms(now), int(window.total_seconds() * 1000), cap)
    return merged.select("user_id", "history", F.lit(now + timedelta(days=3)).alias("expires_at"))


def behaviour_sample(spark: SparkSession, base: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of distinct records, decided per record key."""
    feed = read_feed(spark, base, FEED).select("partition_id", "offset_id")
    return hash_sample(feed, ["partition_id", "offset_id"], fraction, seed).distinct()


def dedupe_behaviour_records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rows of the feed, comparing every column."""
    return read_feed(spark, base, FEED).distinct()


def offset_ledger(spark: SparkSession, base: str, batch_seconds: int = 3) -> DataFrame:
    """Per non-empty 3-second batch and partition: first offset, exclusive end and record count."""
    return offs.offset_ledger(read_feed(spark, base, FEED), batch_seconds)


def resume_from_saved_offsets(spark: SparkSession, base: str, before: datetime = RESUME_BEFORE) -> DataFrame:
    """Records a consumer must still read when restarted from offsets saved before ``before``."""
    feed = read_feed(spark, base, FEED)
    starts = offs.saved_offsets(feed, before)
    todo = offs.records_to_read(feed.select("partition_id", "offset_id").distinct(), starts)
    return todo.select("partition_id", "offset_id")
