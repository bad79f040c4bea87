"""Per-user behaviour histories: bounded, expiring lists of (item, ts) events.

Both forms cap each (user, item) at a fixed number of entries. The cap is applied with a ranking
window, which Spark turns into a partial per-partition top-k before the shuffle
(``WindowGroupLimit``), so a hot user or item never ships more than ``cap`` rows per map task.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.arrow_rows import in_batches, rows_of

ENTRY = "struct<item:bigint,ts:bigint>"


def recent_history(entries: DataFrame, cutoff_ms: int, cap: int) -> DataFrame:
    """Per user, the newest ``cap`` entries per item with ``ts >= cutoff_ms`` and ``ts > 0``.

    ``entries`` has (user_id, item, ts). Equal ts are separate entries. Output is one row per
    user with entries, ``history`` ascending by (item, ts).
    """
    live = entries.filter((F.col("ts") > 0) & (F.col("ts") >= F.lit(cutoff_ms)))
    w = Window.partitionBy("user_id", "item").orderBy(F.desc("ts"))
    kept = live.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cap)
    return (kept.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("item").cast("bigint").alias("item"),
                                                      F.col("ts").cast("bigint").alias("ts")))).alias("history")))


def stored_entries(history: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Explode stored histories to (user_id, item, ts); optionally only for ``users``."""
    if users is not None:
        history = history.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return (history.select("user_id", F.explode_outer("history").alias("e"))
            .filter(F.col("e").isNotNull())
            .select("user_id", F.col("e.item").alias("item"), F.col("e.ts").alias("ts")))


def merge_history(events: DataFrame, history: DataFrame, now_ms: int, window_ms: int,
                  cap: int) -> DataFrame:
    """Merge events (user_id, item, ts) into the stored histories of the users they touch."""
    touched = events.select("user_id").distinct()
    pooled = events.select("user_id", "item", "ts").unionByName(stored_entries(history, touched))
    return recent_history(pooled, now_ms - window_ms, cap)


def _trim_and_append(buf: Column, ts: Column, cutoff: Column, cap: int) -> Column:
    """Drop the buffer's front while below ``cutoff``, append ``ts``, keep the last ``cap``."""
    first_live = F.array_position(F.transform(buf, lambda x: x >= cutoff), True)
    trimmed = F.when(first_live == 0, F.array().cast("array<bigint>")).otherwise(
        F.slice(buf, first_live.cast("int"), F.size(buf)))
    grown = F.concat(trimmed, F.array(ts))
    return F.slice(grown, F.greatest(F.size(grown) - cap + 1, F.lit(1)), cap)


def frequency_buffers(events: DataFrame, window_ms: int, cap: int,
                      order_cols=("broker_ts", "partition_id", "offset_id")) -> DataFrame:
    """Per (user_id, item), the last ``cap`` event times in arrival order, trimming expired prefixes.

    Each arrival removes entries from the buffer's front while they are below its cutoff
    (arrival time in ms minus ``window_ms``), appends the event's ts unchecked and keeps the last
    ``cap`` entries. Arrival cutoffs never decrease, so two runs of this process agree from ``cap``
    arrivals after they start: the final buffer depends only on the last ``2 * cap`` arrivals.
    Those are picked with a partial top-k window and folded in order inside the JVM.
    """
    depth = 2 * cap + 1
    w = Window.partitionBy("user_id", "item").orderBy(*[F.desc(c) for c in order_cols])
    recent = (events.withColumn("_cutoff", F.unix_millis("broker_ts") - F.lit(window_ms))
              .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= depth))
    grouped = recent.groupBy("user_id", "item").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_rn").alias("rn"), F.col("ts").cast("bigint").alias("ts"),
                                             F.col("_cutoff").alias("cutoff"))), asc=False).alias("_ev"))
    folded = F.aggregate("_ev", F.array().cast("array<bigint>"),
                         lambda acc, e: _trim_and_append(acc, e["ts"], e["cutoff"], cap))
    return grouped.select("user_id", "item", folded.alias("buffer"))


FEATURES = ("partition_id int, offset_id bigint, user_id string, item bigint, ts bigint, item_events int, "
            "user_events bigint, user_items bigint, last_ts bigint")


def _features(rows: Iterator[tuple], window_ms: int, cap: int) -> Iterator[tuple]:
    """The features of one user's events, given in order of arrival.

    Cutoffs never decrease, so an event time that has expired once can be forgotten.
    """
    live: list[tuple[int, int]] = []
    per_item: Counter[int] = Counter()
    capped, latest = 0, None
    for partition, offset, user, item, ts, arrival in rows:
        cutoff = arrival - window_ms
        while live and live[0][0] < cutoff:
            gone = heapq.heappop(live)[1]
            capped -= per_item[gone] <= cap
            per_item[gone] -= 1
            if not per_item[gone]:
                del per_item[gone]
        yield (partition, offset, user, item, ts, min(per_item.get(item, 0), cap), capped, len(per_item),
               latest if live else None)
        if ts > 0:
            heapq.heappush(live, (ts, item))
            per_item[item] += 1
            capped += per_item[item] <= cap
            latest = ts if latest is None else max(latest, ts)


def features_on_arrival(events: DataFrame, window_ms: int, cap: int) -> DataFrame:
    """For every event, features of the events of its user that had arrived before it.

    Only those with a positive time no older than ``window_ms`` before the arrival count.
    ``item_events`` is their number for the event's item, at most ``cap``; ``user_events`` the sum of these
    numbers over all items; ``user_items`` the number of items; ``last_ts`` the latest time, null if there is
    none. Events stream through a task in order of user and arrival; memory holds one user's live ones.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(FEATURES))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users = groupby(rows_of(batches), itemgetter(2))
        return in_batches((row for _, rows in users for row in _features(rows, window_ms, cap)), schema)

    ordered = events.repartition("user_id").sortWithinPartitions("user_id", "broker_ts", "partition_id", "offset_id")
    return ordered.select("partition_id", "offset_id", "user_id", "item", F.col("ts_ms").alias("ts"),
                          F.unix_millis("broker_ts")).mapInArrow(features, FEATURES)
