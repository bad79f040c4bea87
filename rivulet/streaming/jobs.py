"""Streaming forms of the jobs, as ``foreachBatch`` processors over topic-feed or file streams.

Each job keeps its outputs and state under one folder (by default inside the session's shared
checkpoint folder) and its stream checkpoint beside them. Outputs are written per batch id (see
``rivulet.streaming.sinks``), so a batch replayed after a failure replaces its own output, and a
restarted query resumes after the last committed batch without applying one twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.records import behaviour_events, parse_behaviour, parse_contact, validate_reviews
from rivulet.functions.segment import segmenter_for
from rivulet.functions.timefmt import floor_to_seconds, month_text, utc_date
from rivulet.operators import alarms, cells as cell_ops, history as hist
from rivulet.operators.keyed_state import Strategy, next_states
from rivulet.operators.offset_ranges import SEEN, with_records, with_seen
from rivulet.operators.relational import in_order
from rivulet.operators.spam import expand_rules, spam_verdict
from rivulet.operators.words import word_counts
from rivulet.plans.contacts import card
from rivulet.plans.logs import parse_log_lines
from rivulet.plans.reviews import alarm_table_rows
from rivulet.session import checkpoint_root
from rivulet.streaming.sinks import (Refreshing, batch_path, latest_per_key, read_batches, read_or_empty, write_batch,
                                     write_text_batch)


def job_folder(spark: SparkSession, name: str) -> str:
    """``<spark.checkpoint.dir>/<name>``: where a streaming job keeps outputs, state and progress."""
    return f"{checkpoint_root(spark)}/{name}"


def start(stream: DataFrame, process, folder: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Run ``process(batch_df, batch_id)`` per micro-batch with its checkpoint in ``folder``.

    The default trigger processes what is available now and stops (``availableNow``); pass e.g.
    ``{"processingTime": "3 seconds"}`` for a continuous run.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_on_new(feed: DataFrame, process, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """``start`` for topic feeds: ``process`` gets each record once, however late it or a copy arrives.

    The offsets processed so far are kept as ranges per partition under ``offsets``, written after the
    batch's output. A batch that is replayed after a failure starts from the same ranges.
    """
    def once(batch: DataFrame, batch_id: int) -> None:
        seen = offsets_before(batch.sparkSession, folder, batch_id)
        new = with_seen(batch.distinct(), seen).where("NOT seen").drop("seen").persist()
        process(new, batch_id)
        write_batch(with_records(seen, new), f"{folder}/offsets", batch_id)
        new.unpersist()

    return start(feed, once, folder, trigger)


def offsets_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The ranges of offsets processed before a batch."""
    return read_or_empty(spark, batch_path(f"{folder}/offsets", batch_id - 1), SEEN)


# --- log triage -----------------------------------------------------------------------------

def log_file_lines(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of lines of files ``<log_dir>/<host>/<yyyyMMdd>.log``, to be numbered by ``with_line_numbers``.

    Each file is read once, in pieces if it is large. Carriage returns stay in the line.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{log_dir.rstrip('/')}/*/*.log").select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece"))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """``host, file_name, line_no, line`` of file lines as they were read, numbered from 1 in each file.

    ``lines`` has ``line, path`` and ``piece``, the place in the file at which its piece starts. Lines of a piece are
    read in order, so the lines of earlier pieces are all that is missing to their numbers.
    """
    read = lines.withColumn("_id", F.monotonically_increasing_id())
    pieces = read.groupBy("path", "piece").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("path").orderBy("piece")) - F.col("_n")
    numbered = read.join(F.broadcast(pieces.withColumn("_earlier", earlier)), ["path", "piece"])  # one row per piece
    parts = F.split("path", "/")
    return numbered.select(F.element_at(parts, -2).alias("host"), F.element_at(parts, -1).alias("file_name"),
                           (F.col("_earlier") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"), "line")


# SQL run on each parsed micro-batch of log lines (registered as the view ``log_batch``).
IMPORTANT_LINES_SQL = """
SELECT host, file_name, line_no, log_level, method, content
FROM log_batch
WHERE log_level IN ('[error]', '[warn]')
"""


def log_triage_stream(spark: SparkSession, log_dir: str, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Append '[error]'/'[warn]' lines of new log files to ``important``; short lines go to ``rejects``.

    Each micro-batch is parsed, registered as a temporary view and filtered with SQL.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()  # both uses need the same pieces
        parsed = parse_log_lines(with_line_numbers(lines)).persist()
        write_batch(parsed.filter(F.col("status") != "ok").select("host", "file_name", "line_no", "line"),
                    f"{folder}/rejects", batch_id)
        parsed.createOrReplaceTempView("log_batch")
        write_batch(batch.sparkSession.sql(IMPORTANT_LINES_SQL), f"{folder}/important", batch_id)
        parsed.unpersist()
        lines.unpersist()

    return start(log_file_lines(spark, log_dir), process, folder, trigger)


# --- behaviour history ----------------------------------------------------------------------

HISTORY_SCHEMA = "user_id string, history array<struct<item:bigint,ts:bigint>>, expires_at timestamp"


def _latest_snapshot(spark: SparkSession, folder: str, before: int | None) -> int | None:
    ids = read_batches(spark, f"{folder}/snapshot_ids", "upto int")
    if before is not None:
        ids = ids.filter(F.col("upto") < before)
    return ids.agg(F.max("upto")).first()[0]


def current_state(spark: SparkSession, folder: str, schema: str, keys: list[str],
                  before: int | None = None) -> DataFrame:
    """Keyed state: each key's row from the newest batch that wrote it, as of batch ``before``.

    Reads the newest snapshot taken before ``before`` plus the batch outputs after it (pruned
    on ``batch_id``), so the work per batch does not grow with the number of past batches.
    """
    upto = _latest_snapshot(spark, folder, before)
    log = read_batches(spark, f"{folder}/state", schema, before=before)
    if upto is not None:
        snap = spark.read.schema(schema).parquet(batch_path(f"{folder}/snapshots", upto))
        log = log.filter(F.col("batch_id") > upto).unionByName(snap.withColumn("batch_id", F.lit(upto)))
    return latest_per_key(log, keys).drop("batch_id")


def snapshot_state(spark: SparkSession, folder: str, schema: str, keys: list[str], upto: int) -> None:
    """Write the full state as of batch ``upto`` as a snapshot, then record its id.

    Written to its own folder with overwrite, so a replayed batch rewrites the same snapshot.
    """
    write_batch(current_state(spark, folder, schema, keys, before=upto + 1), f"{folder}/snapshots", upto)
    write_batch(spark.createDataFrame([(upto,)], "upto int"), f"{folder}/snapshot_ids", upto)


def current_histories(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """Current stored history per user."""
    return current_state(spark, folder, HISTORY_SCHEMA, ["user_id"], before)


def snapshot_histories(spark: SparkSession, folder: str, upto: int) -> None:
    snapshot_state(spark, folder, HISTORY_SCHEMA, ["user_id"], upto)


def history_update_stream(spark: SparkSession, feed: DataFrame, folder: str, initial: DataFrame | None = None,
                          now: datetime | None = None, window: timedelta = timedelta(hours=72), cap: int = 25,
                          snapshot_every: int = 50, trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of behaviour records into the stored histories of the users it touches.

    ``initial`` (user_id, history, expires_at) seeds the state as batch -1. Each batch writes new
    rows only for touched users with a non-empty result; records that do not parse go to
    ``rejects``. ``now`` fixes the clock (default: the batch's processing time). Every
    ``snapshot_every`` batches the full state is snapshotted so later reads start from it.
    """
    if initial is not None:
        write_batch(initial.select("user_id", "history", "expires_at"), f"{folder}/state", -1)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_behaviour(batch).persist()
        write_batch(parsed.filter(F.col("status") != "ok").drop("ts_ms", "user_id", "item"),
                    f"{folder}/rejects", batch_id)
        events = parsed.filter(F.col("status") == "ok").select("user_id", "item", F.col("ts_ms").alias("ts"))
        clock = now or datetime.now().astimezone()
        stored = current_histories(spark, folder, before=batch_id)
        merged = hist.merge_history(events, stored, int(clock.timestamp() * 1000),
                                    int(window.total_seconds() * 1000), cap)
        write_batch(merged.select("user_id", "history", F.lit(clock + timedelta(days=3)).alias("expires_at")),
                    f"{folder}/state", batch_id)
        parsed.unpersist()
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            snapshot_histories(spark, folder, batch_id)

    return start_on_new(feed, process, folder, trigger)


# --- keyed state with strategies of the user ---------------------------------------------------

def _state_schema(events: DataFrame, strategy: Strategy) -> str:
    return ", ".join([*(f"`{k}` {events.schema[k].dataType.simpleString()}" for k in strategy.keys), "state array<bigint>"])


def keyed_state_stream(spark: SparkSession, feed: DataFrame, folder: str, strategy: Strategy, parse=behaviour_events,
                       batch_seconds: int = 3, snapshot_every: int = 50, trigger: dict | None = None) -> StreamingQuery:
    """Run a strategy over a feed; ``parse`` turns records into rows with the strategy's columns.

    Each micro-batch is cut into arrival batches of ``batch_seconds``, as in the job over a table, and writes the new
    states of the keys it touched. ``keyed_states`` reads the current ones, also after a restart.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        events = parse(batch)
        schema, keys = _state_schema(events, strategy), list(strategy.keys)
        before = current_state(spark, folder, schema, keys, before=batch_id)
        write_batch(next_states(events, strategy, before, batch_seconds), f"{folder}/state", batch_id)
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            snapshot_state(spark, folder, schema, keys, batch_id)

    return start_on_new(feed, process, folder, trigger)


def keyed_states(spark: SparkSession, folder: str, strategy: Strategy) -> DataFrame:
    """The current state of every key: the key columns and ``state``."""
    schema = read_batches(spark, f"{folder}/state").drop("batch_id").schema
    return current_state(spark, folder, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), list(strategy.keys))


# --- comment dictionary counts -------------------------------------------------------------

def dictionary_segmenter(dict_df_loader) -> Refreshing:
    """A dictionary segmenter rebuilt from the dictionary table when reloaded."""
    return lambda: segmenter_for(dict_df_loader())


def daily_word_frequency_stream(spark: SparkSession, feed: DataFrame, dict_loader, folder: str,
                                refresh_seconds: float = 300, trigger: dict | None = None) -> StreamingQuery:
    """Per batch, comments containing each dictionary word per UTC day, kept as additive deltas.

    The dictionary is re-read once it is ``refresh_seconds`` old. ``daily_word_frequency_table``
    sums the deltas; ``compact_daily_word_frequency`` writes them as a table partitioned by month.
    """
    seg = Refreshing(dictionary_segmenter(dict_loader), refresh_seconds)

    def process(batch: DataFrame, batch_id: int) -> None:
        recs = batch.filter(F.col("msg_value") != "")
        words = recs.select(utc_date("broker_ts").alias("day"),
                            F.explode(F.array_distinct(seg.get().dictionary_tokens("msg_value"))).alias("word"))
        deltas = words.groupBy("word", "day").agg(F.count("*").alias("doc_count"))
        write_batch(deltas.withColumn("month", month_text("day")), f"{folder}/deltas", batch_id)

    return start_on_new(feed, process, folder, trigger)


def daily_word_frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    deltas = read_batches(spark, f"{folder}/deltas", "word string, day date, doc_count bigint, month string")
    return deltas.groupBy("word", "day", "month").agg(F.sum("doc_count").alias("doc_count")).select(
        "word", "day", "doc_count", "month")


MONTH_SCHEMA = "word string, day date, doc_count bigint, month string, upto int"


def _newest_months(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of each month; ``upto`` is the last batch in it."""
    table = read_or_empty(spark, table_path, MONTH_SCHEMA).select(
        "word", "day", "doc_count", F.col("month").cast("string").alias("month"), "upto")
    newest = table.groupBy("month").agg(F.max("upto").alias("upto"))
    return table.join(F.broadcast(newest), ["month", "upto"])  # one row per month


def compact_daily_word_frequency(spark: SparkSession, folder: str, table_path: str) -> None:
    """Add the counts of new batches to a table partitioned by month, unique on (word, day).

    Only months with new counts are written, as a new version beside the old one. Without new batches
    nothing changes, so the job can be repeated at any time.
    """
    old = _newest_months(spark, table_path)
    done = old.select("month", "upto").distinct()
    new = read_batches(spark, f"{folder}/deltas", "word string, day date, doc_count bigint, month string").withColumn(
        "month", F.col("month").cast("string"))
    new = new.join(F.broadcast(done), "month", "left").where(F.col("batch_id") > F.coalesce("upto", F.lit(-1))).drop("upto").persist()
    last = new.agg(F.max("batch_id")).first()[0]
    if last is not None:
        kept = old.join(new.select("month").distinct(), "month", "left_semi")
        columns = ["word", "day", "doc_count", "month"]
        months = kept.select(*columns).unionByName(new.select(*columns)).groupBy("word", "day", "month").agg(
            F.sum("doc_count").alias("doc_count"))
        months.withColumn("upto", F.lit(last)).write.mode("append").partitionBy("month", "upto").parquet(table_path)
    new.unpersist()


def read_daily_word_frequency(spark: SparkSession, table_path: str) -> DataFrame:
    """The compacted table: word, day, doc_count and the month as 'yyyyMM' text."""
    return _newest_months(spark, table_path).select("word", "day", "doc_count", "month")


# --- threshold alarms -----------------------------------------------------------------------

COUNTER_SCHEMA = "game_id int, rule_id int, keyword string, count bigint"


def threshold_alarm_stream(spark: SparkSession, reviews_feed: DataFrame, folder: str, rules_loader, games_loader,
                           dict_loader, spam_loader=None, batch_seconds: int = 3, rule_refresh_seconds: float = 1800,
                           game_refresh_seconds: float = 3600, trigger: dict | None = None) -> StreamingQuery:
    """The review monitor as one stream: raw review messages in, rows of the alarm table out.

    Reviews are validated, kept for monitored games, screened by the spam gate if ``spam_loader`` gives its
    patterns, and cut into tokens. Keyword counts carry across micro-batches, each of which is cut into arrival
    batches of ``batch_seconds``; a rule that reaches its threshold after one of them gives an alarm row.

    Counters are small (one row per active rule keyword), so each batch writes the whole counter
    table as its state. Rules are re-read every ``rule_refresh_seconds``: surviving
    (game, rule, keyword) counters keep their counts, new ones start at 0, removed ones go.
    """
    rules = Refreshing(lambda: alarms.active_rules(rules_loader()), rule_refresh_seconds)
    games = Refreshing(lambda: games_loader().filter(F.col("monitored")).select("game_id", "game_name"), game_refresh_seconds)
    seg = Refreshing(dictionary_segmenter(dict_loader), rule_refresh_seconds)
    spam = Refreshing(lambda: expand_rules(spark, spam_loader())[0], rule_refresh_seconds) if spam_loader else None

    def process(batch: DataFrame, batch_id: int) -> None:
        kw = alarms.rule_keywords(rules.get())
        reviews = validate_reviews(batch).filter(F.col("status") == "ok").join(games.get().select("game_id"), "game_id", "left_semi")
        if spam:
            reviews = spam_verdict(reviews, "review", spam.get()).filter(F.col("verdict") == "clean")
        reviews = reviews.withColumn("tokens", seg.get().tokens(F.regexp_replace("review", "\t", " ")))
        reviews = reviews.withColumn("batch_start", floor_to_seconds("broker_ts", batch_seconds))
        hits = alarms.keyword_hits(reviews, kw, keep=("batch_start",)).groupBy("rule_id", "batch_start", "keyword").agg(
            F.count("*").alias("hits"))
        before = read_or_empty(spark, batch_path(f"{folder}/state", batch_id - 1), COUNTER_SCHEMA)
        fired, counters = alarms.carried_alarms(hits, kw, before)
        write_batch(alarm_table_rows(fired, rules.get(), games.get()), f"{folder}/alarms", batch_id)
        write_batch(counters, f"{folder}/state", batch_id)

    return start_on_new(reviews_feed, process, folder, trigger)


# --- contacts, word counts, cells -----------------------------------------------------------

PROFILE_SCHEMA = ("name string, address string, address_at struct<broker_ts:timestamp,partition_id:int,offset_id:bigint>, "
                  "phone string, phone_at struct<broker_ts:timestamp,partition_id:int,offset_id:bigint>, "
                  "updated_at timestamp")


def contact_profile_stream(spark: SparkSession, feed: DataFrame, folder: str, snapshot_every: int = 50,
                           trigger: dict | None = None) -> StreamingQuery:
    """Upsert one profile per person per batch: the latest address and phone replace older ones.

    Each side keeps the arrival position (broker_ts, partition_id, offset_id) of its value, so a
    record that arrives in a later batch but is older in arrival order never overwrites a newer one.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        c = parse_contact(batch).filter(F.col("kind").isNotNull())
        at = F.struct("broker_ts", "partition_id", "offset_id")
        new = c.groupBy("name").agg(
            F.max_by(F.when(F.col("kind") == "address", F.col("payload")), F.when(F.col("kind") == "address", at)).alias("address"),
            F.max(F.when(F.col("kind") == "address", at)).alias("address_at"),
            F.max_by(F.when(F.col("kind") == "phone", F.col("payload")), F.when(F.col("kind") == "phone", at)).alias("phone"),
            F.max(F.when(F.col("kind") == "phone", at)).alias("phone_at"),
            F.max("broker_ts").alias("updated_at"))
        old = current_state(spark, folder, PROFILE_SCHEMA, ["name"], before=batch_id).join(
            new.select("name"), "name", "left_semi")
        o, n = old.alias("o"), new.alias("n")
        merged = o.join(n, "name", "full")

        def side(value, pos):
            newer = F.col(f"o.{pos}").isNull() | (F.col(f"n.{pos}").isNotNull() & (F.col(f"n.{pos}") > F.col(f"o.{pos}")))
            return (F.when(newer, F.col(f"n.{value}")).otherwise(F.col(f"o.{value}")).alias(value),
                    F.when(newer, F.col(f"n.{pos}")).otherwise(F.col(f"o.{pos}")).alias(pos))

        a_val, a_pos = side("address", "address_at")
        p_val, p_pos = side("phone", "phone_at")
        out = merged.select("name", a_val, a_pos, p_val, p_pos,
                            F.greatest(F.col("o.updated_at"), F.col("n.updated_at")).alias("updated_at"))
        write_batch(out, f"{folder}/state", batch_id)
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            snapshot_state(spark, folder, PROFILE_SCHEMA, ["name"], batch_id)

    return start_on_new(feed, process, folder, trigger)


def contact_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles: name, address, phone and updated_at."""
    return current_state(spark, folder, PROFILE_SCHEMA, ["name"]).select("name", "address", "phone", "updated_at")


def contact_card_stream(spark: SparkSession, feed: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Join addresses and phones arriving in the same micro-batch; write the batch's cards as text."""

    def process(batch: DataFrame, batch_id: int) -> None:
        c = parse_contact(batch).persist()
        write_batch(c.filter(F.col("status") != "ok").select("partition_id", "offset_id", "msg_value"),
                    f"{folder}/rejects", batch_id)
        addr = c.filter(F.col("kind") == "address").select("name", F.col("payload").alias("address"))
        phone = c.filter(F.col("kind") == "phone").select("name", F.col("payload").alias("phone"))
        write_text_batch(addr.join(phone, "name").select(card("name", "address", "phone").alias("card")),
                         f"{folder}/cards", batch_id, "card")
        c.unpersist()

    return start_on_new(feed, process, folder, trigger)


LEDGER_SCHEMA = "topic string, partition_id int, from_offset bigint, until_offset bigint"


def word_count_stream(spark: SparkSession, feed: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch: ranked word counts and the batch's offset ledger, as text lines of one output.

    Both are written by one job, so neither exists without the other. ``ranked_word_counts`` and
    ``saved_offsets`` read them back, the latter for a restart at exactly those positions.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        counts = word_counts(batch.filter(F.col("msg_value").isNotNull()), "msg_value")
        ranked = in_order(counts, [F.desc("cnt"), F.asc("word")], "rnk")
        ledger = batch.groupBy("topic", "partition_id").agg(
            F.min("offset_id").alias("from_offset"), (F.max("offset_id") + 1).alias("until_offset"))
        lines = ranked.select(F.lit("counts").alias("kind"), F.concat_ws("\t", "word", "cnt", "rnk").alias("value")).unionByName(
            ledger.select(F.lit("ledger").alias("kind"), F.to_json(F.struct("*")).alias("value")))
        write_batch(lines, f"{folder}/output", batch_id, "text", partition_by=("kind",))

    return start_on_new(feed, process, folder, trigger)


def ranked_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_id, word, cnt, rnk`` of every micro-batch."""
    f = F.split(F.col("value"), "\t")
    lines = read_batches(spark, f"{folder}/output", "value string, kind string", "text").where("kind = 'counts'")
    # A word may hold tabs itself; the count and the rank are the last two fields.
    word = F.array_join(F.slice(f, F.lit(1), F.size(f) - 2), "\t")
    return lines.select("batch_id", word.alias("word"), F.element_at(f, -2).cast("long").alias("cnt"), F.element_at(f, -1).cast("int").alias("rnk"))


def socket_word_count_stream(spark: SparkSession, host: str, port: int, folder: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Word counts per micro-batch (one second by default) of lines sent by a TCP peer.

    The socket source keeps no offsets, so lines sent while the query is down are lost; use a
    replayable source for anything that must survive restarts.
    """
    from rivulet.sources.feeds import socket_lines

    lines = socket_lines(spark, host, port).select(
        F.lit("socket").alias("topic"), F.lit(0).alias("partition_id"), F.lit(None).cast("bigint").alias("offset_id"),
        F.lit(None).cast("string").alias("msg_key"), F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = word_counts(batch.filter(F.col("msg_value").isNotNull()), "msg_value", drop_empty=True)
        write_batch(counts, f"{folder}/counts", batch_id)

    return start(lines, process, folder, trigger or {"processingTime": "1 second"})


def saved_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per (topic, partition_id), the offset to resume from: the largest committed until_offset."""
    lines = read_batches(spark, f"{folder}/output", "value string, kind string", "text").where("kind = 'ledger'")
    ledger = lines.select(F.inline(F.array(F.from_json("value", LEDGER_SCHEMA))))
    return ledger.groupBy("topic", "partition_id").agg(F.max("until_offset").alias("start_offset"))


def cell_word_count_stream(spark: SparkSession, feed: DataFrame, folder: str, batch_seconds: int = 2,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's word counts as new cell versions (version = batch end in epoch ms).

    Empty batches write nothing; a replayed batch rewrites the same versions.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        recs = batch.filter(F.col("msg_value").isNotNull())
        if recs.isEmpty():
            return
        counts = word_counts(recs, "msg_value", drop_empty=True)
        end = recs.agg(F.max(F.unix_millis("broker_ts")).alias("m")).first()["m"]
        version = (end // (batch_seconds * 1000) + 1) * batch_seconds * 1000
        write_batch(cell_ops.as_cells(counts, "word", "cf", "count", F.lit(version), F.col("cnt")),
                    f"{folder}/cells", batch_id)

    return start_on_new(feed, process, folder, trigger)


# --- reviews --------------------------------------------------------------------------------

def review_intake_stream(spark: SparkSession, feed: DataFrame, folder: str, spam_rules, trigger: dict | None = None) -> StreamingQuery:
    """Validate and gate each batch of raw reviews, quarantining rejects by UTC day.

    Intake totals are gathered with ``observe`` while the batch is validated, and stored per batch under
    ``metrics``. ``records`` counts every row read, copies included; everything else counts a record once, also
    if a copy arrives in a later batch.
    """
    from pyspark.sql import Observation

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = offsets_before(spark, folder, batch_id)
        counted = batch.groupBy(*batch.columns).agg(F.count("*").alias("copies"))
        obs = Observation(f"intake_{batch_id}")
        new, ok = ~F.col("seen"), F.col("status") == "ok"
        observed = with_seen(validate_reviews(counted), seen).observe(
            obs, F.sum("copies").alias("records"), F.count_if(new).alias("distinct_records"), F.count_if(new & ok).alias("accepted"),
            F.sum(F.when(new & ok, F.length("review"))).alias("accepted_chars")).persist()
        fresh = observed.where(new)
        day = utc_date("broker_ts").alias("day")
        write_batch(fresh.filter(~ok).select("partition_id", "offset_id", "msg_value", "broker_ts", "status", day),
                    f"{folder}/quarantine", batch_id, partition_by=("day",))
        gated = spam_verdict(fresh.filter(F.col("is_message")), "raw_review", spam_rules)
        write_batch(gated.filter(F.col("verdict") != "clean").select(
            "partition_id", "offset_id", "broker_ts", "verdict", "pattern_id", "topic", day),
            f"{folder}/spam_quarantine", batch_id, partition_by=("day",))
        totals = {name: obs.get[name] or 0 for name in ("records", "distinct_records", "accepted", "accepted_chars")}
        write_batch(spark.createDataFrame([tuple(totals.values())], ", ".join(f"{name} long" for name in totals)),
                    f"{folder}/metrics", batch_id)
        write_batch(with_records(seen, fresh), f"{folder}/offsets", batch_id)
        observed.unpersist()

    return start(feed, process, folder, trigger)


def tokenised_review_stream(spark: SparkSession, feed: DataFrame, folder: str, games_loader, dict_loader,
                            kafka_servers: str | None = None, topic: str = "tokenised_reviews",
                            game_refresh_seconds: float = 3600, trigger: dict | None = None) -> StreamingQuery:
    """Publish one keyed JSON message per accepted review of a monitored game.

    The monitored-game lookup is re-read hourly. Messages go to Kafka when ``kafka_servers`` is
    given, else to ``messages`` per batch; dropped records go to ``rejects`` with the reason.
    """
    games = Refreshing(lambda: games_loader().filter(F.col("monitored")).select("game_id", "game_name"),
                       game_refresh_seconds)
    seg = Refreshing(dictionary_segmenter(dict_loader), 300)

    def process(batch: DataFrame, batch_id: int) -> None:
        v = validate_reviews(batch)
        g = games.get().withColumn("_monitored", F.lit(True))
        j = v.join(g, "game_id", "left").persist()
        reason = F.when(F.col("status") != "ok", F.col("status")).when(F.col("_monitored").isNull(), "unmonitored_game")
        write_batch(j.select("partition_id", "offset_id", "broker_ts", reason.alias("reason")).filter(
            F.col("reason").isNotNull()), f"{folder}/rejects", batch_id)
        acc = j.filter(F.col("_monitored") & (F.col("status") == "ok"))
        seg_text = F.array_join(seg.get().tokens(F.regexp_replace("review", "\t", " ")), "\t")
        msg = F.to_json(F.struct(F.col("game_id").alias("gameId"), F.col("review").alias("review"),
                                 seg_text.alias("reviewSeg"), F.col("game_name").alias("gameName")),
                        {"ignoreNullFields": "false"})
        out = acc.select(F.lit(topic).alias("topic"), F.col("game_id").cast("string").alias("key"), msg.alias("value"))
        if kafka_servers:
            out.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        else:
            write_batch(out, f"{folder}/messages", batch_id)
        j.unpersist()

    return start_on_new(feed, process, folder, trigger)


# --- running counts and windows -------------------------------------------------------------

TOTAL_SCHEMA = "item bigint, total bigint"


def running_count_stream(spark: SparkSession, feed: DataFrame, folder: str, snapshot_every: int = 50,
                         trigger: dict | None = None) -> StreamingQuery:
    """One output row per behaviour event with the running event count of its item so far.

    The state is one count per item; items without new events output nothing.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        events = behaviour_events(batch).select("partition_id", "offset_id", "broker_ts", "item").persist()
        before = current_state(spark, folder, TOTAL_SCHEMA, ["item"], before=batch_id).join(
            events.select("item").distinct(), "item", "left_semi")
        arrival = Window.partitionBy("item").orderBy("broker_ts", "partition_id", "offset_id")
        running = events.withColumn("_nth", F.row_number().over(arrival)).join(before, "item", "left").select(
            "partition_id", "offset_id", "item", (F.coalesce("total", F.lit(0)) + F.col("_nth")).cast("bigint").alias("running"))
        write_batch(running, f"{folder}/running", batch_id)
        new = events.groupBy("item").agg(F.count("*").alias("total"))
        write_batch(_added(before, new, ["item"], "total"), f"{folder}/state", batch_id)
        events.unpersist()
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            snapshot_state(spark, folder, TOTAL_SCHEMA, ["item"], batch_id)

    return start_on_new(feed, process, folder, trigger)


def _added(old: DataFrame, new: DataFrame, keys: list[str], column: str) -> DataFrame:
    return old.select(*keys, column).unionByName(new.select(*keys, column)).groupBy(*keys).agg(F.sum(column).alias(column))


def item_total_stream(spark: SparkSession, feed: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """After each micro-batch, the running event total of every item seen so far, changed or not."""
    def process(batch: DataFrame, batch_id: int) -> None:
        before = read_or_empty(spark, batch_path(f"{folder}/totals", batch_id - 1), TOTAL_SCHEMA)
        new = behaviour_events(batch).groupBy("item").agg(F.count("*").alias("total"))
        write_batch(_added(before, new, ["item"], "total"), f"{folder}/totals", batch_id)

    return start_on_new(feed, process, folder, trigger)


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, line string, cnt bigint"


def sliding_line_count_stream(spark: SparkSession, feed: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Identical comment lines per 20-second window sliding every 10 seconds, by arrival time.

    Each batch writes what it adds to its windows, so no window is kept as state, and a line that comes late
    corrects a window long closed. ``sliding_line_counts`` adds up.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.filter(F.col("msg_value").isNotNull())
        counted = lines.groupBy(F.window("broker_ts", "20 seconds", "10 seconds").alias("w"), F.col("msg_value").alias("line")).agg(
            F.count("*").alias("cnt"))
        write_batch(counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "line", "cnt"),
                    f"{folder}/windows", batch_id)

    return start_on_new(feed, process, folder, trigger)


def sliding_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    added = read_batches(spark, f"{folder}/windows", WINDOW_SCHEMA)
    return added.groupBy("window_start", "window_end", "line").agg(F.sum("cnt").alias("cnt"))
