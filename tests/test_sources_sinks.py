"""Source adapters, offset positions and refreshing lookups (inputs built here)."""

import datetime as dt
import json

from rivulet.operators.offsets import starting_offsets_json
from rivulet.sources.feeds import kafka_messages, kafka_records
from rivulet.streaming.sinks import Refreshing


def test_kafka_records_map_to_feed_layout(spark):
    # rows shaped like the Kafka source's output, made up for the test
    raw = spark.createDataFrame([("user_behavior", 2, 7, b"500", b"1\t500\t3", dt.datetime(2024, 3, 1))],
                                "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    row = kafka_records(raw).collect()[0]
    assert (row.topic, row.partition_id, row.offset_id, row.msg_key, row.msg_value) == ("user_behavior", 2, 7, "500", "1\t500\t3")
    out = kafka_messages(kafka_records(raw), "out", "msg_key", "msg_value").collect()[0]
    assert (out.topic, out.key, out.value) == ("out", "500", "1\t500\t3")


def test_starting_offsets_saved_earliest_latest(spark):
    starts = spark.createDataFrame([(0, 10), (2, 5)], "partition_id int, start_offset long")
    assert json.loads(starting_offsets_json(starts, "t", partitions=[0, 1, 2])) == {"t": {"0": 10, "1": -2, "2": 5}}
    assert json.loads(starting_offsets_json(starts, "t", partitions=[1], default=-1)) == {"t": {"0": 10, "1": -1, "2": 5}}


def test_refreshing_lookup_reloads_only_when_old():
    now = [0.0]
    loads = []

    def load():
        loads.append(now[0])
        return len(loads)

    lookup = Refreshing(load, 300, clock=lambda: now[0])
    assert lookup.get() == 1
    now[0] = 299
    assert lookup.get() == 1
    now[0] = 300
    assert lookup.get() == 2
    assert loads == [0.0, 300]
