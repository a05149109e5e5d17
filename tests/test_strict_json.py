"""Messages and frames must be one JSON object with a string symbol."""

import pytest
from pyspark.sql import functions as F

from barforge.operators import ingest

GOOD = '{"product_id":"A/B","quantity":1.0,"price":2.0,"timestamp_ms":5}'
# Damaged values made up for the test.
BAD = [GOOD.replace('"A/B"', "123"), GOOD.replace('"A/B"', "true"), GOOD.replace('"A/B"', '{"a":1}'),
       GOOD + " tail", GOOD + "]", GOOD + '],"x":{}', GOOD + '},{"x":1', GOOD + ',"x":{}', GOOD + GOOD, GOOD.replace('"', "'"), GOOD[:-5], "", "null"]


def test_only_whole_objects_decode(spark):
    rows = [(0, i, "k", v) for i, v in enumerate([GOOD, " " + GOOD + " ", *BAD])]
    table = spark.createDataFrame(rows, "msg_partition int, msg_offset long, key string, value string")
    found = ingest.classify_messages(table).where("reason is null").select("msg_offset").collect()
    assert sorted(r[0] for r in found) == [0, 1]


def test_values_are_parsed_once(spark):
    messages = spark.createDataFrame([(0, 0, "k", GOOD)], "msg_partition int, msg_offset long, key string, value string")
    frames = spark.createDataFrame([(1, GOOD)], "frame_no long, value string").withColumn(
        "received_at", F.current_timestamp())
    for plan in (ingest.message_trades(ingest.classify_messages(messages.withColumn("msg_ts", F.current_timestamp()))),
                 ingest.frame_trades(ingest.classify_frames(frames)), ingest.frame_rejects(ingest.classify_frames(frames))):
        assert plan._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


@pytest.mark.parametrize("symbol,kept", [('"A/B"', True), ("123", False), ('{"a":1}', False)])
def test_frame_symbol_is_a_string(spark, symbol, kept):
    value = ('{"channel":"trade","data":[{"symbol":%s,"price":1,"qty":2,'
             '"timestamp":"2025-02-03T00:00:00Z"}]}' % symbol)
    frame = spark.createDataFrame([(1, value)], "frame_no long, value string")
    assert (ingest.classify_frames(frame).where("reason is null").count() == 1) == kept
