"""The whole service, restarts at exact positions, and the warehouse's tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from barforge.functions.keys import arrival_key
from barforge.operators import indicators, ingest, replay, store
from barforge.plans import queries
from barforge.plans.ingest_jobs import read_messages, read_rejects
from barforge.sources import read_table
from barforge.streaming import jobs
from tests.helpers import assert_same, rows
from tests.test_streaming import KEY, WIDTHS, _land_in_parts


@pytest.fixture(scope="module")
def expected(spark, data_dir):
    """Closed candles of all frames' trades with their indicators, by the batch definitions."""
    trades = queries.frame_decode(spark, str(data_dir / "sf0.001")).withColumn(
        "arrival", arrival_key([F.col("frame_no"), F.col("pos")]))
    closed = replay.closed_candles(trades, WIDTHS, arrival=F.col("arrival"))
    return rows(closed.join(indicators.indicator_table(closed, version=None), KEY, "left").select(
        *jobs.CANDLE_OUT, *jobs.INDICATOR_OUT[3:]))


@pytest.mark.parametrize("parts", [1, 5])
def test_service_equals_batch_definitions(spark, data_dir, expected, parts):
    base, out = str(data_dir / "sf0.001"), tempfile.mkdtemp(prefix="service-")
    frames = read_table(spark, base, "feed_frames")
    source = _land_in_parts(spark, frames, ["frame_no"], parts)
    jobs.run_feed_to_store(spark, source, out, max_files_per_trigger=1)
    assert_same(rows(jobs.read_store(spark, out)), expected, KEY)
    jobs.run_feed_to_store(spark, source, out)  # a restart without new frames
    assert jobs.read_store(spark, out).count() == len(expected)
    if parts > 1:
        assert_same(rows(read_messages(spark, f"{out}/decoded")), rows(queries.frame_ingest(spark, base)),
                    ["frame_no", "pos"])
        assert read_rejects(spark, f"{out}/decoded").count() == ingest.decode_frames(frames)[1].count()


def test_failed_batch_is_run_again_whole(spark, data_dir, expected, monkeypatch):
    """A batch that fails after storing its candles changes nothing once it is repeated."""
    source = _land_in_parts(spark, read_table(spark, str(data_dir / "sf0.001"), "feed_frames"), ["frame_no"], 3)
    out = tempfile.mkdtemp(prefix="failing-")
    fold, write = jobs.WindowFold, jobs.WindowFold._write_state

    def failing(self, candles, near, partial, known, batch_id):
        write(self, candles, near, partial, known, batch_id)
        if batch_id == 1:
            raise RuntimeError("made up for the test")

    monkeypatch.setattr(fold, "_write_state", failing)
    with pytest.raises(Exception, match="made up for the test"):
        jobs.run_feed_to_store(spark, source, out, max_files_per_trigger=1)
    monkeypatch.setattr(fold, "_write_state", write)
    jobs.run_feed_to_store(spark, source, out, max_files_per_trigger=1)
    assert_same(rows(jobs.read_store(spark, out)), expected, KEY)


def test_consumer_restarts_between_messages_of_one_moment(spark, data_dir):
    base = str(data_dir / "sf0.001")
    messages = read_table(spark, base, "trade_messages")
    shared = messages.groupBy("msg_ts").agg(
        F.sort_array(F.collect_set(F.struct("msg_partition", "msg_offset"))).alias("places")).where(
        "size(places) > 1").orderBy("msg_ts").first()
    stop = (None if shared is None else (shared.msg_ts, *shared.places[0]))
    assert_same(rows(jobs.consumer_restart(spark, base, 60, stop)), rows(queries.topic_candle_replay(spark, base, 60)), KEY)


def test_warehouse_months_hold_the_jobs_rows(spark, data_dir):
    base = str(data_dir / "odd")
    got = {(r.table_name, r.yyyymm): (r.row_count, r.first_time, r.last_time)
           for r in queries.warehouse_load(spark, base).collect()}
    want = {}
    for table, df, time in (
            ("candles", store.compacted(read_table(spark, base, "candles")), "time"),
            ("indicators", queries.indicator_append(spark, base), "time"),
            ("signals", queries.signals_append(spark, base), "time"),
            ("executions", queries.executions_append(spark, base), "time"),
            ("positions_daily", queries.positions_daily_upsert(spark, base), "date")):
        t = F.col(time).cast("timestamp")
        want |= {(table, r.yyyymm): (r.n, r.a, r.b) for r in df.groupBy("yyyymm").agg(
            F.count("*").alias("n"), F.min(t).alias("a"), F.max(t).alias("b")).collect()}
    assert got == want
