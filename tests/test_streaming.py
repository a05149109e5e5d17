"""Streaming jobs equal their batch definitions, whatever the micro-batch split."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barforge.operators import indicators, replay
from barforge.operators.validation import valid_trades
from barforge.plans import queries
from barforge.plans.ingest_jobs import read_messages
from barforge.sources import read_table
from barforge.sources.tables import stream_table
from barforge.streaming import jobs
from tests.helpers import assert_same, rows

KEY = ["symbol", "time_frame", "time"]
WIDTHS = (60, 3600, 14400, 86400)


def _land_in_parts(spark, df, order, parts):
    """Write ``df`` as ``parts`` files in ``order``, one folder per part."""
    land = tempfile.mkdtemp(prefix="landing-")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            f"{land}/part-{p:03d}")
    return f"{land}/*"


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


def test_keyed_stream_equals_batch_replay(spark, base):
    batch = replay.closed_candles(valid_trades(read_table(spark, base, "trades")), 60)
    stream = jobs.stream_candles_keyed(spark, base, 60)
    assert_same(rows(stream), rows(batch), KEY)


@pytest.mark.parametrize("folder,parts", [("sf0.001", 3), ("sf0.001", 7), ("odd", 5)])
def test_keyed_stream_any_split(spark, data_dir, folder, parts):
    base = str(data_dir / folder)
    trades = read_table(spark, base, "trades")
    source = _land_in_parts(spark, trades, ["seq"], parts)
    out = tempfile.mkdtemp(prefix="keyed-")
    jobs.run_candle_stream(spark, source, out, WIDTHS, max_files_per_trigger=1)
    stream = jobs.read_candles(spark, f"{out}/candles")
    batch = replay.closed_candles(valid_trades(trades), WIDTHS)
    assert_same(rows(stream), rows(batch), KEY)


def test_keyed_stream_survives_restart(spark, base):
    """Stop after part of the log, restart from the checkpoint, same result."""
    trades = read_table(spark, base, "trades")
    land = tempfile.mkdtemp(prefix="restart-")
    cut = trades.selectExpr("percentile_approx(seq, 0.4) AS s").first()["s"]
    trades.where(F.col("seq") <= cut).write.parquet(f"{land}/a")
    out = tempfile.mkdtemp(prefix="restart-out-")
    jobs.run_candle_stream(spark, f"{land}/*", out, 3600)
    trades.where(F.col("seq") > cut).write.parquet(f"{land}/b")
    jobs.run_candle_stream(spark, f"{land}/*", out, 3600)
    stream = jobs.read_candles(spark, f"{out}/candles")
    batch = replay.closed_candles(valid_trades(trades), 3600)
    assert_same(rows(stream), rows(batch), KEY)


def test_multi_frame_stream_equals_batch(spark, base):
    stream = jobs.stream_multi_frame(spark, base)
    batch = replay.closed_candles(valid_trades(read_table(spark, base, "trades")), WIDTHS)
    assert_same(rows(stream), rows(batch), KEY)


def test_indicators_on_close_equal_batch(spark, base):
    trades = read_table(spark, base, "trades")
    source = _land_in_parts(spark, trades, ["seq"], 4)
    out = tempfile.mkdtemp(prefix="ind-")
    jobs.run_candle_stream(spark, source, out, WIDTHS, indicators_too=True,
                           max_files_per_trigger=1)
    stream = jobs.read_indicators(spark, f"{out}/indicators")
    closed = replay.closed_candles(valid_trades(trades), WIDTHS)
    batch = indicators.indicator_table(closed, version=None)
    assert_same(rows(stream), rows(batch), KEY)


def test_trade_consumer_equals_batch_replay(spark, base):
    batch = queries.topic_candle_replay(spark, base, 60)
    stream = jobs.trade_consumer(spark, base, 60)
    assert_same(rows(stream), rows(batch), KEY)


def test_trade_decode_stream_equals_batch(spark, base):
    messages = read_table(spark, base, "trade_messages")
    source = _land_in_parts(spark, messages, ["msg_ts", "msg_partition", "msg_offset"], 3)
    out = tempfile.mkdtemp(prefix="decode-")
    jobs.run_trade_decode(spark, source, out, max_files_per_trigger=1)
    stream = jobs.read_decoded(spark, f"{out}/trades")
    batch = queries.trade_message_decode(spark, base)
    assert_same(rows(stream), rows(batch), ["msg_partition", "msg_offset"])


def test_frame_ingest_stream_equals_batch(spark, base):
    frames = read_table(spark, base, "feed_frames")
    source = _land_in_parts(spark, frames, ["frame_no"], 3)
    out = tempfile.mkdtemp(prefix="frames-")
    jobs.run_frame_ingest(spark, source, out, max_files_per_trigger=1)
    stream = read_messages(spark, f"{out}/decoded")
    batch = queries.frame_ingest(spark, base)
    assert_same(rows(stream), rows(batch), ["frame_no", "pos"])


@pytest.mark.parametrize("delay_minutes", [0, 90])
def test_watermark_stream_emits_windows_behind_the_watermark(spark, base, delay_minutes):
    """One micro-batch: no trade is late, and a window is emitted once the
    watermark (newest event time minus the delay) has passed its end."""
    from barforge.operators import candles
    out = tempfile.mkdtemp(prefix="watermark-")
    jobs.run_watermark_candles(spark, jobs.landed(base, "trades"), out, 60,
                               f"{delay_minutes} minutes")
    stream = spark.read.parquet(f"{out}/candles").select(*jobs.CANDLE_OUT)
    valid = valid_trades(read_table(spark, base, "trades"))
    newest = valid.agg(F.max("timestamp_ms")).first()[0]
    edge = newest - delay_minutes * 60_000
    plain = candles.ohlcv(valid, 60).where(
        F.unix_millis("time") + 60_000 <= F.lit(edge))
    assert_same(rows(stream), rows(plain), KEY)


def test_consumer_indicators_equal_batch(spark, data_dir):
    """The consumer's appended indicator rows equal the gated table over its candles."""
    base = str(data_dir / "sf0.01")
    messages = read_table(spark, base, "trade_messages")
    source = _land_in_parts(spark, messages, ["msg_ts", "msg_partition", "msg_offset"], 3)
    out = tempfile.mkdtemp(prefix="consumer-")
    jobs.run_trade_consumer(spark, source, out, jobs.ALL_WIDTHS, max_files_per_trigger=1)
    stream = jobs.read_indicators(spark, f"{out}/indicators")
    closed = jobs.read_candles(spark, f"{out}/candles")
    batch = indicators.indicator_table(closed, version=None)
    assert batch.count() > 0
    assert_same(rows(stream), rows(batch), KEY)
    replayed = queries.topic_candle_replay(spark, base, 3600)
    assert_same(rows(closed.where("time_frame = 3600")), rows(replayed), KEY)


@pytest.mark.parametrize("parts", [1, 3])
def test_consumer_continues_stored_series(spark, data_dir, parts):
    """New candles get the values of the table that holds stored and new candles together."""
    base = str(data_dir / "sf0.01")
    source = _land_in_parts(spark, read_table(spark, base, "trade_messages"),
                            ["msg_ts", "msg_partition", "msg_offset"], parts)
    stored = read_table(spark, base, "candles")
    out = tempfile.mkdtemp(prefix="continued-")
    topic = stream_table(spark, source, "trade_messages", 1)  # any stream of messages will do
    jobs.run_trade_consumer(spark, topic, out, WIDTHS, stored=stored)
    closed = jobs.read_candles(spark, f"{out}/candles")
    assert_same(rows(closed.where("time_frame = 3600")), rows(queries.topic_candle_replay(spark, base, 3600)), KEY)
    together = (stored.select(*closed.columns, "inserted_at").unionByName(
        closed.withColumn("inserted_at", F.lit("2100-01-01").cast("timestamp"))))
    want = indicators.indicator_table(together).join(closed.select(*KEY), KEY, "left_semi")
    assert want.count() > 0
    got = jobs.read_indicators(spark, f"{out}/indicators")
    assert_same(rows(got), rows(want.select(*got.columns)), KEY)


@pytest.mark.parametrize("table", ["feed_frames", "trade_messages"])
def test_rows_landing_out_of_order_are_kept(spark, data_dir, table):
    """Stored order is not arrival order: late files lose nothing."""
    base = str(data_dir / "odd")
    source = _land_in_parts(spark, read_table(spark, base, table).withColumn(
        "_at", F.monotonically_increasing_id()), ["_at"], 5)
    out = tempfile.mkdtemp(prefix="disorder-")
    if table == "feed_frames":
        jobs.run_frame_ingest(spark, source, out, max_files_per_trigger=1)
        assert_same(rows(read_messages(spark, f"{out}/decoded")),
                    rows(queries.frame_ingest(spark, base)), ["frame_no", "pos"])
    else:
        jobs.run_trade_decode(spark, source, out, max_files_per_trigger=1)
        assert_same(rows(jobs.read_decoded(spark, f"{out}/trades")),
                    rows(queries.trade_message_decode(spark, base)), ["msg_partition", "msg_offset"])


def test_batch_of_only_late_trades_changes_nothing(spark):
    land = tempfile.mkdtemp(prefix="late-")
    for part, times in enumerate([[0, 60_000], [10], [120_000]]):
        spark.createDataFrame(
            [(part * 10 + i, "A/B", 1.0, 1.0, t) for i, t in enumerate(times)],
            "seq long, product_id string, price double, quantity double, timestamp_ms long"
        ).selectExpr("*", "timestamp_millis(timestamp_ms) as received_at").coalesce(1).write.parquet(
            f"{land}/part-{part}")
    out = tempfile.mkdtemp(prefix="late-out-")
    jobs.run_candle_stream(spark, f"{land}/*", out, 60, max_files_per_trigger=1)
    got = jobs.read_candles(spark, f"{out}/candles").selectExpr("unix_millis(time) as t", "num_trades")
    assert sorted(map(tuple, got.collect())) == [(0, 1), (60_000, 1)]


def test_messages_behind_the_last_one_are_kept(spark):
    """A message that lands after later ones joins no candle, but is not lost."""
    land = tempfile.mkdtemp(prefix="behind-")
    # Made-up messages: (log position and append second, event time).
    for part, found in enumerate([[(1, 0), (5, 60_000)], [(3, 30_000), (1, 0)], [(7, 120_000)]]):
        spark.createDataFrame(
            [(i, 0, "A-B", '{"product_id":"A/B","quantity":1,"price":2,"timestamp_ms":%d}' % t) for i, t in found],
            "msg_offset long, msg_partition int, key string, value string").selectExpr(
            "msg_offset", "msg_partition", "timestamp_seconds(msg_offset) as msg_ts", "key", "value"
        ).coalesce(1).write.parquet(f"{land}/part-{part}")
    out = tempfile.mkdtemp(prefix="behind-out-")
    jobs.run_trade_consumer(spark, f"{land}/*", out, (60, 3600), max_files_per_trigger=1)
    behind = jobs.read_behind(spark, f"{out}/behind")
    got = behind.selectExpr("time_frame", "msg_offset", "unix_millis(time)", "price", "quantity").collect()
    assert sorted(map(tuple, got)) == [(w, i, 0, 2.0, 1.0) for w in (60, 3600) for i in (1, 3)]
    closed = jobs.read_candles(spark, f"{out}/candles").selectExpr("unix_millis(time) as t", "num_trades")
    assert sorted(map(tuple, closed.collect())) == [(0, 1), (60_000, 1)]
