"""Table write rules: replace by month, idempotent appends, upserts, bootstrap."""

import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from barforge.operators import indicators, store
from barforge.plans import catalog, tables, writers
from barforge.sources.schemas import CANDLES, POSITION_RECORDS


def _candle(t, tf=60, close=1.0, trades=1, at=datetime(2024, 3, 1)):
    return (t, "BTC/USD", tf, close, close, close, close, 1.0, trades, at)


def test_replace_only_touched_months(spark):
    path = tempfile.mkdtemp() + "/candles"
    jan, feb = datetime(2024, 1, 5), datetime(2024, 2, 5)
    tables.compact_candles(spark.createDataFrame([_candle(jan), _candle(feb)], CANDLES), path)
    fresh = spark.createDataFrame([_candle(jan, close=2.0)], CANDLES).drop("inserted_at")
    tables.upsert_candles(spark, fresh, path)
    got = {r["time"]: r["close"] for r in tables.read_candle_table(spark, path).collect()}
    assert got == {jan: 2.0, feb: 1.0}
    months = sorted(r["yyyymm"] for r in spark.read.parquet(path).select("yyyymm").distinct()
                    .collect())
    assert months == [202401, 202402]


def test_versions_daily_width_and_missing_counts(spark):
    t = datetime(2024, 1, 5)
    rows = [_candle(t, tf=86400, close=1.0, trades=None, at=datetime(2024, 1, 6)),
            _candle(t, tf=86400, close=3.0, trades=None, at=datetime(2024, 1, 7))]
    out = store.compacted(spark.createDataFrame(rows, CANDLES)).collect()
    assert [(r["time_frame"], r["close"], r["num_trades"]) for r in out] == [(86400, 3.0, 1)]


def test_indicator_batch_replay_adds_nothing(spark, data_dir):
    path = tempfile.mkdtemp() + "/indicators"
    candles = spark.read.parquet(str(data_dir / "sf0.001" / "candles.parquet"))
    rows = indicators.indicator_table(candles)
    for batch in (3, 3, 4):
        tables.append_batch(rows, path, batch, ["symbol", "time_frame", "time"])
    back = tables.read_latest(spark, path, ["symbol", "time_frame", "time"])
    assert back.count() == rows.count()
    assert back.select("symbol", "time_frame", "time").distinct().count() == rows.count()


def test_positions_reload_in_any_order(spark):
    path = tempfile.mkdtemp() + "/positions"
    rows = [(date(2024, 1, 1), 1.0, 10.0, 5.0, 9.0, datetime(2024, 1, 2, 1)),
            (date(2024, 1, 1), 2.0, 11.0, 4.0, 9.0, datetime(2024, 1, 2, 3)),
            (date(2024, 2, 1), 3.0, 12.0, 3.0, 9.0, datetime(2024, 2, 2))]
    tables.upsert_positions(spark, spark.createDataFrame(rows[::-1], POSITION_RECORDS), path)
    tables.upsert_positions(spark, spark.createDataFrame(rows, POSITION_RECORDS), path)
    got = sorted((r["date"], r["btc_qty"], r["yyyymm"]) for r in spark.read.parquet(path).collect())
    assert got == [(date(2024, 1, 1), 2.0, 202401), (date(2024, 2, 1), 3.0, 202402)]


def test_append_keeps_repeats(spark):
    out = tempfile.mkdtemp()
    rows = [("s1", datetime(2024, 1, 1), "KORU/USD", "dip_buy", 1.0, 2.0, 3.0, 4.0, "v1")] * 2
    rows.append(("s2", datetime(2024, 1, 1), "KORU/USD", "dip_buy", 1.0, 2.0, 3.0, None, "v1"))
    df = spark.createDataFrame(rows, "signal_id string, time timestamp, symbol string, "
                               "type string, intended_notional double, intended_price double, "
                               "drop_from_anchor_pct double, atr_at_signal double, "
                               "config_version string")
    tables.append_records(df, f"{out}/signals", f"{out}/quarantine", ["symbol", "time"])
    assert spark.read.parquet(f"{out}/signals").count() == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_bootstrap_is_idempotent(spark):
    location = tempfile.mkdtemp()
    first = catalog.bootstrap(spark, "market_test", location)
    second = catalog.bootstrap(spark, "market_test", location)
    assert first == second
    cols = [f.name for f in spark.table("market_test.candles").schema.fields]
    assert cols[-1] == "yyyymm" and "num_trades" in cols


def test_month_layout_is_sorted(spark):
    path = tempfile.mkdtemp() + "/t"
    df = spark.range(1000).select(
        F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 3600).alias("time"),
        (F.col("id") % 7).cast("string").alias("symbol"))
    writers.write_replace(df, path, ["symbol", "time"])
    for part in spark.read.parquet(path).select("yyyymm").distinct().collect():
        assert part["yyyymm"] in (202401, 202402)


def _table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_backfills_rerun_unchanged(spark, data_dir):
    from barforge.plans.backfill import backfill_frames, backfill_trades
    base = str(data_dir / "sf0.001")
    out = tempfile.mkdtemp()
    trades = spark.read.parquet(f"{base}/trades.parquet")
    backfill_trades(spark, trades, f"{out}/c", f"{out}/i")
    first = (_table(spark, f"{out}/c"), _table(spark, f"{out}/i"))
    backfill_trades(spark, trades, f"{out}/c", f"{out}/i")
    assert (_table(spark, f"{out}/c"), _table(spark, f"{out}/i")) == first
    frames = spark.read.parquet(f"{base}/feed_frames.parquet")
    backfill_frames(spark, frames, f"{out}/d", f"{out}/fc")
    once = _table(spark, f"{out}/fc")
    backfill_frames(spark, frames, f"{out}/d", f"{out}/fc")
    assert _table(spark, f"{out}/fc") == once


def test_upsert_rerun_unchanged(spark, data_dir):
    from barforge.operators import candles
    from barforge.operators.validation import valid_trades
    base = str(data_dir / "sf0.001")
    path = tempfile.mkdtemp() + "/candles"
    tables.compact_candles(spark.read.parquet(f"{base}/candles.parquet"), path)
    fresh = candles.multi_frame(valid_trades(spark.read.parquet(f"{base}/trades.parquet")))
    tables.upsert_candles(spark, fresh, path)
    once = _table(spark, path)
    tables.upsert_candles(spark, fresh, path)
    assert _table(spark, path) == once


def test_compact_batches(spark, data_dir):
    path, out = tempfile.mkdtemp() + "/b", tempfile.mkdtemp() + "/c"
    candles = spark.read.parquet(str(data_dir / "sf0.001" / "candles.parquet"))
    rows = indicators.indicator_table(candles)
    key = ["symbol", "time_frame", "time"]
    tables.append_batch(rows, path, 1, key)
    tables.append_batch(rows.withColumn("macd", F.lit(1.0)), path, 2, key)
    tables.compact_batches(spark, path, out, key)
    back = spark.read.parquet(out)
    assert back.count() == rows.count()
    assert back.where(F.col("macd") != 1.0).count() == 0
