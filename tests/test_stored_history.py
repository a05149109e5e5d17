"""A continuing stream reads few of the candles stored before it."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from barforge.streaming.history import LOOKBACK, StoredHistory

VALUES = ["1.0D AS open", "1.0D AS high", "1.0D AS low", "1.0D AS close"]


def _candles(spark, symbol, start, count, hours):
    """``count`` candles, one every ``hours`` hours."""
    return spark.range(count).selectExpr(
        f"timestamp'{start}' + make_dt_interval(0, int(id * {hours})) AS time", f"'{symbol}' AS symbol",
        "3600 AS time_frame", *VALUES, "1.0D AS volume", "1L AS num_trades", "timestamp'2025-07-01' AS inserted_at")


@pytest.fixture(scope="module")
def history(spark):
    busy = _candles(spark, "BUSY", "2025-01-01", 362, 12)  # until the end of June
    quiet = _candles(spark, "QUIET", "2025-01-05", 10, 1).unionByName(_candles(spark, "QUIET", "2025-03-05", 20, 1))
    stored = StoredHistory(tempfile.mkdtemp(prefix="history-"))
    stored.seed(busy.unionByName(quiet).unionByName(busy))  # repeated rows count once
    return stored


def _months(history, own, closed):
    found = history.read(own, closed)
    return [] if found is None else sorted({int(m) for f in found.inputFiles() for m in re.findall(r"yyyymm=(\d+)", f)})


def test_first_batch_reads_the_months_of_the_last_candles(spark, history):
    busy = _candles(spark, "BUSY", "2025-07-01", 2, 1)
    assert _months(history, busy, busy) == [202506]
    quiet = _candles(spark, "QUIET", "2025-07-01", 2, 1)
    assert _months(history, quiet, quiet) == [202501, 202503]
    assert _months(history, busy.unionByName(quiet), busy.unionByName(quiet)) == [202501, 202503, 202506]


def test_later_batches_read_nothing(spark, history):
    own = _candles(spark, "BUSY", "2025-07-01", LOOKBACK + 1, 1)
    closed = own.where(F.col("time") == F.lit("2025-07-02 02:00:00").cast("timestamp"))
    assert closed.count() == 1
    assert _months(history, own, closed) == []
    assert _months(history, own.where("time > '2025-07-01'"), closed) == [202506]  # one candle short
    new = _candles(spark, "NEW", "2025-07-01", 3, 1)
    assert _months(history, new, new) == []
    assert _months(history, new.limit(0), new.limit(0)) == []


def test_stored_and_own_candles_interleave(spark, history):
    """Stored candles between the stream's count, and the stream's win their keys."""
    own = _candles(spark, "BUSY", "2025-06-29 06:00:00", 5, 6).withColumn("close", F.lit(2.0))
    got = history.continued(own, own).orderBy("time").selectExpr("string(time)", "n", "close").collect()
    assert [r["n"] for r in got] == list(range(1, LOOKBACK + 6))
    assert [tuple(r)[0] for r in got[-6:]] == [
        "2025-06-29 00:00:00", "2025-06-29 06:00:00", "2025-06-29 12:00:00", "2025-06-29 18:00:00",
        "2025-06-30 00:00:00", "2025-06-30 06:00:00"]
    assert [r["close"] for r in got[-6:]] == [1.0, 2.0, 2.0, 2.0, 2.0, 2.0]


def test_seeding_again_changes_nothing(spark, history):
    history.seed(_candles(spark, "OTHER", "2025-01-01", 3, 1))
    assert spark.read.parquet(history.candles).where("symbol = 'OTHER'").count() == 0


def test_nothing_stored(spark):
    empty = StoredHistory(tempfile.mkdtemp(prefix="history-"))
    empty.seed(_candles(spark, "BUSY", "2025-01-01", 0, 1))
    own = _candles(spark, "BUSY", "2025-07-01", 3, 1)
    assert _months(empty, own, own) == []
