"""Backfills: rebuild the candle and indicator tables from a whole log.

Candles are written first (month by month, replacing those months), then
indicators are computed from the candle table as written, so the two jobs
share no lineage and a rerun over the same input rewrites the same months
with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.keys import arrival_key
from barforge.operators import candles, indicators
from barforge.operators.validation import valid_trades
from barforge.plans import writers
from barforge.plans.ingest_jobs import read_frame_trades, write_decoded

CANDLE_KEY = ["symbol", "time_frame", "time"]


def backfill_trades(spark: SparkSession, trades: DataFrame, candle_path: str,
                    indicator_path: str,
                    widths: tuple[int, ...] = candles.DEFAULT_WIDTHS) -> DataFrame:
    """Trade log -> candles at every width -> gated indicators; both written.

    Returns the indicator table as read back.
    """
    built = candles.multi_frame(valid_trades(trades), widths)
    writers.write_replace(built, candle_path, CANDLE_KEY)
    stored = spark.read.parquet(candle_path).drop("yyyymm")
    rows = indicators.indicator_table(stored, version=None)
    writers.write_replace(rows, indicator_path, CANDLE_KEY)
    return spark.read.parquet(indicator_path).drop("yyyymm")


def backfill_frames(spark: SparkSession, frames: DataFrame, decoded_path: str,
                    candle_path: str,
                    widths: tuple[int, ...] = candles.DEFAULT_WIDTHS) -> DataFrame:
    """Landed raw frames -> candles at every width; rejects quarantined.

    Frames are decoded once into ``decoded_path`` (messages and quarantine);
    candles are then built from the decoded trades, with arrival order the
    frame number, then the position in its array. Returns the candle table
    as read back.
    """
    write_decoded(frames, decoded_path)
    trades = read_frame_trades(spark, decoded_path)
    built = candles.multi_frame(trades, widths,
                                order=arrival_key([F.col("frame_no"), F.col("pos")]))
    writers.write_replace(built, candle_path, CANDLE_KEY)
    return spark.read.parquet(candle_path).drop("yyyymm")
