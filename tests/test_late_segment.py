"""Merging late messages leaves the tables as if every message had arrived in order."""

from pyspark.sql import functions as F

from barforge.operators import indicators, replay
from barforge.plans import queries, repairs
from barforge.session import scratch_path
from tests.helpers import assert_same, rows
from tests.test_streaming import KEY


def test_tables_equal_a_replay_in_order(spark, monkeypatch):
    # Made-up trades: (arrival, symbol, second, landed late). The late one at 130 s makes two later ones late.
    found = [(1, "A", 0, False), (2, "A", 130, True), (3, "A", 65, False), (4, "A", 70, False), (5, "A", 200, False),
             (6, "B", 5, False), (7, "B", 100, False), (8, "A", 10, True), (9, "A", 300, False)]
    found += [(10 + i, "A", 400 + 61 * i, i % 9 == 4) for i in range(60)]
    trades = spark.createDataFrame([(i, s, float(i % 7 + 1), 1.0, 1000 * t, late) for i, s, t, late in found],
                                   "seq long, product_id string, price double, quantity double, timestamp_ms long, late boolean")
    path, widths = scratch_path(spark, "late"), (60, 120)
    before = replay.closed_candles(trades.where("not late"), widths)
    queries.writers.write_replace(before, f"{path}/c", KEY)
    queries.writers.write_replace(indicators.indicator_table(before, version=None), f"{path}/i", KEY)
    for turn in range(2):  # a rerun changes nothing
        changes = repairs.merge_late_segment(spark, trades, F.col("late"), f"{path}/c", f"{path}/i", widths)
        after = replay.closed_candles(trades, widths)
        assert_same(rows(spark.read.parquet(f"{path}/c").select(*after.columns)), rows(after), KEY)
        want = indicators.indicator_table(after, version=None)
        assert want.count() > 0
        assert_same(rows(spark.read.parquet(f"{path}/i").select(*want.columns)), rows(want), KEY)
    assert {r.symbol for r in changes.collect()} == {"A"}
    assert changes.where("action = 'delete' and num_trades is null").count() == changes.where("action = 'delete'").count() > 0


def test_stored_topic(spark, data_dir):
    base = str(data_dir / "sf0.001")
    changes = queries.late_segment_merge(spark, base, widths=(3600,))
    before = rows(changes)
    assert len(before) and set(before.action) <= {"upsert", "delete"}
    want = rows(queries.topic_candle_replay(spark, base, 3600)).set_index(KEY)
    for r in before[before.action == "upsert"].itertuples():
        assert want.loc[(r.symbol, r.time_frame, r.time)].num_trades == r.num_trades
