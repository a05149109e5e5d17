"""Streaming jobs: ingest, decode, candles and indicators, run continuously.

Every job reads a stream of landed Parquet files with an explicit schema, or any
streaming DataFrame of the same columns (such as a broker topic from
:mod:`barforge.sources.broker`), keeps its progress in a checkpoint folder, and writes with exactly-once or
idempotent sinks, so a stopped job restarts from saved progress and a
replayed micro-batch changes nothing:

* file sinks (watermark candles) record committed files in their own log;
* ``foreachBatch`` sinks write each batch into its own ``batch_id``
  sub-partition with dynamic overwrite, so a replay rewrites the same files.

Repeated deliveries are dropped either by the candle streams' state (the
arrival of the last trade counted) or on reading (ingest and
decode): those write every delivery, however late, and copies are exact, so
readers count each position once and no state has to be kept.

The ``(spark, base_dir)`` functions at the end run a job over the tables in
``base_dir`` with ``trigger(availableNow=True)`` and return its output as
read back; ``run_*`` functions are the reusable jobs.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge.operators import ingest
from barforge.operators.store import latest_versions
from barforge.operators.validation import complete_trades
from barforge.plans import writers
from barforge.plans.ingest_jobs import decoded_rows, read_messages
from barforge.session import scratch_path, use_utc
from barforge.sources.schemas import CANDLE_RECORD, INDICATOR_RECORD
from barforge.sources.tables import read_table, stream_table
from barforge.streaming.history import SEED, StoredHistory
from barforge.streaming.windows import CANDLE_KEY, WindowFold, stream_trades

ALL_WIDTHS = (60, 3600, 14400, 86400)
CANDLE_OUT = ["time", "symbol", "time_frame", "open", "high", "low", "close", "volume",
              "num_trades"]
INDICATOR_OUT = ["time", "symbol", "time_frame", "atr_14", "rsi_14", "ema_14", "sma_14",
                 "macd"]
DEFAULT_DELAY = "10 minutes"
PUBLISHED = ("kind string, frame_no bigint, pos int, product_id string, price double, quantity double, "
             "timestamp_ms bigint")


def landed(base_dir: str, name: str) -> str:
    """Glob of the files of table ``name`` landed in ``base_dir``."""
    return os.path.join(base_dir, "{" + f"{name}.parquet" + "}")


def _stream(spark: SparkSession, source: str | DataFrame, name: str,
            max_files_per_trigger: int | None) -> DataFrame:
    """``source`` itself if it is a DataFrame, else the files landing at that path."""
    if isinstance(source, DataFrame):
        return source
    return stream_table(spark, source, name, max_files_per_trigger)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).start()
    writer = writer.format("parquet").outputMode("append")
    if sink.get("partition_by"):
        writer = writer.partitionBy(*sink["partition_by"])
    return writer.start(sink["path"])


# --- stored candles and indicators ---------------------------------------------

def _read_latest(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        own = spark.read.parquet(path).where(F.col(writers.BATCH) > SEED)
        return latest_versions(own, CANDLE_KEY, writers.BATCH).select(*schema.names)
    except AnalysisException as error:
        if not writers.no_table_yet(error):
            raise
        return spark.createDataFrame([], schema)


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """The candles that a stream closed, each key once (empty before the first row)."""
    return _read_latest(spark, path, CANDLE_RECORD)


def read_indicators(spark: SparkSession, path: str) -> DataFrame:
    """A stream-written indicator table, each key once (empty before the first row)."""
    return _read_latest(spark, path, INDICATOR_RECORD)


def read_behind(spark: SparkSession, path: str) -> DataFrame:
    """Topic messages that reached a consumer behind the last one of their series.

    Each is either a repeated delivery or a trade missing from the candle at ``time``;
    one row a log position and time frame.
    """
    found = writers.try_read(spark, path)
    if found is None:
        found = spark.createDataFrame([], "time timestamp, symbol string, time_frame int, price double, "
                                          "quantity double, a0 bigint, a1 bigint, a2 bigint")
    return found.select("time", "symbol", "time_frame", "price", "quantity",
                        F.timestamp_micros("a0").alias("msg_ts"), F.col("a1").cast("int").alias("msg_partition"),
                        F.col("a2").alias("msg_offset")).distinct()


# --- trades to candles ----------------------------------------------------

def run_candle_stream(spark: SparkSession, source: str | DataFrame, out_dir: str,
                      widths: int | tuple[int, ...] = 60, indicators_too: bool = False,
                      once: bool = True, max_files_per_trigger: int | None = None
                      ) -> StreamingQuery:
    """Trades landed at ``source`` -> closed candles (and indicators) in ``out_dir``."""
    use_utc(spark)
    trades = _stream(spark, source, "trades", max_files_per_trigger)
    sink = WindowFold(out_dir, widths, with_indicators=indicators_too)
    q = _start(stream_trades(complete_trades(trades), [F.col("seq")]), f"{out_dir}/_checkpoint", once,
               foreach_batch=sink)
    if once:
        _run(q)
    return q


def run_watermark_candles(spark: SparkSession, source: str | DataFrame, out_dir: str,
                          width: int = 60, delay: str = DEFAULT_DELAY, once: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Candles closed by Spark's event-time watermark (shared by all symbols).

    A window is emitted once the watermark (newest event time seen, minus
    ``delay``) passes its end; trades older than the watermark are dropped.
    Repeated deliveries are dropped within the watermark.
    """
    use_utc(spark)
    trades = complete_trades(_stream(spark, source, "trades", max_files_per_trigger))
    timed = trades.withColumn("event_time", F.timestamp_millis("timestamp_ms"))
    deduped = timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["seq"])
    candles = deduped.groupBy(F.window("event_time", f"{int(width)} seconds"),
                              F.col("product_id").alias("symbol")).agg(
        F.min_by("price", "seq").alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", "seq").alias("close"),
        F.sum("quantity").alias("volume"), F.count(F.lit(1)).alias("num_trades"))
    out = candles.select(F.col("window.start").alias("time"), "symbol",
                         F.lit(int(width)).alias("time_frame"), "open", "high", "low",
                         "close", "volume", "num_trades")
    q = _start(out, f"{out_dir}/_checkpoint", once, path=f"{out_dir}/candles")
    if once:
        _run(q)
    return q


# --- ingest and decode ---------------------------------------------------------

class FrameBatchWriter:
    """``foreachBatch`` sink: decode a batch of frames once, write messages and
    rejects together by (batch, kind, partition) so a replay rewrites them."""

    def __init__(self, path: str, partitions: int):
        self.path = path
        self.partitions = partitions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = decoded_rows(batch, self.partitions).withColumn(
            writers.BATCH, F.lit(int(batch_id)).cast("bigint"))
        (rows.sortWithinPartitions("kind", "partition", "frame_no", "pos")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(writers.BATCH, "kind", "partition").parquet(self.path))


class MessageBatchWriter:
    """``foreachBatch`` sink: decode a batch of topic messages once; typed
    trades land by (batch, log partition) in log order, rejects in a
    quarantine, both rewritten as a whole when a batch is replayed."""

    def __init__(self, trades_path: str, quarantine_path: str):
        self.trades_path = trades_path
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_messages(batch).persist()
        bid = F.lit(int(batch_id)).cast("bigint")
        try:
            (ingest.message_trades(classified, dedup=False).withColumn(writers.BATCH, bid)
             .sortWithinPartitions("msg_partition", "msg_offset")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(writers.BATCH, "msg_partition").parquet(self.trades_path))
            (ingest.message_rejects(classified, dedup=False).withColumn(writers.BATCH, bid)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(writers.BATCH).parquet(self.quarantine_path))
        finally:
            classified.unpersist()


def run_frame_ingest(spark: SparkSession, source: str | DataFrame, out_dir: str, partitions: int = 12,
                     once: bool = True, max_files_per_trigger: int | None = None
                     ) -> StreamingQuery:
    """Landed raw frames -> keyed trade messages, rejected frames quarantined.

    Every frame is written, in whatever order frames land; readers of the table
    (:mod:`barforge.plans.ingest_jobs`) count repeated frames once.
    """
    use_utc(spark)
    frames = _stream(spark, source, "feed_frames", max_files_per_trigger)
    sink = FrameBatchWriter(f"{out_dir}/decoded", partitions)
    q = _start(frames, f"{out_dir}/_checkpoint", once, foreach_batch=sink)
    if once:
        _run(q)
    return q


def run_trade_decode(spark: SparkSession, source: str | DataFrame, out_dir: str,
                     once: bool = True, max_files_per_trigger: int | None = None
                     ) -> StreamingQuery:
    """Topic messages -> typed trades, invalid messages quarantined.

    Every message is written, in whatever order they land; :func:`read_decoded`
    counts each log position (partition, offset) once.
    """
    use_utc(spark)
    messages = _stream(spark, source, "trade_messages", max_files_per_trigger)
    sink = MessageBatchWriter(f"{out_dir}/trades", f"{out_dir}/quarantine")
    q = _start(messages, f"{out_dir}/_checkpoint", once, foreach_batch=sink)
    if once:
        _run(q)
    return q


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """Typed trades written by :func:`run_trade_decode`, each log position once."""
    return spark.read.parquet(path).select(
        "msg_partition", "msg_offset", "msg_ts", "product_id", "quantity", "price",
        "timestamp_ms").distinct()


# --- the trade consumer ------------------------------------------------------

class MessageConsumer:
    """``foreachBatch`` sink: decode a batch of topic messages once, set invalid ones aside, fold the others."""

    def __init__(self, out_dir: str, fold: WindowFold):
        self.quarantine = f"{out_dir}/quarantine"
        self.fold = fold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_messages(batch).persist()
        try:
            (ingest.message_rejects(classified, dedup=False).withColumn(writers.BATCH, F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(writers.BATCH).parquet(self.quarantine))
            valid = classified.where(F.col("reason").isNull()).select(
                "msg_ts", "msg_partition", "msg_offset", "_trade.*")
            self.fold(stream_trades(valid, [F.unix_micros("msg_ts"), F.col("msg_partition"), F.col("msg_offset")]),
                      batch_id)
        finally:
            classified.unpersist()


def run_trade_consumer(spark: SparkSession, source: str | DataFrame, out_dir: str,
                       widths: int | tuple[int, ...] = 60, once: bool = True,
                       max_files_per_trigger: int | None = None,
                       stored: DataFrame | None = None) -> StreamingQuery:
    """Consume the trade topic into closed candles and gated indicators.

    Arrival order is (msg_ts, msg_partition, msg_offset). Invalid messages
    go to ``out_dir/quarantine``, and
    messages behind their series' last one to ``out_dir/behind``.
    Candles are upserted into ``out_dir/candles`` (one row per key on read)
    and indicator rows appended to ``out_dir/indicators``; both tables are
    partitioned by month. With ``stored`` candles, the table starts from them and
    indicators continue their series. Progress is in the checkpoint, open windows in ``out_dir/state``,
    so a restart resumes where the previous session stopped.
    """
    use_utc(spark)
    messages = _stream(spark, source, "trade_messages", max_files_per_trigger)
    history = None
    if stored is not None:
        history = StoredHistory(out_dir)
        history.seed(stored)
    sink = MessageConsumer(out_dir, WindowFold(out_dir, widths, history=history))
    q = _start(messages, f"{out_dir}/_checkpoint", once, foreach_batch=sink)
    if once:
        _run(q)
    return q


def consume_in_sessions(messages: DataFrame, out_dir: str, stops: list[tuple[datetime, int, int]],
                        widths: int | tuple[int, ...] = 60) -> None:
    """Consume a stored topic in several sessions, each up to an exact log position.

    A stop is a log position (msg_ts, msg_partition, msg_offset), the last one that its
    session reads; the last session reads the rest. Every session is a new Spark session
    that knows only the saved progress. The messages between two stops land under
    ``out_dir/landing`` just before their session.
    """
    place = F.struct("msg_ts", "msg_partition", "msg_offset")

    def after(stop: tuple[datetime, int, int]) -> Column:
        return place > F.struct(F.lit(stop[0]), F.lit(stop[1]).cast("int"), F.lit(stop[2]).cast("bigint"))

    edges = [None, *sorted(stops), None]
    for number, (start, stop) in enumerate(zip(edges[:-1], edges[1:])):
        part = messages if start is None else messages.where(after(start))
        part = part if stop is None else part.where(~after(stop))
        part.write.parquet(f"{out_dir}/landing/{number:05d}")
        run_trade_consumer(messages.sparkSession.newSession(), f"{out_dir}/landing/*", out_dir, widths)


# --- the whole service --------------------------------------------------------------

class FeedConsumer:
    """``foreachBatch`` sink: decode a batch of frames once, publish its trades as messages, fold them."""

    def __init__(self, out_dir: str, fold: WindowFold, partitions: int):
        self.path, self.fold, self.partitions = f"{out_dir}/decoded", fold, partitions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        FrameBatchWriter(self.path, self.partitions)(batch, batch_id)
        # The published messages are read back, so that the candles hold exactly what was published.
        published = writers.try_read(batch.sparkSession, f"{self.path}/{writers.BATCH}={batch_id}", PUBLISHED)
        trades = (batch.sparkSession.createDataFrame([], PUBLISHED) if published is None
                  else published.where(F.col("kind") == "message"))
        self.fold(stream_trades(trades, [F.col("frame_no"), F.col("pos")]), batch_id)


def run_feed_to_store(spark: SparkSession, source: str | DataFrame, out_dir: str,
                      widths: int | tuple[int, ...] = ALL_WIDTHS, partitions: int = 12, once: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The whole service as one job with one saved progress: raw frames to messages, candles and indicators.

    Every micro-batch publishes the trades of its frames as keyed messages and sets
    rejected frames aside (``out_dir/decoded``), stores the candles that those trades close
    (``out_dir/candles``) and appends their indicator rows (``out_dir/indicators``). Frames
    arrive in the order of their numbers. A batch that failed is run again as a whole.
    """
    use_utc(spark)
    frames = _stream(spark, source, "feed_frames", max_files_per_trigger)
    sink = FeedConsumer(out_dir, WindowFold(out_dir, widths), partitions)
    q = _start(frames, f"{out_dir}/_checkpoint", once, foreach_batch=sink)
    if once:
        _run(q)
    return q


def read_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The closed candles of a job with their indicators, null where they have no row."""
    return read_candles(spark, f"{out_dir}/candles").join(
        read_indicators(spark, f"{out_dir}/indicators"), CANDLE_KEY, "left").select(
        *CANDLE_OUT, *INDICATOR_OUT[3:])


# --- jobs over a folder of tables ---------------------------------------------

def feed_to_store(spark: SparkSession, base_dir: str, widths: tuple[int, ...] = ALL_WIDTHS) -> DataFrame:
    """Run the whole service over the landed frames and read its candles with their indicators."""
    out = scratch_path(spark, "feed_to_store")
    run_feed_to_store(spark, landed(base_dir, "feed_frames"), out, widths)
    return read_store(spark, out)


def stream_candles_keyed(spark: SparkSession, base_dir: str, width: int = 60) -> DataFrame:
    """Stream trades into closed candles with per-symbol closing."""
    out = scratch_path(spark, "stream_candles_keyed")
    run_candle_stream(spark, landed(base_dir, "trades"), out, width)
    return read_candles(spark, f"{out}/candles")


def stream_multi_frame(spark: SparkSession, base_dir: str,
                       widths: tuple[int, ...] = ALL_WIDTHS) -> DataFrame:
    """Stream trades once into closed candles at every width."""
    out = scratch_path(spark, "stream_multi_frame")
    run_candle_stream(spark, landed(base_dir, "trades"), out, widths)
    return read_candles(spark, f"{out}/candles")


def stream_indicators_on_close(spark: SparkSession, base_dir: str,
                               widths: tuple[int, ...] = ALL_WIDTHS) -> DataFrame:
    """Store each closed candle and emit its gated indicator row."""
    out = scratch_path(spark, "stream_indicators")
    run_candle_stream(spark, landed(base_dir, "trades"), out, widths, indicators_too=True)
    return read_indicators(spark, f"{out}/indicators")


def stream_candles_watermark(spark: SparkSession, base_dir: str, width: int = 60,
                             delay: str = DEFAULT_DELAY) -> DataFrame:
    """Stream trades into candles closed by the shared event-time watermark."""
    out = scratch_path(spark, "stream_candles_watermark")
    run_watermark_candles(spark, landed(base_dir, "trades"), out, width, delay)
    return spark.read.parquet(f"{out}/candles").select(*CANDLE_OUT)


def stream_frame_ingest(spark: SparkSession, base_dir: str, partitions: int = 12) -> DataFrame:
    """Stream landed frames into keyed trade messages."""
    out = scratch_path(spark, "stream_frame_ingest")
    run_frame_ingest(spark, landed(base_dir, "feed_frames"), out, partitions)
    return read_messages(spark, f"{out}/decoded")


def stream_trade_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream topic messages into typed trades, each log position once."""
    out = scratch_path(spark, "stream_trade_decode")
    run_trade_decode(spark, landed(base_dir, "trade_messages"), out)
    return read_decoded(spark, f"{out}/trades")


def trade_consumer(spark: SparkSession, base_dir: str, width: int = 60) -> DataFrame:
    """Consume the topic into closed candles of one width (plus indicators)."""
    out = scratch_path(spark, "trade_consumer")
    run_trade_consumer(spark, landed(base_dir, "trade_messages"), out, width,
                       stored=read_table(spark, base_dir, "candles"))
    return read_candles(spark, f"{out}/candles")


def consumer_restart(spark: SparkSession, base_dir: str, width: int = 60,
                     stop: tuple[datetime, int, int] | None = None) -> DataFrame:
    """Candles of a consumer stopped at a log position (the middle one by default) and restarted."""
    use_utc(spark)
    messages, out = read_table(spark, base_dir, "trade_messages"), scratch_path(spark, "consumer_restart")
    if stop is None:
        middle = messages.agg(F.percentile_approx("msg_ts", 0.5).alias("t")).first()["t"]
        stop = messages.where(F.col("msg_ts") == F.lit(middle)).agg(
            F.min(F.struct("msg_ts", "msg_partition", "msg_offset")).alias("s")).first()["s"]
    consume_in_sessions(messages, out, [] if stop is None else [tuple(stop)], width)
    return read_candles(spark, f"{out}/candles")


def multi_frame_consumer(spark: SparkSession, base_dir: str,
                         widths: tuple[int, ...] = ALL_WIDTHS) -> DataFrame:
    """Consume the topic once into closed candles at every width."""
    out = scratch_path(spark, "multi_frame_consumer")
    run_trade_consumer(spark, landed(base_dir, "trade_messages"), out, widths,
                       stored=read_table(spark, base_dir, "candles"))
    return read_candles(spark, f"{out}/candles")


def stream_consumer_indicators(spark: SparkSession, base_dir: str,
                               widths: tuple[int, ...] = ALL_WIDTHS) -> DataFrame:
    """Indicator rows of the consumer's new candles, which continue the stored series."""
    out = scratch_path(spark, "consumer_indicators")
    run_trade_consumer(spark, landed(base_dir, "trade_messages"), out, widths,
                       stored=read_table(spark, base_dir, "candles"))
    return read_indicators(spark, f"{out}/indicators")
