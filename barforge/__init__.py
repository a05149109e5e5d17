"""barforge: market-data pipelines on Spark.

Raw exchange trade feeds become validated trade logs and keyed topic messages;
trades fold into OHLCV candles at any number of widths; candles feed the ATR,
RSI, SMA, EMA and MACD indicators; results land in month-partitioned tables
that are safe to replay into. The same DataFrame functions serve batch
backfills and Structured Streaming jobs.

Modules:

* ``sources``    explicit schemas and readers for the stored tables
* ``functions``  column expressions: windows, JSON codecs, keys, months
* ``operators``  DataFrame -> DataFrame building blocks (candles, replay,
                 indicators, ingest, stores, audits)
* ``plans``      whole jobs: table writers, backfills, and the named queries
* ``streaming``  continuous versions of ingest, candles and indicators
"""

__version__ = "0.1.0"
