"""DuckDB statements that state what the named jobs return.

They run over the stored tables registered as views under their own names
and are used to test the Spark jobs. They are written independently of the
Spark plans: late trades by a running maximum in arrival order rather than
by window marks, and decayed averages as explicit weighted sums of lagged
closes rather than folds. Times are produced as UTC ``TIMESTAMP``.

Parameters are the documented defaults of each job.
"""

from __future__ import annotations

# Trades with price, quantity and event time present, each seq once.
_VALID = """valid AS (
  SELECT DISTINCT seq, product_id, price, quantity, timestamp_ms, received_at
  FROM trades
  WHERE price IS NOT NULL AND quantity IS NOT NULL AND timestamp_ms IS NOT NULL)"""


def _floor(ms: str, width_s: int | str) -> str:
    width = f"({width_s}) * 1000"
    return f"({ms} - ((({ms}) % ({width})) + ({width})) % ({width}))"


def _candle_select(order: str, width: str) -> str:
    return f"""epoch_ms(w) AS time, product_id AS symbol, CAST({width} AS INTEGER) AS time_frame,
  arg_min(price, {order}) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, {order}) AS close, sum(quantity) AS volume, count(*) AS num_trades"""


OHLCV_CANDLES = f"""WITH {_VALID},
b AS (SELECT *, {_floor('timestamp_ms', 3600)} AS w FROM valid)
SELECT {_candle_select('seq', 3600)}
FROM b GROUP BY product_id, w"""

OHLCV_CANDLES_EVENT_ORDER = f"""WITH {_VALID},
b AS (SELECT *, {_floor('timestamp_ms', 3600)} AS w FROM valid)
SELECT {_candle_select('(timestamp_ms, seq)', 3600)}
FROM b GROUP BY product_id, w"""

MULTI_FRAME_CANDLES = f"""WITH {_VALID},
widths AS (SELECT unnest([60, 3600, 14400, 86400]) AS width),
b AS (SELECT valid.*, width, {_floor('timestamp_ms', 'width')} AS w FROM valid, widths)
SELECT {_candle_select('seq', 'width')}
FROM b GROUP BY product_id, width, w"""

OHLCV_CANDLES_BY_KEY = f"""WITH {_VALID},
b AS (SELECT *, replace(product_id, '/', '-') AS key, {_floor('timestamp_ms', 3600)} AS w
      FROM valid)
SELECT key, epoch_ms(w) AS time, arg_max(product_id, seq) AS symbol,
  CAST(3600 AS INTEGER) AS time_frame, arg_min(price, seq) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, seq) AS close, sum(quantity) AS volume,
  count(*) AS num_trades
FROM b GROUP BY key, w"""


def _replay(width: int) -> str:
    return f"""WITH {_VALID},
b AS (SELECT *, {_floor('timestamp_ms', width)} AS w FROM valid),
r AS (SELECT *, max(w) OVER (PARTITION BY product_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_w FROM b),
newest AS (SELECT product_id, max(w) AS newest_w FROM b GROUP BY product_id),
kept AS (SELECT r.*, newest_w FROM r JOIN newest USING (product_id)
         WHERE open_w IS NULL OR w >= open_w)"""


CLOSED_CANDLE_REPLAY = f"""{_replay(3600)}
SELECT {_candle_select('seq', 3600)}
FROM kept WHERE w < newest_w GROUP BY product_id, w"""

OPEN_WINDOWS_AT_STOP = f"""{_replay(3600)}
SELECT {_candle_select('seq', 3600)}
FROM kept WHERE w = newest_w GROUP BY product_id, w"""

LATE_TRADE_DROPS = f"""{_replay(3600)}
SELECT seq, product_id, timestamp_ms, epoch_ms(w) AS window_start,
  epoch_ms(open_w) AS open_window
FROM r WHERE w < open_w"""

SUBSCRIBED_SYMBOLS = f"""WITH {_VALID}
SELECT seq, product_id, price, quantity, timestamp_ms FROM valid
WHERE product_id IN ('KORU/USD')"""

TRADE_VALIDATION = """SELECT DISTINCT seq, product_id, price, quantity, timestamp_ms,
  (price IS NOT NULL AND quantity IS NOT NULL AND timestamp_ms IS NOT NULL) AS valid
FROM trades"""

TRADE_MESSAGE_ROUNDTRIP = f"""WITH {_VALID}
SELECT seq, product_id, quantity, price, timestamp_ms FROM valid"""

KEY_COLLISIONS = f"""WITH {_VALID}
SELECT replace(product_id, '/', '-') AS key, count(DISTINCT product_id) AS spellings,
  count(*) AS trades
FROM valid GROUP BY 1 HAVING count(DISTINCT product_id) > 1"""

REDELIVERED_TRADES = """SELECT seq, any_value(product_id) AS product_id,
  any_value(received_at) AS received_at, count(*) AS copies
FROM trades GROUP BY seq HAVING count(*) > 1"""

ORDER_FILL_SUMMARY = """WITH f AS (SELECT DISTINCT * FROM execution_records)
SELECT order_id, arg_min(symbol, (time, exec_id)) AS symbol,
  lower(arg_min(side, (time, exec_id))) AS side, count(*) AS fills,
  sum(fill_qty) AS quantity,
  CASE WHEN sum(fill_qty) <> 0 THEN sum(fill_px * fill_qty) / sum(fill_qty) END AS avg_px,
  sum(fee_usd) AS fees, min(time) AS first_time, max(time) AS last_time
FROM f GROUP BY order_id"""

# --- candle store --------------------------------------------------------

_LATEST = """latest AS (
  SELECT * FROM candles
  QUALIFY row_number() OVER (PARTITION BY symbol, time_frame, time
                             ORDER BY inserted_at DESC) = 1)"""

CANDLE_READ_DEDUP = f"""WITH {_LATEST}
SELECT time, symbol, time_frame, open, high, low, close, volume, num_trades, inserted_at
FROM latest"""

CANDLE_COUNTS = """SELECT symbol, time_frame, count(DISTINCT time) AS candles,
  min(time) AS first_time, max(time) AS last_time
FROM candles GROUP BY symbol, time_frame"""

LATEST_CANDLES = f"""WITH {_LATEST}
SELECT * FROM (
  SELECT time, symbol, time_frame, open, high, low, close, volume, num_trades,
    CAST(row_number() OVER (PARTITION BY symbol, time_frame ORDER BY time DESC) AS INTEGER)
      AS rank
  FROM latest) WHERE rank <= 26"""

SERIES_SLICE = f"""WITH {_LATEST},
s AS (SELECT *, CAST(row_number() OVER (ORDER BY time) AS INTEGER) AS n FROM latest
      WHERE symbol = 'KORU/USD' AND time_frame = 3600)
SELECT time, open, high, low, close, volume, num_trades, n FROM s
WHERE time >= TIMESTAMPTZ '2025-02-03 00:00:00+00' AND time < TIMESTAMPTZ '2025-04-28 00:00:00+00'"""

CANDLE_REVISIONS = """WITH v AS (SELECT DISTINCT * FROM candles)
SELECT symbol, time_frame, time, count(*) AS versions,
  min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at,
  arg_min((open, high, low, close, volume, num_trades), inserted_at)
    IS DISTINCT FROM arg_max((open, high, low, close, volume, num_trades), inserted_at)
    AS changed
FROM v GROUP BY symbol, time_frame, time HAVING count(*) >= 2"""

CANDLE_COMPACTION = f"""WITH {_LATEST}
SELECT time, symbol, time_frame, open, high, low, close, volume,
  coalesce(num_trades, 1) AS num_trades,
  CAST(year(time AT TIME ZONE 'UTC') * 100 + month(time AT TIME ZONE 'UTC') AS INTEGER)
    AS yyyymm
FROM latest"""

SERIES_WARMUP_STATUS = """WITH k AS (SELECT DISTINCT symbol, time_frame, time FROM candles)
SELECT symbol, time_frame, count(*) AS candles,
  count(*) >= 16 AS atr_ready, count(*) >= 16 AS rsi_ready, count(*) >= 15 AS sma_ready,
  count(*) >= 15 AS ema_ready, count(*) >= 27 AS macd_ready
FROM k GROUP BY symbol, time_frame"""


# --- indicators as weighted sums of lagged closes ---------------------------

def _lag(j: int) -> str:
    return "close" if j == 0 else f"lag(close, {j}) OVER w"


def _decay(p: int, rows: int) -> str:
    """sum_{j<rows} a(1-a)^j c[n-j], a = 2/(p+1)."""
    a = 2.0 / (p + 1)
    return " + ".join(f"{a * (1 - a) ** j!r} * {_lag(j)}" for j in range(rows))


def _seeded(p: int, rows: int) -> str:
    """Seeded average over ``rows`` closes: (1-a)^(rows-1) c[n-rows+1] + sum a(1-a)^j c[n-j]."""
    a = 2.0 / (p + 1)
    terms = [f"{a * (1 - a) ** j!r} * {_lag(j)}" for j in range(rows - 1)]
    terms.append(f"{(1 - a) ** (rows - 1)!r} * {_lag(rows - 1)}")
    return " + ".join(terms)


_SERIES = f"""WITH {_LATEST},
s AS (SELECT time, symbol, time_frame, high, low, close,
        row_number() OVER w AS n, lag(close) OVER w AS pc
      FROM latest WINDOW w AS (PARTITION BY symbol, time_frame ORDER BY time)),
t AS (SELECT *, greatest(high - low, abs(high - pc), abs(low - pc)) AS tr,
        close - pc AS d,
        CASE WHEN close - pc > 0 THEN close - pc ELSE 0.0 END AS gain,
        CASE WHEN close - pc < 0 THEN pc - close ELSE 0.0 END AS loss
      FROM s),
m AS (SELECT *,
  avg(tr) OVER (w ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS tr15,
  avg(gain) OVER (w ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS g15,
  avg(loss) OVER (w ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS l15,
  avg(tr) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS tr14,
  avg(gain) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14,
  avg(loss) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14,
  avg(close) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS c14,
  {_decay(14, 14)} AS e14,
  {(2 / 13 - 2 / 27)!r} * lag(close, 25) OVER w AS mfirst,
  ({_decay(12, 26)}) - ({_decay(26, 26)}) AS mlast,
  {_seeded(14, 14)} AS se14,
  ({_seeded(12, 26)}) - ({_seeded(26, 26)}) AS smacd
  FROM t WINDOW w AS (PARTITION BY symbol, time_frame ORDER BY time)),
v AS (SELECT *,
  CASE WHEN n >= 16 THEN tr15 END AS atr,
  CASE WHEN n >= 16 THEN CASE WHEN l15 = 0 THEN 100.0 ELSE 100 - 100 / (1 + g15 / l15) END END
    AS rsi,
  CASE WHEN n >= 15 THEN c14 END AS sma,
  CASE WHEN n >= 15 THEN e14 END AS ema,
  CASE WHEN n >= 27 THEN mfirst END AS macd,
  CASE WHEN n >= 27 THEN mlast END AS macd_last
  FROM m)"""

TRUE_RANGE = f"""{_SERIES}
SELECT time, symbol, time_frame, pc AS prev_close, tr AS true_range FROM v WHERE n >= 2"""

PRICE_CHANGES = f"""{_SERIES}
SELECT time, symbol, time_frame, d AS change, gain, loss FROM v WHERE n >= 2"""

ATR_14 = f"""{_SERIES}
SELECT time, symbol, time_frame, nullif(atr, 0) AS atr_14 FROM v"""

RSI_14 = f"""{_SERIES}
SELECT time, symbol, time_frame, rsi AS rsi_14 FROM v"""

SMA_14 = f"""{_SERIES}
SELECT time, symbol, time_frame, nullif(sma, 0) AS sma_14 FROM v"""

EMA_14 = f"""{_SERIES}
SELECT time, symbol, time_frame, nullif(ema, 0) AS ema_14 FROM v"""

MACD_FIRST_ROW = f"""{_SERIES}
SELECT time, symbol, time_frame, nullif(macd, 0) AS macd FROM v"""

MACD_LAST_ROW = f"""{_SERIES}
SELECT time, symbol, time_frame, nullif(macd_last, 0) AS macd FROM v"""

INDICATOR_TABLE = f"""{_SERIES}
SELECT time, symbol, time_frame, atr AS atr_14, rsi AS rsi_14, ema AS ema_14,
  sma AS sma_14, macd
FROM v WHERE n >= 27 AND atr <> 0 AND rsi <> 0 AND ema <> 0 AND sma <> 0 AND macd <> 0"""

SUPPRESSED_INDICATOR_ROWS = f"""{_SERIES}
SELECT time, symbol, time_frame, atr AS atr_14, rsi AS rsi_14, ema AS ema_14,
  sma AS sma_14, macd
FROM v WHERE n >= 27 AND (atr = 0 OR rsi = 0 OR ema = 0 OR sma = 0 OR macd = 0)"""

INDICATOR_TABLE_STANDARD = f"""{_SERIES}
SELECT time, symbol, time_frame, tr14 AS atr_14,
  CASE WHEN l14 = 0 THEN 100.0 ELSE 100 - 100 / (1 + g14 / l14) END AS rsi_14,
  se14 AS ema_14, c14 AS sma_14, smacd AS macd
FROM v WHERE n >= 27"""

INDICATOR_SNAPSHOT = f"""{_SERIES}
SELECT symbol, time_frame, time, CAST(n AS INTEGER) AS n, nullif(atr, 0) AS atr_14,
  rsi AS rsi_14, nullif(ema, 0) AS ema_14, nullif(sma, 0) AS sma_14,
  nullif(macd, 0) AS macd
FROM v QUALIFY row_number() OVER (PARTITION BY symbol, time_frame ORDER BY time DESC) = 1"""

INDICATOR_APPEND = f"""{_SERIES}
SELECT time, symbol, time_frame, atr AS atr_14, rsi AS rsi_14, ema AS ema_14,
  sma AS sma_14, macd,
  CAST(year(time AT TIME ZONE 'UTC') * 100 + month(time AT TIME ZONE 'UTC') AS INTEGER)
    AS yyyymm
FROM v WHERE n >= 27 AND atr <> 0 AND rsi <> 0 AND ema <> 0 AND sma <> 0 AND macd <> 0"""

# --- append and upsert tables ----------------------------------------------

SIGNALS_APPEND = """SELECT *, CAST(year(time AT TIME ZONE 'UTC') * 100
    + month(time AT TIME ZONE 'UTC') AS INTEGER) AS yyyymm
FROM signal_records
WHERE signal_id IS NOT NULL AND time IS NOT NULL AND symbol IS NOT NULL
  AND type IS NOT NULL AND intended_notional IS NOT NULL AND intended_price IS NOT NULL
  AND drop_from_anchor_pct IS NOT NULL AND atr_at_signal IS NOT NULL
  AND config_version IS NOT NULL"""

EXECUTIONS_APPEND = """SELECT *, CAST(year(time AT TIME ZONE 'UTC') * 100
    + month(time AT TIME ZONE 'UTC') AS INTEGER) AS yyyymm
FROM execution_records
WHERE exec_id IS NOT NULL AND order_id IS NOT NULL AND time IS NOT NULL
  AND symbol IS NOT NULL AND side IS NOT NULL AND fill_px IS NOT NULL
  AND fill_qty IS NOT NULL AND fee_usd IS NOT NULL"""

POSITIONS_DAILY_UPSERT = """SELECT date, btc_qty, avg_cost, cash_usd, last_dca_anchor_px,
  CAST(year(date) * 100 + month(date) AS INTEGER) AS yyyymm
FROM position_records
QUALIFY row_number() OVER (PARTITION BY date ORDER BY recorded_at DESC) = 1"""

CANDLE_UPSERT = f"""WITH {_VALID},
widths AS (SELECT unnest([60, 3600, 14400, 86400]) AS width),
b AS (SELECT valid.*, width, {_floor('timestamp_ms', 'width')} AS w FROM valid, widths),
fresh AS (SELECT {_candle_select('seq', 'width')} FROM b GROUP BY product_id, width, w),
{_LATEST},
merged AS (
  SELECT * FROM fresh
  UNION ALL
  SELECT l.time, l.symbol, l.time_frame, l.open, l.high, l.low, l.close, l.volume,
    l.num_trades
  FROM latest l ANTI JOIN fresh f
    ON l.symbol = f.symbol AND l.time_frame = f.time_frame AND l.time = f.time)
SELECT time, symbol, time_frame, open, high, low, close, volume,
  coalesce(num_trades, 1) AS num_trades,
  CAST(year(time AT TIME ZONE 'UTC') * 100 + month(time AT TIME ZONE 'UTC') AS INTEGER)
    AS yyyymm
FROM merged"""

TRADE_BACKFILL = f"""WITH {_VALID},
widths AS (SELECT unnest([60, 3600, 14400, 86400]) AS width),
b AS (SELECT valid.*, width, {_floor('timestamp_ms', 'width')} AS w FROM valid, widths),
candles AS (SELECT {_candle_select('seq', 'width')}, epoch_ms(w) AS inserted_at
            FROM b GROUP BY product_id, width, w),
{_SERIES[5:]}
SELECT time, symbol, time_frame, atr AS atr_14, rsi AS rsi_14, ema AS ema_14,
  sma AS sma_14, macd
FROM v WHERE n >= 27 AND atr <> 0 AND rsi <> 0 AND ema <> 0 AND sma <> 0 AND macd <> 0"""


def _custom_periods(p_atr: int = 7, p_rsi: int = 7, p_sma: int = 50, p_ema: int = 20,
                    fast: int = 5, slow: int = 35) -> str:
    """Classic indicators with chosen periods, as lag sums and row frames."""
    return f"""WITH {_LATEST},
s AS (SELECT time, symbol, time_frame, high, low, close,
        row_number() OVER w AS n, lag(close) OVER w AS pc
      FROM latest WINDOW w AS (PARTITION BY symbol, time_frame ORDER BY time)),
t AS (SELECT *, greatest(high - low, abs(high - pc), abs(low - pc)) AS tr,
        CASE WHEN close - pc > 0 THEN close - pc ELSE 0.0 END AS gain,
        CASE WHEN close - pc < 0 THEN pc - close ELSE 0.0 END AS loss
      FROM s),
m AS (SELECT *,
  avg(tr) OVER (w ROWS BETWEEN {p_atr} PRECEDING AND CURRENT ROW) AS a,
  avg(gain) OVER (w ROWS BETWEEN {p_rsi} PRECEDING AND CURRENT ROW) AS g,
  avg(loss) OVER (w ROWS BETWEEN {p_rsi} PRECEDING AND CURRENT ROW) AS l,
  avg(close) OVER (w ROWS BETWEEN {p_sma - 1} PRECEDING AND CURRENT ROW) AS c,
  {_decay(p_ema, p_ema)} AS e,
  {(2 / (fast + 1) - 2 / (slow + 1))!r} * lag(close, {slow - 1}) OVER w AS mc
  FROM t WINDOW w AS (PARTITION BY symbol, time_frame ORDER BY time))
SELECT time, symbol, time_frame,
  CASE WHEN n >= {p_atr + 2} THEN nullif(a, 0) END AS atr,
  CASE WHEN n >= {p_rsi + 2} THEN CASE WHEN l = 0 THEN 100.0
    ELSE 100 - 100 / (1 + g / l) END END AS rsi,
  CASE WHEN n >= {p_sma + 1} THEN nullif(c, 0) END AS sma,
  CASE WHEN n >= {p_ema + 1} THEN nullif(e, 0) END AS ema,
  CASE WHEN n >= {slow + 1} THEN nullif(mc, 0) END AS macd
FROM m"""


INDICATOR_CUSTOM_PERIODS = _custom_periods()


# --- topic messages --------------------------------------------------------

_NUMERIC = "'^-?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _json_number(path: str) -> str:
    """A member that is a JSON number or a numeric string, as DOUBLE; else NULL."""
    t = f"json_type(value, '{path}')"
    txt = f"json_extract_string(value, '{path}')"
    return (f"CASE WHEN {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST({txt} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches({txt}, {_NUMERIC}) "
            f"THEN CAST({txt} AS DOUBLE) END")


_DECODED = f"""positions AS (SELECT DISTINCT * FROM trade_messages),
parsed AS (
  SELECT msg_partition, msg_offset, msg_ts, key, value,
    CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      THEN 1 ELSE 0 END AS is_object
  FROM positions),
typed AS (
  SELECT msg_partition, msg_offset, msg_ts, key, value, is_object,
    CASE WHEN is_object = 1 AND json_type(value, '$.product_id') = 'VARCHAR'
      THEN json_extract_string(value, '$.product_id') END AS product_id,
    CASE WHEN is_object = 1 THEN {_json_number('$.quantity')} END AS quantity,
    CASE WHEN is_object = 1 THEN {_json_number('$.price')} END AS price,
    CASE WHEN is_object = 1 AND json_type(value, '$.timestamp_ms') IN ('UBIGINT', 'BIGINT')
      THEN CAST(json_extract_string(value, '$.timestamp_ms') AS BIGINT) END AS timestamp_ms
  FROM parsed)"""

TRADE_MESSAGE_DECODE = f"""WITH {_DECODED}
SELECT msg_partition, msg_offset, msg_ts, product_id, quantity, price, timestamp_ms
FROM typed
WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  AND timestamp_ms IS NOT NULL"""

TRADE_MESSAGE_REJECTS = f"""WITH {_DECODED}
SELECT msg_partition, msg_offset, key, value,
  CASE WHEN value IS NULL THEN 'null value'
       WHEN is_object = 0 THEN 'not a JSON object'
       ELSE 'missing or invalid member' END AS reason
FROM typed
WHERE NOT (product_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
           AND timestamp_ms IS NOT NULL)"""

TOPIC_CANDLE_REPLAY = f"""WITH {_DECODED},
valid AS (SELECT * FROM typed
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    AND timestamp_ms IS NOT NULL),
b AS (SELECT *, {_floor('timestamp_ms', 60)} AS w FROM valid),
r AS (SELECT *, max(w) OVER (PARTITION BY product_id
        ORDER BY msg_ts, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_w FROM b),
newest AS (SELECT product_id, max(w) AS newest_w FROM b GROUP BY product_id),
kept AS (SELECT r.*, newest_w FROM r JOIN newest USING (product_id)
         WHERE open_w IS NULL OR w >= open_w)
SELECT {_candle_select('(msg_ts, msg_partition, msg_offset)', 60)}
FROM kept WHERE w < newest_w GROUP BY product_id, w"""


# --- feed frames -------------------------------------------------------------

_ISO_Z = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z$'"


def _element_number(key: str) -> str:
    t = f"json_type(e, '$.{key}')"
    txt = f"json_extract_string(e, '$.{key}')"
    return (f"CASE WHEN {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST({txt} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches({txt}, {_NUMERIC}) "
            f"THEN CAST({txt} AS DOUBLE) END")


_TS = "json_extract_string(e, '$.timestamp')"

FRAME_DECODE = f"""WITH frames AS (
  SELECT DISTINCT frame_no, value FROM feed_frames WHERE NOT contains(value, 'heartbeat')),
objs AS (SELECT frame_no, value FROM frames
         WHERE CASE WHEN json_valid(value)
                    THEN json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
                    ELSE false END),
elems AS (SELECT frame_no, CAST(i - 1 AS INTEGER) AS pos, e FROM (
  SELECT frame_no, unnest(json_extract(value, '$.data[*]')) AS e,
    unnest(range(1, CAST(json_array_length(value, '$.data') AS BIGINT) + 1)) AS i
  FROM objs)),
typed AS (SELECT frame_no, pos,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.symbol') = 'VARCHAR'
    THEN json_extract_string(e, '$.symbol') END AS product_id,
  CASE WHEN json_type(e) = 'OBJECT' THEN {_element_number('price')} END AS price,
  CASE WHEN json_type(e) = 'OBJECT' THEN {_element_number('qty')} END AS quantity,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.timestamp') = 'VARCHAR'
         AND regexp_matches({_TS}, {_ISO_Z})
    THEN epoch_ms(try_strptime(substr({_TS}, 1, 19), '%Y-%m-%dT%H:%M:%S'))
         + CAST(rpad(coalesce(regexp_extract({_TS}, '[.]([0-9]+)Z$', 1), ''), 3, '0')[1:3]
                AS BIGINT)
    END AS timestamp_ms
  FROM elems),
accepted AS (SELECT frame_no FROM typed GROUP BY frame_no
  HAVING bool_and(product_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
                  AND timestamp_ms IS NOT NULL))
SELECT frame_no, pos, product_id, price, quantity, timestamp_ms
FROM typed WHERE frame_no IN (SELECT frame_no FROM accepted)"""

FRAME_REJECTS = f"""WITH frames AS (
  SELECT DISTINCT frame_no, received_at, value FROM feed_frames
  WHERE NOT contains(value, 'heartbeat')),
shaped AS (SELECT *,
  CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object,
  CASE WHEN json_valid(value) THEN coalesce(json_type(value, '$.data') = 'ARRAY', false)
       ELSE false END AS has_array
  FROM frames),
elems AS (SELECT frame_no, e FROM (
  SELECT frame_no, unnest(json_extract(value, '$.data[*]')) AS e
  FROM shaped WHERE is_object AND has_array)),
typed AS (SELECT frame_no, json_type(e) = 'OBJECT' AS is_elem_object,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.symbol') = 'VARCHAR'
    THEN json_extract_string(e, '$.symbol') END AS product_id,
  CASE WHEN json_type(e) = 'OBJECT' THEN {_element_number('price')} END AS price,
  CASE WHEN json_type(e) = 'OBJECT' THEN {_element_number('qty')} END AS quantity,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.timestamp') = 'VARCHAR'
         AND regexp_matches({_TS}, {_ISO_Z})
    THEN try_strptime(substr({_TS}, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM elems),
per_frame AS (SELECT frame_no, bool_and(is_elem_object) AS all_objects,
  bool_and(product_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
           AND ts IS NOT NULL) AS all_complete
  FROM typed GROUP BY frame_no)
SELECT s.frame_no, s.received_at, s.value,
  CASE WHEN NOT s.is_object THEN 'not a JSON object'
       WHEN NOT s.has_array THEN 'no data array'
       WHEN NOT p.all_objects THEN 'data element is not an object'
       ELSE 'trade missing or invalid field' END AS reason
FROM shaped s LEFT JOIN per_frame p USING (frame_no)
WHERE NOT s.is_object OR NOT s.has_array
   OR NOT coalesce(p.all_objects AND p.all_complete, true)"""

SIGNAL_INDICATOR_CONTEXT = f"""WITH known AS ({INDICATOR_TABLE}),
raised AS (SELECT DISTINCT signal_id, time, symbol, type, atr_at_signal FROM signal_records)
SELECT s.signal_id, s.time, s.symbol, s.type, s.atr_at_signal, k.time AS indicator_time,
  k.atr_14, k.rsi_14, k.ema_14, k.sma_14, k.macd
FROM raised s ASOF LEFT JOIN
  (SELECT *, time + INTERVAL 3600 SECOND AS ended FROM known WHERE time_frame = 3600) k
  ON s.symbol = k.symbol AND s.time >= k.ended"""

LATE_TRADE_CORRECTION = f"""WITH {_VALID},
widths AS (SELECT unnest([60, 3600, 14400, 86400]) AS width),
b AS (SELECT valid.*, width, {_floor('timestamp_ms', 'width')} AS w FROM valid, widths),
r AS (SELECT *, max(w) OVER (PARTITION BY product_id, width) AS newest_w,
        max(w) OVER (PARTITION BY product_id, width ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_w FROM b),
candles AS (SELECT {_candle_select('seq', 'width')}, epoch_ms(w) AS inserted_at,
              max(CASE WHEN w < open_w THEN 1 ELSE 0 END) AS late
            FROM r WHERE w < newest_w GROUP BY product_id, width, w),
{_SERIES[5:]},
a AS (SELECT v.*, max(late) OVER (PARTITION BY symbol, time_frame ORDER BY time
                                  ROWS BETWEEN 26 PRECEDING AND CURRENT ROW) AS affected,
        atr <> 0 AND rsi <> 0 AND ema <> 0 AND sma <> 0 AND macd <> 0 AS holds
      FROM v JOIN (SELECT time, symbol, time_frame, late FROM candles) c
      USING (time, symbol, time_frame))
SELECT time, symbol, time_frame, CASE WHEN holds THEN atr END AS atr_14,
  CASE WHEN holds THEN rsi END AS rsi_14, CASE WHEN holds THEN ema END AS ema_14,
  CASE WHEN holds THEN sma END AS sma_14, CASE WHEN holds THEN macd END AS macd
FROM a WHERE n >= 27 AND affected = 1"""

QUARANTINE_RECOVERY = f"""WITH objs AS (
  SELECT DISTINCT frame_no, value FROM feed_frames
  WHERE CASE WHEN json_valid(value)
             THEN json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
             ELSE false END
    AND frame_no NOT IN (SELECT frame_no FROM ({FRAME_DECODE}))),
elems AS (SELECT frame_no, unnest(json_extract(value, '$.data[*]')) AS e,
    CAST(unnest(range(CAST(json_array_length(value, '$.data') AS BIGINT))) AS INTEGER) AS pos
  FROM objs),
typed AS (SELECT frame_no, pos,
  CASE WHEN json_type(e, '$.symbol') = 'VARCHAR' THEN json_extract_string(e, '$.symbol') END
    AS product_id, {_element_number('price')} AS price, {_element_number('qty')} AS quantity,
  CASE WHEN regexp_matches({_TS}, {_ISO_Z.replace("Z$", "(Z|[+-][0-9]{2}:?[0-9]{2})$")})
    THEN epoch_us(TRY_CAST({_TS} AS TIMESTAMPTZ)) // 1000 END AS timestamp_ms
  FROM elems WHERE json_type(e) = 'OBJECT')
SELECT * FROM typed WHERE product_id IS NOT NULL AND price IS NOT NULL
  AND quantity IS NOT NULL AND timestamp_ms IS NOT NULL"""

EXPECTED: dict[str, str] = {
    "ohlcv_candles": OHLCV_CANDLES,
    "ohlcv_candles_event_order": OHLCV_CANDLES_EVENT_ORDER,
    "multi_frame_candles": MULTI_FRAME_CANDLES,
    "ohlcv_candles_by_key": OHLCV_CANDLES_BY_KEY,
    "closed_candle_replay": CLOSED_CANDLE_REPLAY,
    "open_windows_at_stop": OPEN_WINDOWS_AT_STOP,
    "late_trade_drops": LATE_TRADE_DROPS,
    "subscribed_symbols": SUBSCRIBED_SYMBOLS,
    "trade_validation": TRADE_VALIDATION,
    "trade_message_roundtrip": TRADE_MESSAGE_ROUNDTRIP,
    "key_collisions": KEY_COLLISIONS,
    "redelivered_trades": REDELIVERED_TRADES,
    "order_fill_summary": ORDER_FILL_SUMMARY,
    "candle_read_dedup": CANDLE_READ_DEDUP,
    "candle_counts": CANDLE_COUNTS,
    "latest_candles": LATEST_CANDLES,
    "series_slice": SERIES_SLICE,
    "candle_revisions": CANDLE_REVISIONS,
    "candle_compaction": CANDLE_COMPACTION,
    "series_warmup_status": SERIES_WARMUP_STATUS,
    "true_range": TRUE_RANGE,
    "price_changes": PRICE_CHANGES,
    "atr_14": ATR_14,
    "rsi_14": RSI_14,
    "sma_14": SMA_14,
    "ema_14": EMA_14,
    "macd_first_row": MACD_FIRST_ROW,
    "macd_last_row": MACD_LAST_ROW,
    "indicator_table": INDICATOR_TABLE,
    "suppressed_indicator_rows": SUPPRESSED_INDICATOR_ROWS,
    "indicator_table_standard": INDICATOR_TABLE_STANDARD,
    "indicator_snapshot": INDICATOR_SNAPSHOT,
    "indicator_custom_periods": INDICATOR_CUSTOM_PERIODS,
    "indicator_append": INDICATOR_APPEND,
    "signals_append": SIGNALS_APPEND,
    "executions_append": EXECUTIONS_APPEND,
    "positions_daily_upsert": POSITIONS_DAILY_UPSERT,
    "candle_upsert": CANDLE_UPSERT,
    "trade_backfill": TRADE_BACKFILL,
    "trade_message_decode": TRADE_MESSAGE_DECODE,
    "trade_message_rejects": TRADE_MESSAGE_REJECTS,
    "topic_candle_replay": TOPIC_CANDLE_REPLAY,
    "frame_decode": FRAME_DECODE,
    "frame_rejects": FRAME_REJECTS,
    "signal_indicator_context": SIGNAL_INDICATOR_CONTEXT,
    "late_trade_correction": LATE_TRADE_CORRECTION,
    "quarantine_recovery": QUARANTINE_RECOVERY,
}
