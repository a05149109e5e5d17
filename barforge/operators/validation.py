"""Record validation: complete rows, one row per delivery id.

The trade record requires every field and coerces types but checks no
ranges, so zero or negative prices and quantities are valid and symbols keep
their spelling. A row missing a field is set aside, never repaired.

Copies of a delivery are exact, so deduplication is a ``distinct`` over the
columns a job needs (the id included): a hash aggregate with no aggregate
buffers, combined map-side before the shuffle, so a group of copies holding
a large share of the log never reaches one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRADE_FIELDS = ["price", "quantity", "timestamp_ms"]
TRADE_COLUMNS = ["seq", "product_id", "price", "quantity", "timestamp_ms"]


def all_present(columns: list[str]) -> Column:
    """True when every named column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def complete_trades(trades: DataFrame) -> DataFrame:
    """Trades with price, quantity and event time present (copies kept)."""
    return trades.where(all_present(TRADE_FIELDS))


def valid_trades(trades: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Complete trades, each ``seq`` once (re-deliveries are exact copies).

    ``columns`` (default: all but ``received_at``) are kept; ``seq`` always is.
    """
    cols = list(dict.fromkeys(["seq"] + (columns or TRADE_COLUMNS)))
    # Grouping turns -0.0 into 0.0, so the doubles are carried beside the key.
    doubles = [c for c in cols if c in ("price", "quantity")]
    rows = complete_trades(trades).select(*cols)
    if not doubles:
        return rows.distinct()
    return rows.groupBy(*[c for c in cols if c not in doubles]).agg(
        *[F.any_value(c).alias(c) for c in doubles]).select(*cols)


def validate_trades(trades: DataFrame) -> DataFrame:
    """Every distinct ``seq`` with a ``valid`` flag, ready to split.

    ``valid`` is true when price, quantity and timestamp_ms are all present.
    """
    return (trades.select(*TRADE_COLUMNS).distinct()
            .withColumn("valid", all_present(TRADE_FIELDS)))


def split_complete_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with every column present, rows with a null) for append tables."""
    ok = all_present(records.columns)
    return records.where(ok), records.where(~ok)
