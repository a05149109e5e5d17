"""Message keys and their partitions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_key(product_id: Column) -> Column:
    """Topic key of a symbol: every '/' becomes '-', nothing else changes."""
    return F.translate(product_id, "/", "-")


def partition_for_key(key: Column, partitions: int) -> Column:
    """Partition of a key in ``0..partitions-1``.

    Depends only on the key bytes and the partition count (64-bit xxHash), so
    every run, executor and language binding agrees, and one key never spans
    two partitions.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def arrival_key(columns: list[Column]) -> Column:
    """One fixed-width number that sorts like up to three whole-number columns do one after another.

    Aggregates ordered by it stay hash aggregates, which a struct of the columns would
    prevent. Beside others, the last column must lie below 10^17 and the one before it
    below 10^4 if there are three: a log position with its append time in microseconds fits.
    """
    if not 1 <= len(columns) <= 3:
        raise ValueError("arrival order takes one to three whole-number columns")
    places = (0, 17, 21)
    key = None
    for column, place in zip(reversed(columns), places):
        part = column.cast("decimal(19,0)") * F.lit(Decimal(10 ** place))
        key = part if key is None else part + key
    return key.cast("decimal(38,0)")
