"""Complete trades inside frames that ingest set aside or took for heartbeats.

Ingest accepts a frame whole or not at all. Here each element of such a frame is
judged alone, so that one bad trade no longer costs its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.codecs import (
    instant_to_millis, numeric_text_to_double, parse_elements, string_member, trade_complete,
)
from barforge.operators.ingest import HEARTBEAT, classify_frames


def _trade(element: Column) -> Column:
    def text(name: str) -> Column:
        return F.try_variant_get(element, f"$.{name}", "string")

    return F.struct(
        string_member(F.try_variant_get(element, "$.symbol", "variant")).alias("product_id"),
        numeric_text_to_double(text("price")).alias("price"),
        numeric_text_to_double(text("qty")).alias("quantity"),
        instant_to_millis(text("timestamp")).alias("timestamp_ms"))


def set_aside_elements(frames: DataFrame) -> DataFrame:
    """One row per ``data`` element of every frame that ingest dropped or rejected.

    ``recovered`` marks complete trades; ``element`` keeps the JSON text.
    """
    rejected = classify_frames(frames).where(F.col("reason").isNotNull()).select("frame_no", "value")
    mistaken = frames.where(F.col("value").contains(HEARTBEAT)).select("frame_no", "value")
    elements = rejected.unionByName(mistaken).distinct().select(
        "frame_no", F.posexplode(parse_elements(F.col("value"))).alias("pos", "e"))
    typed = elements.select("frame_no", "pos", _trade(F.col("e")).alias("t"),
                            F.to_json("e").alias("element"))
    return typed.select("frame_no", "pos", "t.*", trade_complete(F.col("t")).alias("recovered"), "element")
