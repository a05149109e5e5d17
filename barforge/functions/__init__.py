"""Column expressions shared by batch and streaming jobs. All run in the JVM."""

from barforge.functions.codecs import (
    decode_frame_trades, decode_trade_message, encode_trade_message,
    iso_z_to_millis,
)
from barforge.functions.keys import message_key, partition_for_key
from barforge.functions.time import (
    millis_to_timestamp, window_start_millis, yyyymm,
)

__all__ = [
    "decode_frame_trades", "decode_trade_message", "encode_trade_message",
    "iso_z_to_millis", "message_key", "partition_for_key",
    "millis_to_timestamp", "window_start_millis", "yyyymm",
]
