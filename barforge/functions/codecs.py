"""JSON codecs for feed frames and trade messages, as column expressions.

Frames carry ``price`` and ``qty`` either as JSON numbers or as numeric
strings, so both are declared as text in the parse schema (Spark keeps a
number's JSON spelling when the field is a string) and converted with
``try_cast`` after a strict numeric pattern. A value that cannot be read
becomes null and the row is set aside by the caller, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barforge.sources.schemas import ELEMENTS_JSON, FRAME_JSON, MESSAGE_JSON

# ISO-8601 UTC instant ending in 'Z' with at most six fraction digits.
ISO_Z_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
# The same instant, ending in 'Z' or a numeric offset.
ISO_OFFSET_PATTERN = ISO_Z_PATTERN.replace("Z$", r"(Z|[+-]\d{2}(:?\d{2})?)$")
# A JSON number, also accepted when it arrives quoted as a string.
NUMERIC_PATTERN = r"^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def numeric_text_to_double(text: Column) -> Column:
    """A JSON number or numeric string to a double; null otherwise."""
    return F.when(text.rlike(NUMERIC_PATTERN), text.try_cast("double"))


def iso_z_to_millis(text: Column) -> Column:
    """``2024-01-01T00:00:01.123999Z`` to epoch ms, truncated (1704067201123).

    Anything else, including a ``+00:00`` suffix or an impossible date, is null.
    """
    return F.when(text.rlike(ISO_Z_PATTERN),
                  F.unix_millis(text.try_cast("timestamp")))


def instant_to_millis(text: Column) -> Column:
    """An ISO-8601 instant with ``Z`` or a numeric offset to epoch ms, truncated."""
    spelled = F.regexp_replace(text, r"([+-]\d{2}):?(\d{2})?$", "$1:$2")
    zoned = F.when(text.rlike(r"T.*[+-]\d{2}$"), F.concat(text, F.lit(":00"))).when(
        text.endswith("Z"), text).otherwise(spelled)
    return F.when(text.rlike(ISO_OFFSET_PATTERN), F.unix_millis(zoned.try_cast("timestamp")))


def _parse(value: Column, schema) -> Column:
    """The text as one JSON object; null if it is anything else or holds further text.

    Text that closes one kind of bracket too many cannot be both an array's only element
    and an object's only member.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    member = F.from_json(F.concat(F.lit('{"value":'), value, F.lit("}")),
                         StructType([StructField("value", schema)]), {"allowSingleQuotes": "false"})
    return F.when(alone, member["value"])


def string_member(member: Column) -> Column:
    """A variant's text if it is a JSON string; null otherwise."""
    return F.when(F.schema_of_variant(member) == "STRING",
                  F.try_variant_get(member, "$", "string"))


def parse_frame(value: Column) -> Column:
    """Parse a frame's text; ``data`` is null unless it is an array of objects."""
    return _parse(value, FRAME_JSON)


def parse_elements(value: Column) -> Column:
    """The frame's ``data`` elements of any kind; null unless ``data`` is an array."""
    return _parse(value, ELEMENTS_JSON)["data"]


def decode_frame_trades(data: Column) -> Column:
    """Typed trades of a parsed ``data`` array, in array order.

    Each element becomes ``struct(product_id, price, quantity, timestamp_ms)``
    with nulls where a field is missing or unreadable.
    """
    return F.transform(data, lambda e: F.struct(
        string_member(e["symbol"]).alias("product_id"),
        numeric_text_to_double(e["price"]).alias("price"),
        numeric_text_to_double(e["qty"]).alias("quantity"),
        iso_z_to_millis(e["timestamp"]).alias("timestamp_ms")))


def trade_complete(t: Column) -> Column:
    """All four trade fields present."""
    return (t["product_id"].isNotNull() & t["price"].isNotNull()
            & t["quantity"].isNotNull() & t["timestamp_ms"].isNotNull())


def encode_trade_message(product_id: Column, quantity: Column, price: Column,
                         timestamp_ms: Column) -> Column:
    """The trade as a JSON object with exactly the four trade members.

    Doubles are written in a form that parses back to the same bits.
    """
    return F.to_json(F.struct(
        product_id.alias("product_id"), quantity.alias("quantity"),
        price.alias("price"), timestamp_ms.alias("timestamp_ms")))


def decode_trade_message(value: Column) -> Column:
    """Decode a message value to ``struct(product_id, quantity, price, timestamp_ms)``.

    ``timestamp_ms`` must be a JSON integer (strings and fractions give null);
    ``quantity`` and ``price`` may be numbers or numeric strings. Extra members
    are ignored. The struct is null when the text is not a JSON object.
    """
    # The lambda's variable holds the parsed value, which is used several times.
    return F.transform(F.array(_parse(value, MESSAGE_JSON)), lambda m: F.when(m.isNotNull(), F.struct(
        string_member(m["product_id"]).alias("product_id"),
        numeric_text_to_double(m["quantity"]).alias("quantity"),
        numeric_text_to_double(m["price"]).alias("price"),
        m["timestamp_ms"].alias("timestamp_ms"))))[0]
