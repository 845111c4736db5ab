"""The live order topic: encoding landing lines as JSON messages and decoding
messages back into typed order lines. The same decoding serves batch reads of a
captured topic and streaming reads of the live one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import is_decimal_text, is_integer_text, order_time_from_text
from orderlake.schemas import ORDER_MESSAGE_SCHEMA

# Message keys in publishing order, and the landing column each one is taken from.
MESSAGE_FIELDS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
# Fields that are published as JSON numbers whenever their text is a decimal number.
NUMERIC_FIELDS = ("Quantity", "Price", "Customer ID")
TOPIC = "live_orders"


def _json_value(key: str, text: Column) -> Column:
    """The JSON text of one field: a number, an escaped string or null."""
    as_string = F.to_json(F.array(text))            # '["..."]' or '[null]'
    value = as_string.substr(F.lit(2), F.length(as_string) - 2)
    if key in NUMERIC_FIELDS:
        integer = F.when(is_integer_text(text), text.try_cast("bigint"))
        number = F.when(is_decimal_text(text), text.try_cast("double"))
        finite = number.isNotNull() & (F.abs(number) < F.lit(float("inf")))
        value = (F.when(integer.isNotNull(), integer.cast("string"))
                 .when(finite, number.cast("string"))
                 .otherwise(value))
    return value


def _json_field(key: str, text: Column) -> Column:
    """``"key": value`` for one message field."""
    return F.concat(F.lit(f'"{key}": '), _json_value(key, text))


def encode_order_messages(landing: DataFrame) -> DataFrame:
    """One UTF-8 JSON object per landing line, in a ``value`` column.

    Every key is present, a missing field is JSON null, and quantity, price and
    account number are JSON numbers when their text is a decimal number (so the
    account '20345.0' is sent as 20345.0), else strings. Integer text is sent as
    a JSON integer, so a consumer with an integer quantity field reads it back."""
    parts = [_json_field(key, F.col(column)) for key, column in MESSAGE_FIELDS.items()]
    body = F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
    return landing.select(body.alias("value"))


def publish_order_messages(messages: DataFrame, target: str | None = None, fmt: str = "text",
                           options: dict[str, str] | None = None) -> None:
    """Write encoded messages to a folder of text lines (``target``), or to a
    topic through a sink format such as ``kafka``, configured by ``options``
    (``kafka.bootstrap.servers`` and ``topic``)."""
    writer = messages.write.options(**(options or {}))
    if fmt == "text":
        if target is None:
            raise ValueError("a text sink needs a target folder")
        writer.mode("append").text(target)
    else:
        writer.format(fmt).save()


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Typed order lines from message values, keeping the broker metadata.

    Decoding follows the published schema: a mistyped field (a quantity sent as
    text, say) reads null while the rest of the message survives; a value that is
    not JSON reads as all nulls. ``invoice_date`` is the order time read with the
    source layout and ``revenue`` is quantity times price."""
    value = F.col("value").cast("string")
    data = F.from_json(value, ORDER_MESSAGE_SCHEMA)
    metadata = [c for c in ("topic", "partition", "offset", "timestamp", "timestampType")
                if c in messages.columns]
    parsed = messages.select(*metadata, data.alias("data")).select(*metadata, "data.*")
    return parsed.select(
        "*",
        order_time_from_text(F.col("InvoiceDate")).alias("invoice_date"),
        (F.col("Quantity") * F.col("Price")).alias("revenue"),
    )


def read_order_messages(spark: SparkSession, path: str) -> DataFrame:
    """A captured copy of the order topic stored as Parquet."""
    return spark.read.parquet(path)
