"""Reading and writing the tick wire format.

A tick message body is one line ``time,symbol,price,market_cap,volume``:
positional, comma separated, no quoting. Parsing never drops a row and never
raises on bad input (ANSI mode stays on): a field that does not read becomes
NULL, so one bad message cannot stop a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.schemas import WIRE_FIELDS

# Plain decimal syntax with optional sign, fraction and exponent, or the
# special values NaN and (signed) Infinity. Anything else is not a number.
DECIMAL_PATTERN = (r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
                   r"|NaN|[+-]?Infinity)\z")

# The two accepted event-time spellings: ISO-8601 UTC, whole seconds or
# exactly three fraction digits, with literal T and Z.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssX"
ISO_MILLIS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
ISO_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Text form of stored times and bar bounds.
TEXT_TIME = "yyyy-MM-dd HH:mm:ss"
TEXT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def number_or_null(c: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def iso_time_or_null(c: Column) -> Column:
    """UTC timestamp from either accepted ISO form, else NULL.

    The ``X`` pattern letter reads the literal ``Z`` as UTC, so the result
    does not depend on the session time zone.
    """
    return (F.when(c.rlike(ISO_MILLIS_PATTERN), F.try_to_timestamp(c, F.lit(ISO_MILLIS)))
             .when(c.rlike(ISO_SECONDS_PATTERN), F.try_to_timestamp(c, F.lit(ISO_SECONDS))))


def text_time_or_null(c: Column) -> Column:
    """Timestamp from ``yyyy-MM-dd HH:mm:ss`` text (session zone, UTC), else NULL."""
    return F.when(c.rlike(TEXT_TIME_PATTERN), F.try_to_timestamp(c, F.lit(TEXT_TIME)))


def as_text_time(c: Column) -> Column:
    """A timestamp rendered as ``yyyy-MM-dd HH:mm:ss`` (session zone, UTC)."""
    return F.date_format(c, TEXT_TIME)


def decode_payload(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The message body as UTF-8 text in ``value``; key and log metadata drop
    unless named in ``keep``."""
    return messages.select(*keep, F.col("value").cast("string").alias("value"))


def split_fields(lines: DataFrame, sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """The five positional wire fields as text.

    Every separator splits (quotes mean nothing); a missing field is NULL and
    fields after the fifth are ignored.
    """
    parts = F.split(F.col("value"), sep, -1)
    return lines.select(*keep, *[F.get(parts, i).alias(name)
                                 for i, name in enumerate(WIRE_FIELDS)])


def strip_spaces(fields: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Remove every U+0020 space from the five fields, inner ones too.

    This is not ``trim``: tabs, no-break spaces and other white space stay.
    """
    return fields.select(*keep, *[F.translate(F.col(c), " ", "").alias(c)
                                  for c in WIRE_FIELDS])


def cast_fields(fields: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Read price, market cap and volume as doubles; bad numbers become NULL."""
    return fields.select(
        *keep, "raw_time", "symbol",
        *[number_or_null(F.col(c)).alias(c) for c in ("price", "market_cap", "volume")])


def parse_event_time(fields: DataFrame) -> DataFrame:
    """Add ``event_time`` read from ``raw_time`` by the two ISO forms, else NULL."""
    return fields.withColumn("event_time", iso_time_or_null(F.col("raw_time")))


def parse_ticks(messages: DataFrame, keep: Sequence = ()) -> DataFrame:
    """Log messages (``value`` binary) to typed ticks, one row per message.

    Columns: ``keep`` (names or aliased columns), then raw_time, symbol, price, market_cap,
    volume, event_time. All steps are projections, so Catalyst collapses them
    into one codegen stage next to the scan.
    """
    decoded = messages.select(*keep, F.col("value").cast("string").alias("value"))
    return parse_lines(decoded, [c for c in decoded.columns if c != "value"])


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`parse_ticks` for an input whose ``value`` is already text."""
    return parse_event_time(cast_fields(strip_spaces(split_fields(lines, keep=keep),
                                                     keep=keep), keep=keep))


def _fixed(c: Column, decimals: int) -> Column:
    # Java's %.nf rounds half away from zero on the shortest decimal form.
    return F.when(c.isNull(), F.lit("")).otherwise(F.format_string(f"%.{decimals}f", c))


def encode_columns(event_time: Column, symbol: Column, price: Column,
                   market_cap: Column, volume: Column) -> Column:
    """One wire line from typed values; a NULL value gives an empty field."""
    time_text = F.when(event_time.isNull(), F.lit("")).otherwise(
        F.date_format(event_time, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    return F.concat_ws(",", time_text, F.coalesce(symbol, F.lit("")),
                       _fixed(price, 2), _fixed(market_cap, 0), _fixed(volume, 2))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Render typed ticks (event_time, symbol, price, market_cap, volume) as
    wire lines in ``value``: ISO millisecond time, then 2, 0 and 2 decimals."""
    return ticks.select(
        encode_columns(F.col("event_time"), F.col("symbol"), F.col("price"),
                       F.col("market_cap"), F.col("volume")).alias("value"))
