"""Fixed, positional schemas of the tick data. Nothing is inferred."""

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

# The five wire fields of a tick message, as text, in wire order.
WIRE_FIELDS = ["raw_time", "symbol", "price", "market_cap", "volume"]

# Typed tick as the parser yields it.
TICK = StructType([
    StructField("raw_time", StringType()),
    StructField("symbol", StringType()),
    StructField("price", DoubleType()),
    StructField("market_cap", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("event_time", TimestampType()),
])

# Stored tick table (landed CSV files): event_time is kept as text.
STORED_TICK = StructType([
    StructField("event_time", StringType()),
    StructField("symbol", StringType()),
    StructField("price_usd", DoubleType()),
    StructField("marketcap_usd", DoubleType()),
    StructField("volume24h", DoubleType()),
])

# Bar table written by the streaming job.
BAR = StructType([
    StructField("window_start", StringType()),
    StructField("window_end", StringType()),
    StructField("symbol", StringType()),
    StructField("avg_price", DoubleType()),
    StructField("min_price", DoubleType()),
    StructField("max_price", DoubleType()),
    StructField("trade_count", IntegerType()),
])

# Second bar table: the same layout with a 64-bit ``records`` count.
AGG_BAR = StructType(BAR.fields[:6] + [StructField("records", LongType())])

# A message as a Kafka-style log exposes it.
LOG_MESSAGE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

BAR_COLUMNS = [f.name for f in BAR.fields]
AGG_BAR_COLUMNS = [f.name for f in AGG_BAR.fields]
STORED_TICK_COLUMNS = [f.name for f in STORED_TICK.fields]
