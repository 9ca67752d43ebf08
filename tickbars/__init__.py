"""Price-tick analytics on Spark.

Raw tick messages (a Kafka-style log, or text files landed from it) are parsed
into typed ticks, rolled up into per-symbol event-time bars, written through
checkpointed streaming sinks, registered as catalog tables and reported on.
Every operator is a plain function over DataFrames; batch and streaming share
the same parsing and aggregation code.
"""

__all__ = ["schemas", "session"]
