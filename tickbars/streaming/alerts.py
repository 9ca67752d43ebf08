"""Alerts that need a memory per symbol: price moves and silences.

Both read final bars, which a stream emits once and in time order, and keep one
small value per symbol in the checkpointed state store. Restarts and the size of
batches therefore don't change which alerts are raised.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tickbars.functions.wire import as_text_time
from tickbars.session import setting
from tickbars.streaming.bars import bound_lateness
from tickbars.streaming.sinks import sink_parquet

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ONLY_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

MOVE = 0.05             # least relative move since the last alert
SILENCE_MINUTES = 30


class PriceMoves(StatefulProcessor):
    """Remembers each symbol's price at its last alert."""

    def __init__(self, move: float):
        self.move = move

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.reference = handle.getValueState("reference", "price double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        reference = self.reference.get()[0] if self.reference.exists() else None
        for bar in sorted(rows, key=lambda r: r.start):
            change = None if reference is None else round(bar.avg_price / reference - 1, 6)
            if change is not None and abs(change) < self.move:
                continue
            if change is not None:
                yield Row(symbol=key[0], start=bar.start, reference_price=reference, avg_price=bar.avg_price, change=change)
            reference = bar.avg_price
        self.reference.update((reference,))

    def close(self) -> None:
        pass


class Silences(StatefulProcessor):
    """Remembers each symbol's last bar; a timer goes off when it is long past."""

    def __init__(self, minutes: int):
        self.wait = minutes * 60_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "end_ms long, avg_price double")

    def alert(self, key, end_ms: int, avg_price: float | None) -> Row:
        return Row(symbol=key[0], end_ms=end_ms, avg_price=avg_price)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last = self.last.get() if self.last.exists() else None
        if last:
            self.handle.deleteTimer(last[0] + self.wait)
        for bar in sorted(rows, key=lambda r: r.end_ms):
            if last and bar.start_ms - last[0] >= self.wait:
                yield self.alert(key, *last)
            last = (bar.end_ms, bar.avg_price)
        self.last.update(last)
        self.handle.registerTimer(last[0] + self.wait)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield self.alert(key, *self.last.get())
        self.last.clear()

    def close(self) -> None:
        pass


def _final_bars(ticks: DataFrame) -> DataFrame:
    """Minute bars (symbol, window, avg_price), each once it is final."""
    return (bound_lateness(ticks).groupBy(F.window("event_time", "1 minute").alias("window"), "symbol")
            .agg(F.avg("price").alias("avg_price")).where(F.col("symbol").isNotNull()))


def price_alerts(ticks: DataFrame, move: float = MOVE) -> DataFrame:
    """A stream of alerts, one whenever a symbol's bar average has moved by
    ``move`` or more, up or down, since its last alert or else its first bar.

    Small steps add up, so slow drifts raise alerts too. Bars without a finite
    average above 0 don't count. Symbols are compared exactly.
    """
    bars = _final_bars(ticks).where((F.col("avg_price") > 0) & (F.col("avg_price") < float("inf")))
    alerts = bars.select("symbol", F.col("window.start").alias("start"), "avg_price").groupBy("symbol").transformWithState(
        PriceMoves(move), "symbol string, start timestamp, reference_price double, avg_price double, change double", "append", "none")
    return alerts.select("symbol", as_text_time(F.col("start")).alias("window_start"), "reference_price", "avg_price", "change")


def silence_alerts(ticks: DataFrame, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """A stream of alerts, one for each time that a symbol had no bar for
    ``minutes``, raised once the watermark is that far past its last bar.

    ``avg_price`` is that of the last bar, whatever it is. A symbol that comes
    back and falls silent again raises a further alert.
    """
    bars = _final_bars(ticks).select("symbol", "window", F.unix_millis("window.start").alias("start_ms"), F.unix_millis("window.end").alias("end_ms"), "avg_price")
    alerts = bars.groupBy("symbol").transformWithState(Silences(minutes), "symbol string, end_ms long, avg_price double", "append", "eventTime")
    return alerts.select("symbol", as_text_time(F.timestamp_millis("end_ms")).alias("silent_since"), "avg_price")


def start_alerts(spark: SparkSession, alerts: DataFrame, out: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Append alerts to a parquet folder, on a timer or, without one, for all
    that is available now. Own state per symbol needs the RocksDB state store,
    which saves only what a batch changed."""
    with setting(spark, STATE_STORE, ROCKS_DB), setting(spark, ONLY_CHANGES, "true"):
        return sink_parquet(alerts, out, checkpoint, available_now=interval is None, interval=interval)
