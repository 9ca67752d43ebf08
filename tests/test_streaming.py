"""Late ticks and restarts: one availableNow run per delivered file, all on
one checkpoint (made-up ticks of one symbol)."""

import datetime as dt
import os

from tickbars.schemas import BAR

SCHEMA = "event_time timestamp, symbol string, price double"
RUNS = [[("09:00:10", 10), ("09:00:50", 20)], [("09:01:59", 30)], [("09:00:20", 60)],
        [("09:02:00", 40)], [("09:00:30", 999), ("09:01:05", 50)], [("09:02:40", 80)],
        [("09:01:10", 70)], [("09:10:00", 1)]]


def ts(s):
    return dt.datetime(2024, 3, 1, *map(int, s.split(":")))


def bars_of(rows):
    return {r["window_start"][11:16]: (r["avg_price"], r["min_price"], r["max_price"],
                                       r["trade_count"]) for r in rows}


class Recorder:
    """Stands in for a reader or writer: keeps its options and format."""

    def __init__(self, streaming=False):
        self.isStreaming, self.set, self.ended = streaming, {}, None
        self.readStream = self.writeStream = self.write = self

    def format(self, name):
        self.set["format"] = name
        return self

    def option(self, key, value):
        self.set[key] = value
        return self

    def options(self, **pairs):
        self.set.update(pairs)
        return self

    def load(self):
        self.ended = "load"
        return self

    def save(self):
        self.ended = "save"

    def start(self):
        self.ended = "start"
        return self


def test_topic_subscription_options():
    from tickbars.sources.log import source_kafka
    reader = source_kafka(Recorder(), "broker:9092", "ticks", min_partitions=12)
    assert reader.ended == "load"
    assert reader.set == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "ticks",
                          "startingOffsets": "latest", "failOnDataLoss": "false", "minPartitions": "12"}


def test_every_message_lands_in_one_of_two_tables(spark, tmp_path):
    import os

    from tickbars.plans.streams import split_bad_messages
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split_bad_messages(spark, tables, f"{tmp_path}/log")
    ticks, bad = spark.read.parquet(f"{tmp_path}/log/clean=true"), spark.read.parquet(f"{tmp_path}/log/clean=false")
    assert ticks.count() + bad.count() == spark.read.parquet(f"{tables}/tick_messages.parquet").count()
    assert ticks.where("event_time IS NULL OR price IS NULL OR price <= 0").isEmpty() and not bad.isEmpty()


def test_compacting_leaves_one_file_for_little_data(spark, tmp_path):
    from tickbars import catalog
    from tickbars.schemas import BAR
    rows = [("2024-01-01 00:00:00", "2024-01-01 00:01:00", f"S{k}", 1.0, 1.0, 1.0, 1) for k in range(40)]
    spark.createDataFrame(rows, BAR).repartition(10).write.csv(f"{tmp_path}/many")
    catalog.register_table(spark, "default.small_files", BAR, f"{tmp_path}/many")
    assert catalog.compact_table(spark, "default.small_files", f"{tmp_path}/few").count() == 40
    assert len(list((tmp_path / "few").glob("part-*"))) == 1
    spark.sql("DROP TABLE default.small_files")
