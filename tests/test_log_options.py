"""What the Kafka branches of the message log ask of Spark, seen through a recording reader and writer."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.sources import log as mlog

BROKERS = "broker-1:9092,broker-2:9092"


class Recorder:
    """Stands for Spark's readers and writers: keeps the format, the options and the final action."""

    def __init__(self):
        self.asked, self.source, self.action = {}, None, None

    def format(self, name):
        self.source = name
        return self

    def option(self, name, value):
        self.asked[name] = value
        return self

    def options(self, **named):
        self.asked.update(named)
        return self

    def load(self):
        self.action = "load"
        return self

    def save(self):
        self.action = "save"

    def select(self, *columns):
        self.columns = columns
        return self


class Session:
    def __init__(self):
        self.read = self.readStream = Recorder()


class Messages:
    """Rows to publish; remembers how their columns were selected."""

    def __init__(self):
        self.write, self.selected = Recorder(), None

    def select(self, *columns):
        self.selected = columns
        return self


RECORD = ("topic", "partition", "offset", "timestamp", "key", "value")


def test_stream_source_follows_the_topic_as_a_named_group(spark):
    session = Session()
    source = mlog.MessageLog("input-event", bootstrap_servers=BROKERS, options={"failOnDataLoss": "false"})
    stream = mlog.read_stream(session, source, starting="latest", group_id="top-words",
                              max_per_trigger=5000, min_partitions=24)
    assert (stream.source, stream.action, stream.columns) == ("kafka", "load", RECORD)
    assert stream.asked == {
        "kafka.bootstrap.servers": BROKERS, "subscribe": "input-event", "startingOffsets": "latest",
        "failOnDataLoss": "false", "kafka.group.id": "top-words", "maxOffsetsPerTrigger": "5000",
        "minPartitions": "24"}


def test_stream_source_leaves_out_what_is_not_asked_for(spark):
    source = mlog.MessageLog("input-event", bootstrap_servers=BROKERS)
    asked = mlog.read_stream(Session(), source).asked
    assert asked == {"kafka.bootstrap.servers": BROKERS, "subscribe": "input-event", "startingOffsets": "earliest"}


def test_batch_read_covers_the_whole_topic(spark):
    records = mlog.read(Session(), mlog.MessageLog("output-event", bootstrap_servers=BROKERS))
    assert (records.source, records.columns) == ("kafka", RECORD)
    assert records.asked == {"kafka.bootstrap.servers": BROKERS, "subscribe": "output-event",
                             "startingOffsets": "earliest", "endingOffsets": "latest"}


def test_results_are_sent_with_acknowledgement_of_all_replicas(spark):
    log = mlog.MessageLog("output-event", bootstrap_servers=BROKERS, options={"kafka.linger.ms": "50"})
    for send in (lambda rows: mlog.publish(rows, log), lambda rows: mlog.publish_epoch(rows, log, "run", 3)):
        rows = Messages()
        send(rows)
        assert (rows.write.source, rows.write.action) == ("kafka", "save")
        assert rows.write.asked == {
            "kafka.bootstrap.servers": BROKERS, "topic": "output-event", "kafka.acks": "all", "kafka.retries": "3",
            "kafka.batch.size": "16384", "kafka.linger.ms": "50", "kafka.buffer.memory": "33554432"}
        assert [str(c) for c in rows.selected] == [str(F.col(n).cast("binary").alias(n)) for n in ("key", "value")]
