"""Tests for the CLI commands that read and write topics, using a fake Kafka connector."""

import json
import pickle
import re
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
)
from pyspark.sql.datasource import WriterCommitMessage as Committed

from swipewatch.cli import main
from swipewatch.sources import kafka
from swipewatch.sources.outputs import SnapshotTable
from swipewatch.streaming.consumer import Consumer
from tests.support import made_up
from tests.support.data import collect_rows


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """Return a folder backing a fake Kafka broker. Each topic write creates one file of (key, value) pairs."""
    appended_at = made_up.at(30)

    def read_records(options):
        for topic in options["subscribe"].split(","):
            files = sorted(Path(options["kafka.bootstrap.servers"]).glob(f"{topic}-*"))
            pairs = (pair for file in files for pair in pickle.loads(file.read_bytes()))
            yield from (
                (*pair, topic, 0, offset, appended_at)
                for offset, pair in enumerate(pairs)
            )

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            records = list(read_records(self.options))

            class BatchReader(DataSourceReader):
                def read(self, partition):
                    return iter(records)

            return BatchReader()

        def simpleStreamReader(self, schema):
            records = list(read_records(self.options))

            class StreamReader(SimpleDataSourceStreamReader):
                def initialOffset(self):
                    return {"next": 0}

                def read(self, start):
                    return iter(records[start["next"] :]), {"next": len(records)}

                def readBetweenOffsets(self, start, end):
                    return iter(records[start["next"] : end["next"]])

            return StreamReader()

        def writer(self, schema, overwrite):
            prefix = (
                f"{self.options['kafka.bootstrap.servers']}/{self.options['topic']}"
            )

            class BatchWriter(DataSourceWriter):
                def write(self, rows):
                    Path(f"{prefix}-{uuid4().hex}").write_bytes(
                        pickle.dumps([(row.key, row.value) for row in rows])
                    )
                    return Committed()

            return BatchWriter()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(kafka, "CONNECTOR", FakeKafkaDataSource.name())
    partitions = [
        SimpleNamespace(partition=lambda partition_id=partition_id: partition_id)
        for partition_id in (0, 1)
    ]
    client = SimpleNamespace(partitionsFor=lambda topic: partitions, close=lambda: None)
    monkeypatch.setattr(
        kafka,
        "open_client",
        lambda spark, settings: settings["bootstrap.servers"] and client,
    )
    return tmp_path


def test_end_to_end_from_raw_topic_to_alert_table(spark, broker, capsys):
    # Synthetic input: a burst of six payments, a duplicate and a truncated message.
    payloads = [made_up.payload(second) for second in (0, 1, 2, 3, 4, 5, 5)] + [
        b'{"cut'
    ]
    (broker / "transactions.raw-0").write_bytes(
        pickle.dumps([(b"c1", payload) for payload in payloads])
    )
    source_args = ["--brokers", str(broker)]
    detector_args = ["--output", f"{broker}/detector"]
    main(["status", *detector_args])
    assert re.search(r"alerts_emitted\| +0", capsys.readouterr().out)
    main(
        [
            "detect",
            *source_args,
            *detector_args,
            "--publish-to",
            str(broker),
            "--mode",
            "bounded",
            "--timing",
            "window-end",
        ]
    )
    main(["status", *detector_args])
    assert re.search(
        r"(?s)alerts_emitted\| +1.*checkpoint_age_seconds", capsys.readouterr().out
    )
    main(["reconcile", *source_args, "--output", f"{broker}/audit"])
    assert (
        SnapshotTable(spark, f"{broker}/audit/partitions")
        .read()
        .where("messages = 0")
        .count()
        == 4
    )
    main(["consume", *source_args, "--once", "--output", f"{broker}/consumer"])
    main(["skew", *source_args, "--output", f"{broker}/skew"])

    def read_topic(name):
        return sorted(
            pair
            for file in broker.glob(f"{name}-*")
            for pair in pickle.loads(file.read_bytes())
        )

    assert read_topic("transactions.processed") == [
        (b"e%d" % second, payloads[second]) for second in range(6)
    ]
    assert [json.loads(value)["raw"] for _, value in read_topic("invalid.events")] == [
        '{"cut'
    ]
    ((alert_id, _),) = read_topic("fraud.alerts")
    alerts_df = Consumer(spark, f"{broker}/consumer").alerts.read()
    assert collect_rows(alerts_df.select("alert_id", "transaction_count")) == [
        (alert_id.decode(), 6)
    ]
    partitions_df = SnapshotTable(spark, f"{broker}/skew/partitions").read()
    assert sorted(collect_rows(partitions_df)) == [
        (0, 8, 100.0, 1, 0),
        (1, 0, 0.0, 0, 0),
    ]
