import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, current_timestamp, lit

from swipewatch.operators.alerts import with_generated_at
from swipewatch.operators.messages import encode_alerts, encode_rejects, read_alerts
from swipewatch.plans.windows import rule_alerts
from swipewatch.sources.folders import SHARED_FOLDER_SETTING, Folder, scratch_path
from swipewatch.sources.json_lines import HiddenFileError, read_lines
from swipewatch.sources.kafka import Broker, TopicSink, from_kafka_records
from swipewatch.sources.outputs import (
    BatchTable,
    SnapshotTable,
    UpsertTable,
    make_latest_merge,
)
from swipewatch.sources.tables import literal_table
from tests.support.data import assert_same_rows, collect_rows

# Dummy address; no test connects to it.
BROKER = Broker("broker.invalid:9092", {"kafka.security.protocol": "SSL"})


def make_key_value_df(spark, **values):
    return literal_table(spark, list(values.items()), "name string, value int")


def fake_cluster_session(spark, shared_folder):
    """Return a SparkSession stub that appears to run on a YARN cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {SHARED_FOLDER_SETTING: shared_folder}
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_path_uses_shared_folder_on_cluster(spark, tmp_path):
    path = scratch_path(fake_cluster_session(spark, str(tmp_path)), "trial")
    assert path.startswith(f"{tmp_path}/trial-") and Folder(spark, path).exists()
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_path(fake_cluster_session(spark, None), "trial")


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    assert table.write(make_key_value_df(spark, a=1), 1)
    assert not table.write(make_key_value_df(spark, a=2), 1)
    with pytest.raises(PySparkException):
        table.write(
            make_key_value_df(spark, a=3, b=0).withColumn("value", 1 % col("value")), 2
        )
    assert table.write(make_key_value_df(spark, d=2), 2)
    assert_same_rows(
        BatchTable(spark, str(tmp_path)).read(), [("a", 1, 1), ("d", 2, 2)]
    )


def test_snapshot_replace_overwrites_all_rows(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(make_key_value_df(spark, a=1, b=1))
    SnapshotTable(spark, str(tmp_path)).replace(make_key_value_df(spark, a=2))
    assert_same_rows(SnapshotTable(spark, str(tmp_path)).read(), [("a", 2)])


def test_compaction_preserves_read_results(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), make_latest_merge("name"))
    table.write(make_key_value_df(spark, a=2, b=2), 2)
    table.write(make_key_value_df(spark, a=3), 3)
    table.compact()
    assert_same_rows(table.read(), [("a", 3), ("b", 2)])
    assert not any("/changes/" in path for path in table.read().inputFiles())
    table.write(make_key_value_df(spark, b=4), 4)
    assert_same_rows(table.read(), [("a", 3), ("b", 4)])
    table.write(make_key_value_df(spark, a=1, older=1), 1)
    assert_same_rows(table.read(), [("a", 3), ("b", 4), ("older", 1)])


def test_lines_are_numbered_across_file_splits(spark, tmp_path, tiny_segments, setting):
    files = {
        "a +%.jsonl": [f"line {number}" if number % 9 else "" for number in range(300)],
        "b.jsonl": ["{"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    setting("spark.sql.files.maxPartitionBytes", 500)
    lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df,
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )


def test_files_are_deduplicated_only_when_name_and_content_match(spark, tmp_path):
    folder = tmp_path / "in box"
    for name, content in {
        "d1": b"a\r\n{\r}\n",
        "d2": b"b\xff\r\n",
        "d3": b"a\r\n{\r}\n",
    }.items():
        (folder / name).mkdir(parents=True)
        (folder / name / "part-0.jsonl").write_bytes(content)
        (folder / name / "_SUCCESS").touch()
    lines_df = read_lines(spark, str(folder)).withColumn(
        "line_text", col("line_text").cast("binary")
    )
    expected = [
        ("d1/part-0.jsonl", 1, b"a"),
        ("d1/part-0.jsonl", 2, b"{\r}"),
        ("d2/part-0.jsonl", 1, b"b\xff"),
    ]
    assert_same_rows(lines_df, expected)
    assert (
        read_lines(spark, str(folder / "d2" / "part-0.jsonl")).first().file_name
        == "part-0.jsonl"
    )
    (folder / "d2" / "_b.jsonl").write_text("{}")
    with pytest.raises(HiddenFileError, match="_b.jsonl"):
        read_lines(spark, str(folder))


def test_compaction_rejects_mismatched_table_kind(spark, tmp_path):
    UpsertTable(
        spark, str(tmp_path), lambda df: df.groupBy("name").sum(), "sums"
    ).write(make_key_value_df(spark, a=1), 1)
    with pytest.raises(ValueError, match="kind sums"):
        UpsertTable(spark, str(tmp_path), make_latest_merge("name")).compact()


def test_subscription_starts_at_earliest_offset():
    assert BROKER.subscription(["a", "b"]) == {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }


def test_alerts_round_trip_through_kafka_records(spark, odd):
    alerts_df = rule_alerts(spark, odd.path)
    sent_df = TopicSink(
        BROKER, "fraud.alerts", encode_alerts, order=["transaction_count"]
    ).records(with_generated_at(alerts_df))
    assert sent_df.dtypes == [("key", "binary"), ("value", "binary")]
    metadata = {
        "topic": lit("fraud.alerts"),
        "partition": lit(2),
        "offset": lit(5).cast("long"),
    }
    received_df = from_kafka_records(
        sent_df.withColumns(metadata).withColumn("timestamp", current_timestamp())
    )
    assert_same_rows(
        received_df.select("msg_key"), collect_rows(alerts_df.select("alert_id"))
    )
    assert_same_rows(
        read_alerts(received_df).select(*alerts_df.columns), collect_rows(alerts_df)
    )


def test_reject_keys_are_stable_across_retries(spark):
    rejects_df = literal_table(
        spark,
        [(1, None, "why"), (2, None, "why")],
        "record_id long, raw string, reason string",
    )
    first, retried = (
        collect_rows(
            TopicSink(BROKER, "invalid.events", encode_rejects).records(rejects_df)
        )
        for _ in range(2)
    )
    assert first == retried and first[0][0] != first[1][0]
    assert json.loads(first[0][1]) == {"raw": None, "reason": "why"}
