from collections import Counter

import pytest

from swipewatch.jobs.skew import UnknownTopicError
from swipewatch.plans import partitions, sql
from swipewatch.sources.outputs import SnapshotTable
from tests.support import model
from tests.support.data import assert_same_rows, collect_rows


def murmur2(text):
    def multiply(value):
        return value * 0x5BD1E995 % 2**32

    data = text.encode()
    state = 0x9747B28C ^ len(data)
    while len(data) >= 4:
        word = multiply(int.from_bytes(data[:4], "little"))
        data = data[4:]
        state = multiply(state) ^ multiply(word ^ word >> 24)
    if data:
        state = multiply(state ^ int.from_bytes(data, "little"))
    state = multiply(state ^ state >> 13)
    return (state ^ state >> 15) % 2**31


@pytest.mark.parametrize(
    ("key", "signed_hash"),
    [("abc", 479470107), ("21", -973932308), ("foobar", -790332482)],
)
def test_reference_murmur2_matches_kafka(key, signed_hash):
    assert murmur2(key) == signed_hash % 2**31


def test_repartition_forecast(spark, tables):
    key_counts = Counter(
        message.msg_key for message in tables.raw_messages if message.msg_key
    )
    expected = []
    for size in (3, 12, 48, 192):
        counts_by_partition = {partition: [] for partition in range(size)}
        for key, count in key_counts.items():
            counts_by_partition[murmur2(key) % size].append(count)
        for partition, counts in counts_by_partition.items():
            expected.append(
                (
                    size,
                    partition,
                    sum(counts),
                    len(counts),
                    sum(counts) * size / max(key_counts.total(), 1),
                )
            )
    assert_same_rows(partitions.repartition_forecast(spark, tables.path), expected)


def test_key_mismatches(spark, tables):
    expected = [
        (
            e.record_id,
            e.partition_id,
            e.msg_key,
            e.card_key,
            "different" if e.msg_key else "missing",
        )
        for e in model.valid(model.checked(tables.raw_messages))
        if e.msg_key != e.card_key
    ]
    assert_same_rows(partitions.message_key_mismatches(spark, tables.path), expected)


def test_skew_job_sorts_partitions_and_writes_totals_and_unstable_keys(
    spark, odd, tmp_path
):
    report = collect_rows(
        partitions.partition_skew_report(spark, odd.path, output=str(tmp_path))
    )
    assert [row[0] for row in report] == [0, 1, 2, 7, 40]
    for table, query_name in {
        "totals": "skew_totals",
        "unstable_keys": "unstable_keys",
    }.items():
        assert_same_rows(
            SnapshotTable(spark, f"{tmp_path}/{table}").read(),
            odd.query(sql.load_sql_queries()[query_name])[1],
        )


@pytest.mark.parametrize(
    "topic", ["fraud.alerts", "invalid.events", "transactions.processed"]
)
def test_skew_report_filters_by_topic(spark, odd, topic):
    counts = Counter(
        message.partition_id
        for message in odd.output_messages
        if message.topic == topic
    )
    report_df = partitions.partition_skew_report(spark, odd.path, topic)
    assert_same_rows(report_df.select("partition_id", "messages"), counts.items())


@pytest.mark.parametrize(
    "report", [partitions.partition_skew_report, partitions.skew_totals]
)
def test_unknown_topic_raises(spark, odd, report):
    with pytest.raises(UnknownTopicError, match="no.such.topic"):
        report(spark, odd.path, "no.such.topic")
