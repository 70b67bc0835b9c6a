"""Tests for streaming job behaviour across micro-batches. All payments are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import timestamp_seconds

from swipewatch.functions.clock import epoch_day
from swipewatch.operators.alerts import filter_candidate_cells
from swipewatch.operators.configured_rules import (
    assign_rule_windows,
    compute_window_metrics,
)
from swipewatch.operators.windows import (
    to_partial_aggregates,
    assign_windows,
    window_length,
)
from swipewatch.settings import Limits, Thresholds
from swipewatch.streaming import stages
from swipewatch.streaming.consumer import JournalingConsumer, SessionConsumer
from swipewatch.streaming.detector import Detector, Mode, Outputs, Timing
from swipewatch.streaming.live_rules import ConfiguredDetector
from swipewatch.streaming.panes import AlertPublisher, PaneStream
from swipewatch.streaming.replay import Replay
from swipewatch.streaming.screening import DedupStream, GateStream
from swipewatch.streaming.sketches import HotCardStream, MerchantSketchStream
from swipewatch.streaming.windows import EarlyAlertStream, SessionStream
from tests.support import made_up, model
from tests.support.data import assert_same_rows, make_df, collect_rows
from tests.support.inbox import BURST, Inbox
from tests.support.made_up import at


class FailingSink:
    def write(self, df, batch_id):
        raise OSError("the output is out of reach")


def test_detector_updates_alerts_rejects_too_late_events_and_evicts_state(
    spark, messages, output
):
    detector = Detector(spark, output)

    def collect_alert_metrics():
        return collect_rows(
            detector.outputs.alerts.read().select(
                "alert_type", "transaction_count", "amount_sum"
            )
        )

    messages.deliver(detector, *BURST)
    assert collect_alert_metrics() == [("HIGH_FREQUENCY", 6, 6000)]
    messages.deliver(
        detector, (70, 25), (71, 0, {"event_id": "e0"}), (206, 206), (207, 10)
    )
    assert collect_alert_metrics() == [("HIGH_FREQUENCY", 7, 7000)]
    assert collect_rows(detector.outputs.rejects.read().select("lag_seconds")) == [
        (196,)
    ]

    messages.deliver(detector, (9000, 9000, {"key": "c2"}))
    for stage in (stages.CARD_STATE, stages.EVENT_STATE, stages.WINDOW_STATE):
        assert detector.state(stage).read().count() == 1
    messages.deliver(detector, (9001, 9001, {"key": "c2"}))
    for stage in (stages.CARD_STATE, stages.EVENT_STATE, stages.WINDOW_STATE):
        assert len(list(Path(output, "checkpoint", "stages", stage).iterdir())) == 2
    files = sorted(Path(output).rglob("*.parquet"))
    messages.run(detector)
    assert sorted(Path(output).rglob("*.parquet")) == files


def test_batch_retry_is_idempotent_after_failure_between_writes(
    spark, messages, output
):
    tables = Outputs.tables(spark, output)
    messages.deliver(Detector(spark, output), *BURST[:3])
    failing_detector = Detector(
        spark, output, outputs=Outputs(tables.processed, tables.rejects, FailingSink())
    )
    with pytest.raises(StreamingQueryException, match="out of reach"):
        messages.deliver(
            failing_detector,
            *BURST[3:],
            (31, 0, {"event_id": "e0"}),
            (32, 32, {"amount": -1}),
        )

    detector = Detector(spark, output)
    messages.run(detector)
    assert collect_rows(tables.alerts.read().select("transaction_count")) == [(6,)]
    assert (tables.processed.changes.read().count(), tables.rejects.read().count()) == (
        6,
        1,
    )
    valid_counts = {"dropped_too_late": 0, "duplicates_dropped": 1, "unique_events": 6}
    assert dict(collect_rows(detector.counters())) == {
        "invalid_events": 1,
        "valid_events": 7,
        **valid_counts,
    }


def test_updated_rules_apply_to_all_payments_in_open_windows(spark, messages, output):
    rules = [model.Rule(1, "BUSY", "transaction_count", 60, 10, True, True)]

    def read_settings():
        return make_df(spark, "rule_settings", [rule._asdict() for rule in rules])

    detector = ConfiguredDetector(spark, output, read_settings=read_settings)
    messages.deliver(detector, (-900, -900), *BURST)
    assert detector.alerts.read().isEmpty()
    rules[:] = rules[0]._replace(threshold=6), model.Rule(
        2, "SPENDER", "amount_sum", 3600, 6500, False, True
    )
    messages.deliver(detector, (40, 40, {"key": "c2"}))
    assert_same_rows(
        detector.alerts.read().select("alert_type", "metric_value"),
        [("BUSY", 6), ("SPENDER", 7000)],
    )


def test_reenabled_rule_counts_each_payment_once(spark, messages, output):
    rule = model.Rule(1, "ANY", "transaction_count", 3600, 1, True, True)._asdict()
    detector = ConfiguredDetector(
        spark, output, read_settings=lambda: make_df(spark, "rule_settings", [rule])
    )
    counts = []
    for second, is_enabled in enumerate([True, False, True]):
        rule["is_enabled"] = is_enabled
        messages.deliver(detector, (second, second))
        counts += collect_rows(detector.alerts.read().select("metric_value"))
    assert counts == [(1,), (1,), (3,)]


def test_computes_only_required_window_metrics_without_object_hash_aggregate(spark):
    rows = [
        made_up.payment(n, at(n), at(n), merchant_id=f"m{n % 2}", amount=7)
        for n in range(3)
    ]
    metric_specs = [
        ("amount_sum", 10),
        ("merchant_count", 60),
        ("transaction_count", 60),
    ]
    rules_df = make_df(
        spark,
        "rule_settings",
        [model.Rule(1, "ANY", *spec, 1, True, True)._asdict() for spec in metric_specs],
    )
    metrics_df = compute_window_metrics(
        to_partial_aggregates(
            assign_rule_windows(make_df(spark, "card_payments", rows), [10, 60])
        ),
        rules_df,
    )
    expected = [
        ("amount_sum", 10, 21),
        ("merchant_count", 60, 2),
        ("transaction_count", 60, 3),
    ]
    assert_same_rows(
        metrics_df.select("metric", window_length(), "metric_value"), expected
    )
    assert (
        "ObjectHashAggregate"
        not in metrics_df._jdf.queryExecution().executedPlan().toString()
    )


def test_lateness_filter_routes_each_payment_to_one_output(spark, payments, output):
    job = GateStream(
        spark,
        output,
        limits=Limits(late_limit_seconds=10, max_step_seconds=20, card_ttl_seconds=100),
    )
    payments.deliver(job, (0, 0), (1, 500), (2, 9), (3, 10), (110, 0))
    assert_same_rows(job.on_time.read().select("record_id"), [(0,), (1,), (3,), (4,)])
    ((raw, reason),) = collect_rows(job.too_late.read().select("raw", "reason"))
    assert json.loads(raw) == made_up.make_event(9, event_id="e2")
    assert "atraso=11s" in reason and "limite=10s" in reason


def test_dedup_counts_duplicates_and_evicts_expired_ids(spark, payments, output):
    job = DedupStream(spark, output, limits=Limits(dedup_horizon_seconds=30))
    payments.deliver(
        job,
        (0, 0),
        (29, 0, {"event_id": "e0"}),
        (30, 0, {"event_id": "e0"}),
        (200, 200),
    )
    assert collect_rows(job.counts.read().drop("batch")) == [(3, 1)]
    assert collect_rows(job.state(stages.EVENT_STATE).read()) == [("e3", at(230))]


def test_pane_is_not_emitted_before_window_end(spark, payments, output):
    job = PaneStream(spark, output)

    def read_panes():
        return job.panes.read().select(
            "window_start", "pane_index", "timing", "transaction_count"
        )

    payments.deliver(job, (0, 0), (59, 1))
    assert_same_rows(read_panes(), [])
    payments.deliver(job, (60, 2))
    assert_same_rows(read_panes(), [(at(0), 0, "ON_TIME", 2), (at(0), 1, "LATE", 3)])
    payments.deliver(job, (179, 3), (180, 4), (180, 180))
    job.finish()
    assert_same_rows(
        read_panes().where("transaction_count in (1, 4)"),
        [(at(0), 2, "LATE", 4), (at(180), 0, "ON_TIME", 1)],
    )
    assert read_panes().count() == 4
    with pytest.raises(StreamingQueryException, match="needs a new checkpoint"):
        payments.deliver(job, (181, 181))


def test_alert_versions_are_written_in_order(spark, payments, output):
    payments.deliver(
        AlertPublisher(spark, output),
        *BURST,
        *((arrival, 1) for arrival in range(179, 59, -1)),
    )
    files = sorted(Path(output, "messages").rglob("*.parquet"))
    assert [
        n
        for file in files
        for n in pq.read_table(file)["transaction_count"].to_pylist()
    ] == list(range(6, 127))


def test_early_alert_is_emitted_once_on_triggering_payment(spark, payments, output):
    job = EarlyAlertStream(spark, output)
    alert_snapshots = []
    for events in (BURST[:5], BURST[5:], [(40, 40)]):
        payments.deliver(job, *events)
        alert_snapshots.append(
            collect_rows(job.alerts.read().select("alert_type", "lead_ms"))
        )
    assert alert_snapshots == [
        [],
        [("HIGH_FREQUENCY", 30_000)],
        [("HIGH_FREQUENCY", 30_000)],
    ]


def test_late_payment_merges_two_sessions(spark, payments, output):
    job = SessionStream(spark, output, limits=Limits(state_grace_seconds=0))
    payments.deliver(job, (0, 0), (480, 480))
    assert job.sessions().count() == 2
    payments.deliver(job, (480, 300), (2000, 2000))
    session_columns = "session_start", "session_end", "transaction_count"
    assert collect_rows(job.closed.read().select(*session_columns)) == [
        (at(0), at(480), 3)
    ]


def test_sketches_are_evicted_by_arrival_time_only(spark, payments, output):
    job = MerchantSketchStream(spark, output)
    payments.deliver(job, (0, 0), (1, 10**7))
    payments.deliver(job, (2, 2), (9000, 9000))
    progress = payments.deliver(job, (9001, 9001))
    assert progress.stateOperators[0].numRowsRemoved == 1
    assert sorted(collect_rows(job.hours.read().select("transaction_count"))) == [
        (1,),
        (2,),
        (2,),
    ]


def test_hot_card_state_stays_bounded(spark, messages, output):
    job = HotCardStream(spark, output, min_share=0.3, tolerance=0.1)
    for start in (0, 100):
        keys = (
            ["hot"] * 100 + [f"k{n}" for n in range(start, start + 100)] + ["warm"] * 5
        )
        messages.deliver(job, *((0, 0, {"key": key}) for key in keys))
        assert job.summary("counters").read().count() <= 10
        assert collect_rows(job.hot_cards().select("msg_key")) == [("hot",)]


def test_consumer_resumes_after_restart(spark, odd, output):
    replay = Replay(make_df(spark, "output_messages", odd.output_messages))
    while replay.pending:
        consumer = JournalingConsumer(spark, output)
        replay.feed(consumer, slices=1)
    versions_by_id = model.group_by(
        model.well_formed_alerts(odd.output_messages), lambda alert: alert.alert_id
    )
    expected_versions = [
        (alert.record_id, version_no)
        for versions in versions_by_id.values()
        for version_no, alert in enumerate(versions, 1)
    ]
    assert_same_rows(
        consumer.journal.read().select("record_id", "version_no"), expected_versions
    )
    expected_reasons = [
        (reject.record_id, reject.reason)
        for reject in model.reject_envelopes(odd.output_messages)
    ]
    assert_same_rows(
        consumer.reasons.read().select("record_id", "reason"), expected_reasons
    )


def test_window_end_policy_emits_at_window_end_and_after_each_late_payment(
    spark, messages, output
):
    def deliver_and_collect(*events):
        messages.deliver(Detector(spark, output, timing=Timing.WINDOW_END), *events)
        return sorted(
            collect_rows(
                detector.versions.read().select("transaction_count", "timing", "due_at")
            )
        )

    detector = Detector(spark, output, timing=Timing.WINDOW_END)
    assert [total for _, total in collect_rows(detector.counters())] == [0] * 5
    assert deliver_and_collect(*BURST) == []
    assert deliver_and_collect((60, 60, {"key": "c2", "amount": 6_000_000})) == [
        (6, "ON_TIME", at(60))
    ]
    assert deliver_and_collect((70, 25))[1:] == [(7, "LATE", at(70))]
    detector.finish()
    assert_same_rows(
        detector.outputs.alerts.read().select("card_key", "transaction_count"),
        [("c1", 7), ("c2", 1)],
    )
    counters_df = detector.counters(with_alerts=True)
    assert [total for _, total in collect_rows(counters_df)] == [
        0,
        8,
        0,
        0,
        8,
        3,
    ] and len(counters_df.inputFiles()) == 1


def test_candidate_filter_keeps_only_windows_that_may_trigger_alerts(spark):
    candidate_cards = {
        "busy": [{}] * 6,
        "refunded": [{"amount": 6_000_000}, {"amount": -6_000_000}],
        "abroad": [{"country": "PY"}, {"country": "BR"}],
        "shopper": [{"merchant_id": f"m{n}"} for n in range(4)],
    }
    cards = candidate_cards | {f"quiet{n}": [{}, {}] for n in range(100)}
    rows = [
        made_up.payment(0, card_key=card, **fields)
        for card, overrides in cards.items()
        for fields in overrides
    ]
    partials_df = to_partial_aggregates(
        assign_windows(make_df(spark, "card_payments", rows))
    )
    counts_df = (
        filter_candidate_cells(partials_df, Thresholds(), len(rows))
        .groupBy("card_key")
        .count()
    )
    assert dict(collect_rows(counts_df)) == {
        card: len(overrides) for card, overrides in candidate_cards.items()
    }


def test_replay_batches_stay_balanced_and_bounded_with_arrival_time_outlier(
    spark, output
):
    rows = [
        {
            "record_id": n,
            "arrival_time": at(n or -(10**8)),
            "msg_value": made_up.payload(n),
        }
        for n in range(300)
    ]
    detector = Detector(spark, output, mode=Mode.BOUNDED)
    Replay(make_df(spark, "raw_messages", rows)).catch_up(detector)
    batch_sizes = [
        size for (size,) in collect_rows(detector.tallies.read().select("kept"))
    ]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 300 and max(batch_sizes) < 130


def test_replay_writes_enough_files_per_day_for_parallel_reads(spark):
    arrivals_df = spark.range(7 * 86_400).select(
        timestamp_seconds("id").alias("arrival_time")
    )
    replay = Replay(arrivals_df, epoch_day("arrival_time"), min_slices=1)
    file_counts = [
        len(list(day.glob("*.parquet")))
        for day in Path(replay._waiting.path.removeprefix("file:")).glob("s*")
    ]
    assert (
        len(file_counts) == 7
        and min(file_counts) >= min(spark.sparkContext.defaultParallelism, 16) - 1
    )


def test_consumer_compaction_bounds_read_amplification(spark, odd, output):
    consumer = JournalingConsumer(spark, output, compact_every=2)
    folder_counts = []

    def record_folder_count(_):
        folder_counts.append(
            len({Path(path).parent for path in consumer.alerts.read().inputFiles()})
        )

    alerts = [
        message for message in odd.output_messages if message.topic == "fraud.alerts"
    ]
    Replay(make_df(spark, "output_messages", alerts), min_slices=7).feed(
        consumer, watch=record_folder_count
    )
    assert folder_counts == [1, 2, 2, 3, 2, 3, 2]
    versions_by_id = model.group_by(
        model.well_formed_alerts(alerts), lambda alert: alert.alert_id
    )
    expected_versions = [
        (alert.record_id, version_no)
        for versions in versions_by_id.values()
        for version_no, alert in enumerate(versions, 1)
    ]
    assert_same_rows(
        consumer.journal.read().select("record_id", "version_no"), expected_versions
    )
    assert dict(
        collect_rows(consumer.alerts.read().select("alert_id", "versions"))
    ) == {alert_id: len(versions) for alert_id, versions in versions_by_id.items()}


def test_consumer_exits_when_idle_and_resets_counts_for_next_session(
    spark, tmp_path, output
):
    inbox = Inbox(spark, tmp_path / "inbox", "output_messages")

    def run_session(*record_ids):
        for record_id in record_ids:
            inbox.add(
                [
                    {
                        "record_id": record_id,
                        "topic": "invalid.events",
                        "arrival_time": at(0),
                        "msg_value": "{}",
                    }
                ]
            )
        reports = SessionConsumer(spark, output, idle_seconds=1).run(
            inbox.stream, trigger_seconds=0
        )
        return collect_rows(
            reports["sessions"].select(
                "first_record_id", "invalid_events", "alert_messages"
            )
        )

    assert [run_session(1, 2), run_session(), run_session(3)] == [
        [(1, 2, 0)],
        [(None, 0, 0)],
        [(3, 1, 0)],
    ]
