"""Tests for how micro-batches read, write and retain streaming state. All payments are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swipewatch.jobs.backfill import detect
from swipewatch.settings import Limits
from swipewatch.sources.outputs import TransientTable
from swipewatch.streaming import stages, state
from swipewatch.streaming.detector import Detector, Mode, Outputs
from swipewatch.streaming.job import ArrivalOrderError
from swipewatch.streaming.panes import PaneStream
from swipewatch.streaming.screening import DedupStream, GateStream
from swipewatch.streaming.windows import SlidingAlertStream, WindowStatsStream
from tests.support import model
from tests.support.data import assert_same_rows, collect_rows
from tests.support.inbox import BURST


def state_folders(output, stage):
    return sorted(Path(output, "checkpoint", "stages", stage).iterdir())


def test_small_batch_writes_state_only_for_affected_keys(spark, payments, output):
    job = DedupStream(spark, output)
    payments.deliver(job, *[(0, 0)] * 20_000)
    payments.deliver(job, (1, 1), (2, 2, {"event_id": "e77"}))
    assert pq.read_table(state_folders(output, stages.EVENT_STATE)[1]).num_rows == 3
    assert (
        job.state(stages.EVENT_STATE).read().count()
        == job.kept.read().count()
        == 20_001
    )


def test_new_job_instances_evict_expired_state_and_retain_live_state(
    spark, payments, output
):
    payments.deliver(DedupStream(spark, output), (0, 10**6), *[(0, 0)] * 20)
    for hour in (1, 2, 3):
        payments.deliver(DedupStream(spark, output), *[(3600 * hour, 3600 * hour)] * 20)
    assert [folder.name for folder in state_folders(output, stages.EVENT_STATE)] == [
        "batch=2",
        "batch=3",
    ]
    job = DedupStream(spark, output)
    payments.deliver(job, (20_000, 0, {"event_id": "e0"}))
    assert job.kept.read().count() == 81 and not job.leftovers()


def test_state_from_previous_process_is_listed_but_not_deleted(spark, payments, output):
    job = DedupStream(spark, output)
    payments.deliver(job, (0, 0))
    TransientTable._written.clear()
    for hour in (1, 2):
        payments.deliver(job, (3600 * hour, 3600 * hour))
    assert job.leftovers() == [str(state_folders(output, stages.EVENT_STATE)[0])]


def test_card_watermarks_stay_correct_across_state_log_compaction(
    spark, payments, output, monkeypatch
):
    monkeypatch.setattr(state, "MAX_LIVE_BATCHES", 2)
    rng = random.Random(3)
    job = GateStream(spark, output)
    for arrival in range(0, 9000, 1500):
        delays = rng.choices([0, 0, 200, 3500, 9000, -(10**5)], k=30)
        payments.deliver(
            job,
            *(
                (arrival, arrival - delay, {"card_key": f"c{rng.randrange(30)}"})
                for delay in delays
            ),
        )
        assert len(job.state(stages.CARD_STATE).contents(arrival // 1500).batches) <= 2
    flagged_df = job.on_time.read().unionByName(
        job.too_late.read(), allowMissingColumns=True
    )
    expected = [
        (payment.record_id, payment.lag, payment.is_fresh)
        for payment in model.flag_too_late(payments.rows())
    ]
    assert_same_rows(
        flagged_df.select("record_id", "lag_seconds", "is_fresh"), expected
    )


def test_state_is_retained_for_partition_lagging_15_minutes(spark, messages, output):
    detector = Detector(spark, output)
    leading_partition = {"key": "c2", "partition_id": 1}
    messages.deliver(detector, *BURST[:3], (900, 900, leading_partition))
    messages.deliver(
        detector, *BURST[3:], (31, 0, {"event_id": "e0"}), (901, 901, leading_partition)
    )
    backfill = detect(spark.read.parquet(str(messages.folder)))
    (alert,) = collect_rows(backfill["alerts"].drop("generated_at"))
    assert_same_rows(detector.outputs.alerts.read().drop("generated_at"), [alert])
    assert_same_rows(
        detector.outputs.processed.changes.read().drop("run", "batch"),
        collect_rows(backfill["processed"]),
    )


def test_late_payment_on_leading_partition_does_not_duplicate_panes(
    spark, messages, output
):
    class PartitionedPaneStream(PaneStream):
        def prepare(self, stream):
            return Detector.prepare(self, stream)

    job = PartitionedPaneStream(spark, output)
    lagging_partition = {"key": "c2", "partition_id": 1}
    messages.deliver(
        job,
        (0, 0),
        (1, 1, {"merchant_id": "m2"}),
        (70, 2, {"merchant_id": "m0"}),
        (5, 5, lagging_partition),
    )
    messages.deliver(job, (80, 80, lagging_partition))
    job.finish()
    panes_df = (
        job.panes.read().where("card_key = 'c1'").select("timing", "transaction_count")
    )
    assert_same_rows(panes_df, [("ON_TIME", 2), ("LATE", 3)])


def test_rows_behind_eviction_cutoff_fail_job_until_grace_period_is_increased(
    spark, payments, output
):
    payments.deliver(DedupStream(spark, output), (0, 0), (900, 900))
    with pytest.raises(StreamingQueryException, match="870 s behind the clock"):
        payments.deliver(DedupStream(spark, output), (30, 30))
    job = DedupStream(spark, output, limits=Limits(state_grace_seconds=900))
    payments.run(job)
    assert job.kept.read().count() == 3


def test_sliding_aggregates_persist_outside_state_log_across_restarts_and_retries(
    spark, payments, output
):
    payments.deliver(SlidingAlertStream(spark, output), *BURST[:3])
    for name in ("0", ".0.crc"):
        Path(output, "checkpoint", "commits", name).unlink()
    job = SlidingAlertStream(spark, output)
    payments.deliver(job, *BURST[3:], (31, 0, {"event_id": "e0"}))
    assert_same_rows(
        job.alerts.read().select("alert_type", "transaction_count"),
        [("HIGH_FREQUENCY", 6)] * 3,
    )
    assert (job.checkpoint_folder / "stages").names() == [stages.EVENT_STATE]
    assert (job.checkpoint_folder / "sums" / "payments").names() == ["batch=1000000001"]


def test_low_activity_backlog_windows_skip_state_store_but_cross_batch_bursts_do_not(
    spark, payments, output
):
    def make_low_activity_events(start):
        return [
            (second, second, {"card_key": f"q{second}"})
            for second in range(start, start + 100)
        ]

    job = SlidingAlertStream(spark, output)
    future_event_fields = {"card_key": "c2", "country": "BR"}
    payments.deliver(
        job,
        *make_low_activity_events(-2000),
        (-1000, 500, future_event_fields),
        *BURST[:3],
    )
    state_df = spark.read.format("statestore").load(
        (job.checkpoint_folder / "sums").path
    )
    assert state_df.where("key.card_key like 'q%'").count() < 10
    payments.deliver(
        job,
        *BURST[3:],
        (500, 500, future_event_fields | {"country": "AR"}),
        *make_low_activity_events(2000),
    )
    expected = [("HIGH_FREQUENCY", 6)] * 3 + [("MULTI_COUNTRY", 2)] * 6
    assert_same_rows(
        job.alerts.read().select("alert_type", "transaction_count"), expected
    )


def test_sliding_alerts_reject_checkpoint_with_window_state_log(spark, output):
    Path(output, "checkpoint", "stages", stages.WINDOW_STATE).mkdir(parents=True)
    with pytest.raises(ValueError, match="new checkpoint"):
        SlidingAlertStream(spark, output)


def test_rows_behind_watermark_raise_arrival_order_error(spark, payments, output):
    job = WindowStatsStream(spark, output)
    for arrival in (900, 901):
        payments.deliver(job, (arrival, arrival))
    with pytest.raises(ArrivalOrderError, match="behind the watermark"):
        payments.deliver(job, (30, 30))


def test_large_batch_rewrites_small_state_without_retractions(spark, payments, output):
    job = DedupStream(spark, output)
    payments.deliver(job, (0, 0), (0, 0))
    payments.deliver(job, (1, 1, {"event_id": "e0"}), *[(1, 1)] * 9)
    assert (
        pq.read_table(state_folders(output, stages.EVENT_STATE)[1])[
            state.SIGN_COLUMN
        ].to_pylist()
        == [1] * 11
    )
    payments.deliver(job, (2, 2, {"event_id": "e1"}))
    assert job.state(stages.EVENT_STATE).read().count() == job.kept.read().count() == 11


def test_sinks_read_materialized_results_that_are_deleted_after_batch(
    spark, messages, output
):
    plans = []

    class PlanCapturingSink:
        def write(self, df, batch_id):
            plans.append(df._jdf.queryExecution().executedPlan().toString())

    detector = Detector(
        spark,
        output,
        outputs=Outputs(PlanCapturingSink(), PlanCapturingSink(), PlanCapturingSink()),
    )
    messages.deliver(detector, *BURST)
    assert len(plans) == 3 and not any("MapInArrow" in plan for plan in plans)
    assert (detector.checkpoint_folder / "scratch").names() == []


def test_bounded_run_rewrites_only_updated_windows(
    spark, messages, output, monkeypatch
):
    monkeypatch.setattr("swipewatch.streaming.job.MAX_BROADCAST_KEYS", 0)
    detector = Detector(spark, output, mode=Mode.BOUNDED)
    messages.deliver(
        detector, *((second, second) for second in range(-3000, 0, 60)), *BURST[:5]
    )
    messages.deliver(detector, BURST[5], (31, 0, {"event_id": "e0"}))
    assert pq.read_table(state_folders(output, stages.WINDOW_STATE)[1]).num_rows == 2
    assert collect_rows(detector.outputs.alerts.read().select("transaction_count")) == [
        (6,)
    ]
