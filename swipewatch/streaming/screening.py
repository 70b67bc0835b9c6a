"""Standalone streaming jobs for the detector's screening stages: validation, lateness filtering and deduplication."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from swipewatch.functions.event_schema import BAD_JSON, BAD_SCHEMA, BAD_TIME
from swipewatch.operators.gate import flag_late_payments, late_reason
from swipewatch.operators.messages import payment_payload
from swipewatch.operators.validation import validate_events
from swipewatch.settings import ARRIVAL_ORDER
from swipewatch.sources.outputs import make_latest_merge
from swipewatch.streaming import stages
from swipewatch.streaming.job import MicroBatch, StreamJob


class ValidationRates(StreamJob):
    """Upserts hourly counts of valid and invalid raw messages into `hours`."""

    output_mode = "update"

    def __post_init__(self) -> None:
        self.hours = self.upsert_table("hours", make_latest_merge("hour_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        reason_code = col("reason_code")
        validated_df = validate_events(stream).select("arrival_time", reason_code)
        watermarked_df = validated_df.withWatermark(
            "arrival_time", f"{self.limits.state_grace_seconds} seconds"
        )
        counts_df = watermarked_df.groupBy(window("arrival_time", "1 hour")).agg(
            count("*").alias("messages"),
            count_if(reason_code.isNull()).alias("valid"),
            count_if(reason_code == BAD_JSON).alias("bad_json"),
            count_if(reason_code == BAD_SCHEMA).alias("bad_schema"),
            count_if(reason_code == BAD_TIME).alias("bad_time"),
            (count(reason_code) / count("*")).alias("invalid_share"),
        )
        return counts_df.select(
            col("window.start").alias("hour_start"), *counts_df.columns[1:]
        )

    def process(self, batch: MicroBatch) -> None:
        batch.emit(self.hours, batch.rows)


@dataclass(eq=False)
class GateStream(StreamJob):
    """Splits payments by lateness into `on_time` rows and `too_late` dead-letter records.

    If `initial_marks` (the `card_marks` of earlier payments) is given, the job resumes from those per-card
    watermarks instead of starting with empty state.
    """

    initial_marks: DataFrame | None = None

    def __post_init__(self) -> None:
        self.on_time = self.append_table("on_time")
        self.too_late = self.append_table("too_late")

    def process(self, batch: MicroBatch) -> None:
        watermarks_df = (
            stages.load_watermarks(batch) if batch.number else self.initial_marks
        )
        flagged_df = batch.cache(
            flag_late_payments(batch.rows, self.limits, watermarks_df)
        )
        stages.save_watermarks(batch, flagged_df, watermarks_df)
        batch.emit(self.on_time, flagged_df.where(~col("too_late")))
        lateness_cols = (
            *ARRIVAL_ORDER,
            "event_id",
            "card_key",
            "is_fresh",
            "lag_seconds",
            "too_late",
        )
        dead_letter_cols = payment_payload().alias("raw"), late_reason(
            self.limits
        ).alias("reason")
        batch.emit(
            self.too_late,
            flagged_df.where("too_late").select(*lateness_cols, *dead_letter_cols),
        )


class DedupStream(StreamJob):
    """Writes deduplicated payments to `kept`, and the unique and duplicate counts to `counts`."""

    def __post_init__(self) -> None:
        self.kept = self.append_table("kept")
        self.counts = self.append_table("counts")

    def process(self, batch: MicroBatch) -> None:
        flagged_df = stages.flag_batch_duplicates(batch)
        is_duplicate = col("is_duplicate")
        batch.emit(self.kept, flagged_df.where(~is_duplicate).drop("is_duplicate"))
        count_cols = count_if(~is_duplicate).alias("unique_events"), count_if(
            is_duplicate
        ).alias("duplicates_dropped")
        batch.emit(self.counts, flagged_df.agg(*count_cols))
