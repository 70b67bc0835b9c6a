"""Run the full detector as a batch job over archived messages or JSON Lines files."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from swipewatch.functions.rules import rules_met
from swipewatch.operators.alerts import generate_alerts, with_generated_at
from swipewatch.operators.hot_keys import salted_join
from swipewatch.operators.messages import encode_alerts, encode_events, encode_rejects
from swipewatch.operators.screening import (
    PROCESSED,
    validate_for_screening,
    screen_messages,
)
from swipewatch.operators.windows import (
    WINDOW_KEYS,
    assign_windows,
    filter_open_windows,
    window_stats,
)
from swipewatch.settings import ARRIVAL_ORDER, Limits, Thresholds
from swipewatch.sources.folders import materialize
from swipewatch.sources.json_lines import to_single_line
from swipewatch.sources.outputs import replace_tables

LINE_KEY = ("file_name", "line_no")


def detect(
    messages_df: DataFrame,
    limits: Limits = Limits(),
    thresholds: Thresholds = Thresholds(),
) -> dict[str, DataFrame]:
    """Return the `processed`, `rejects` and `alerts` DataFrames, matching the continuous detector's output."""
    validated_df = materialize(
        validate_for_screening(messages_df.select(*ARRIVAL_ORDER, "msg_value")),
        "checked",
    )
    screening = screen_messages(validated_df, materialize, limits)
    windowed_df = filter_open_windows(
        assign_windows(screening.kept(), limits.window_seconds), limits
    )
    alerts_df = with_generated_at(
        generate_alerts(window_stats(windowed_df, windowed_df), thresholds)
    )
    return {
        "processed": screening.processed(),
        "rejects": screening.rejects(),
        "alerts": alerts_df,
    }


def backfill(
    messages_df: DataFrame,
    output: str,
    limits: Limits = Limits(),
    thresholds: Thresholds = Thresholds(),
) -> dict[str, DataFrame]:
    """Run `detect`, overwrite its three tables under `output`, and return them."""
    return replace_tables(output, **detect(messages_df, limits, thresholds))


def detect_from_lines(
    lines_df: DataFrame,
    output: str,
    limits: Limits = Limits(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Run the detector on the result of `read_lines` and write its three outputs as JSON Lines.

    Files are processed in filename order and have no arrival timestamps, so state never expires.
    Duplicate deliveries of a file are deduplicated.

    Returns:
        The `outcome` of every line and, for processed lines, the `rules_met` count of their window.
    """
    validated_df = materialize(
        validate_for_screening(
            lines_df.select(*LINE_KEY, "line_text").distinct(), "line_text"
        ),
        "checked",
    )
    screening = screen_messages(
        validated_df, materialize, replace(limits, expiring=False), order=LINE_KEY
    )
    windowed_df = assign_windows(screening.kept(), limits.window_seconds)
    stats_df = materialize(window_stats(windowed_df, windowed_df), "windows")
    encoded_outputs = {
        "processed": encode_events(screening.processed()),
        "rejects": encode_rejects(screening.rejects(), LINE_KEY),
        "alerts": encode_alerts(
            with_generated_at(generate_alerts(stats_df, thresholds))
        ),
    }
    replace_tables(
        output,
        "text",
        **{
            name: df.select(to_single_line("msg_value"))
            for name, df in encoded_outputs.items()
        }
    )

    rule_counts_df = stats_df.select(
        *WINDOW_KEYS, size(rules_met(thresholds)).alias("rules_met")
    )
    processed_df = salted_join(
        windowed_df, rule_counts_df, WINDOW_KEYS, LINE_KEY
    ).select(*LINE_KEY, lit(PROCESSED).alias("outcome"), "rules_met")
    dropped_df = (
        screening.outcomes()
        .where(col("outcome") != PROCESSED)
        .select(*LINE_KEY, "outcome")
    )
    return processed_df.unionByName(dropped_df, allowMissingColumns=True)
