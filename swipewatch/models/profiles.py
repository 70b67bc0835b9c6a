"""Unsupervised detection of anomalous windows using per-card behaviour profiles.

Each window is compared with all other windows of its card (leave-one-out), so an outlier cannot skew its own
baseline. A feature's anomaly score is its negative log-likelihood under the card's profile, relative to the
card's most typical behaviour. The window's score is the sum over all features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expm1,
    greatest,
    lit,
    ln,
    log1p,
    map_from_entries,
    map_values,
    pmod,
    struct,
    transform,
    unix_seconds,
    when,
)

from swipewatch.functions.clock import DAY, HOUR, floor_div
from swipewatch.functions.rules import is_alerting
from swipewatch.operators.hot_keys import salted_join
from swipewatch.settings import Thresholds

MIN_OTHER_WINDOWS = 5
MIN_SCORE = 6.0

# Numeric features are modelled as log-normal. A card's variance is shrunk towards a prior weighted as
# `_PRIOR_WINDOWS` windows, so that a short or low-variance history does not make every deviation look extreme.
_NUMERIC_FEATURES = {"amount": "amount_sum", "pace": "transaction_count"}
_PRIOR_VARIANCES = {"amount": 1.0, "pace": 0.25}
_PRIOR_WINDOWS = 3
# Categorical features take values from small fixed sets, which bounds the size of a profile.
_CATEGORICAL_FEATURES = {
    "country": "countries",
    "channel": "channels",
    "time_of_day": "day_parts",
}
_DAY_PART_SECONDS = 6 * HOUR
_UNSEEN_WEIGHT = 0.25


def categorical_aggregates() -> dict[str, Column]:
    """Return the aggregates that profiles need in addition to the standard window statistics."""
    day_part = floor_div(pmod(unix_seconds("window_start"), DAY), _DAY_PART_SECONDS)
    return {
        "channels": collect_set("channel"),
        "day_parts": array(day_part.cast("string")),
    }


def build_card_profiles(windows: DataFrame) -> DataFrame:
    """Aggregate per card: `card_windows`, sums and sums of squares of log features, and window counts per category."""
    numeric_stats = windows.groupBy("card_key").agg(
        count("*").alias("card_windows"),
        *(
            F.sum(log1p(column)).alias(f"{name}_total")
            for name, column in _NUMERIC_FEATURES.items()
        ),
        *(
            F.sum(log1p(column) ** 2).alias(f"{name}_squares")
            for name, column in _NUMERIC_FEATURES.items()
        ),
    )
    unpivoted = windows.unpivot(
        "card_key", list(_CATEGORICAL_FEATURES.values()), "habit", "values"
    )
    exploded = unpivoted.select("card_key", "habit", explode("values").alias("value"))
    frequency_maps = (
        map_from_entries(
            collect_list(when(col("habit") == column, struct("value", "count")))
        ).alias(name)
        for name, column in _CATEGORICAL_FEATURES.items()
    )
    return numeric_stats.join(
        exploded.groupBy(*exploded.columns)
        .count()
        .groupBy("card_key")
        .agg(*frequency_maps),
        "card_key",
    )


def find_unalerted_anomalies(
    windows: DataFrame,
    thresholds: Thresholds = Thresholds(),
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return windows that trigger no rule but reach `min_score`, with the top-scoring feature as `main_reason`.

    `windows` must be materialized window statistics that include the `categorical_aggregates`.
    """
    profiles = build_card_profiles(windows).where(
        col("card_windows") > MIN_OTHER_WINDOWS
    )
    unalerted = salted_join(
        windows.where(~is_alerting(thresholds)),
        profiles,
        ["card_key"],
        ["window_start"],
    )

    feature_scores = {
        name: _numeric_anomaly_score(name) for name in _NUMERIC_FEATURES
    } | {name: _categorical_anomaly_score(name) for name in _CATEGORICAL_FEATURES}
    score_structs = (
        struct(score.alias("surprise"), lit(name).alias("name"))
        for name, score in feature_scores.items()
    )
    scored = unalerted.select(
        "card_key",
        "window_start",
        "transaction_count",
        "amount_sum",
        "countries",
        "card_windows",
        F.round(expm1(_baseline_log_mean("amount"))).cast("long").alias("usual_amount"),
        F.round(sum(feature_scores.values()), 6).alias("score"),
        greatest(*score_structs)["name"].alias("main_reason"),
    )
    return scored.where(col("score") >= min_score)


def _baseline_log_mean(name: str) -> Column:
    """Return the mean of the log-transformed feature over the card's other windows."""
    return (col(f"{name}_total") - log1p(_NUMERIC_FEATURES[name])) / (
        col("card_windows") - 1
    )


def _numeric_anomaly_score(name: str) -> Column:
    """Score a numeric feature against the card's baseline. Values at or below the baseline score zero."""
    value = log1p(_NUMERIC_FEATURES[name])
    mean = _baseline_log_mean(name)
    n_others = col("card_windows") - 1
    sum_sq_deviations = col(f"{name}_squares") - value**2 - n_others * mean**2
    variance = (sum_sq_deviations + _PRIOR_WINDOWS * _PRIOR_VARIANCES[name]) / (
        n_others + _PRIOR_WINDOWS
    )
    return greatest(value - mean, lit(0.0)) ** 2 / (2 * variance)


def _categorical_anomaly_score(name: str) -> Column:
    """Return the smoothed log frequency ratio of the card's most common value to its rarest value in the window."""
    value_counts = col(name)
    min_count = (
        array_min(
            transform(_CATEGORICAL_FEATURES[name], lambda value: value_counts[value])
        )
        - 1
    )
    return ln(
        (array_max(map_values(value_counts)) - 1 + _UNSEEN_WEIGHT)
        / (min_count + _UNSEEN_WEIGHT)
    )
