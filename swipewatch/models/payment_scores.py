"""Score payments for fraud with a random forest on payment and card history features."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    least,
    lit,
    log1p,
    pmod,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from swipewatch.functions.clock import DAY, HOUR, millis_between
from swipewatch.operators.hot_keys import (
    KeySplit,
    opening,
    lag_value,
    running_count,
    running_sum,
)
from swipewatch.settings import ARRIVAL_ORDER

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
INPUT_COLUMNS = (
    *ARRIVAL_ORDER,
    "event_id",
    "card_key",
    "event_time",
    "merchant_id",
    "amount",
    "country",
    "channel",
    "status",
)
FEATURES = (
    "log_amount",
    "is_web",
    "is_atm",
    "is_declined",
    "is_pending",
    "hour_of_day",
    "payments_so_far",
    "amount_over_usual",
    "declined_share",
    "pause_ms",
    "changed_country",
    "changed_merchant",
    "left_first_country",
)
# Default score when no model could be trained.
NEUTRAL_SCORE = 0.5


def with_features(payments: DataFrame) -> DataFrame:
    """Add the `FEATURES` to materialized, deduplicated payments. Each uses only the payment and earlier arrivals."""
    is_declined = (col("status") == "DECLINED").cast("long")
    with_history = KeySplit.plan(payments, ["card_key"], ARRIVAL_ORDER).running(
        payments,
        _count=running_count(),
        _spent=running_sum("amount"),
        _declined=running_sum(is_declined),
        _last=lag_value(struct("arrival_time", "country", "merchant_id")),
        _first_country=opening("country"),
    )
    features = {
        "log_amount": log1p("amount"),
        "is_web": col("channel") == "WEB",
        "is_atm": col("channel") == "ATM",
        "is_declined": is_declined,
        "is_pending": col("status") == "PENDING",
        "hour_of_day": pmod(unix_seconds("event_time"), DAY) / HOUR,
        "payments_so_far": col("_count"),
        "amount_over_usual": log1p("amount") - log1p(col("_spent") / col("_count")),
        "declined_share": col("_declined") / col("_count"),
        "pause_ms": least(
            millis_between("_last.arrival_time", "arrival_time"), lit(1000 * DAY)
        ),
        "changed_country": col("country") != col("_last.country"),
        "changed_merchant": col("merchant_id") != col("_last.merchant_id"),
        "left_first_country": col("country") != col("_first_country"),
    }
    feature_cols = (
        zeroifnull(features[name].cast("double")).alias(name) for name in FEATURES
    )
    return with_history.select(*payments.columns, *feature_cols)


def time_split(payments: DataFrame, train_percent: int = 70) -> Column:
    """Split materialized `payments` chronologically: the earliest labelled rows are `TRAIN`, later ones `TEST`."""
    labelled = payments.where(col("is_fraud").isNotNull()).select(
        lit(0).alias("all"), *ARRIVAL_ORDER
    )
    numbered = KeySplit.plan(labelled, ["all"], ARRIVAL_ORDER).running(
        labelled, number=running_count()
    )
    first_test = numbered.where(
        col("number") == labelled.count() * train_percent // 100 + 1
    )
    position = struct(*ARRIVAL_ORDER)
    is_train = position < first_test.select(position).scalar()
    return (
        when(col("is_fraud").isNull(), UNLABELLED).when(is_train, TRAIN).otherwise(TEST)
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(*FEATURES)))


def fit(training: DataFrame) -> RandomForestClassificationModel | None:
    """Fit on materialized rows with the `FEATURES` and `is_fraud`. Return None unless both classes are present."""
    if training.select("is_fraud").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=1
    )
    return forest.fit(
        _with_feature_vector(training).select(
            "features", col("is_fraud").cast("double").alias("label")
        )
    )


def score(
    examples: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Add each payment's `score` from 0 to 1; higher means fraud is more likely."""
    if model is None:
        return examples.withColumn("score", lit(NEUTRAL_SCORE))
    scored = model.transform(_with_feature_vector(examples))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )
