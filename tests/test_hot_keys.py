import pytest
from pyspark.sql.functions import col, sort_array, when

from swipewatch.operators import hot_keys
from swipewatch.operators.hot_keys import (
    SEGMENT_ROWS_SETTING,
    KeySplit,
    has_hot_keys,
    salted_join,
)
from swipewatch.operators.ranking import exact_percentiles
from swipewatch.settings import ARRIVAL_ORDER
from tests.support import made_up, model
from tests.support.data import assert_same_rows, make_df, collect_rows

PAYMENTS = made_up.payments(seed=1, size=400)


@pytest.fixture(params=[1, 7, 1000])
def payments(spark, request, setting):
    """Return the payments DataFrame, with the segment size set to one row, a few rows, or more than the row count."""
    setting(SEGMENT_ROWS_SETTING, request.param)
    return make_df(spark, "card_payments", PAYMENTS)


@pytest.fixture
def third_in_one_key(spark):
    id_col = col("id")
    return spark.range(1_500_000).select(
        id_col, when(id_col % 3 == 0, -1).otherwise(id_col % 9973).alias("key")
    )


def test_running_aggregates_are_independent_of_segment_boundaries(payments):
    split = KeySplit.plan(payments, ["card_key"], ARRIVAL_ORDER)
    aggregates = {
        "number": hot_keys.running_count(),
        "total": hot_keys.running_sum("amount"),
        "best": hot_keys.preceding_max("amount"),
        "first": hot_keys.opening("record_id"),
        "before": hot_keys.lag_value("record_id"),
        "after": hot_keys.lead_value("record_id"),
    }
    flagged_df = split.flag_debuts(payments, "merchant_id", "debut")
    actual_df = split.running(
        flagged_df, seen=hot_keys.preceding_set("country"), **aggregates
    )

    expected = []
    for group in model.group_by(PAYMENTS, lambda payment: payment.card_key).values():
        ids = [None, *(p.record_id for p in group), None]
        amounts = [p.amount for p in group]
        for n, payment in enumerate(group):
            totals = n + 1, sum(amounts[: n + 1]), max(amounts[:n], default=None)
            is_new_merchant = payment.merchant_id not in {
                p.merchant_id for p in group[:n]
            }
            expected.append(
                (
                    ids[n + 1],
                    *totals,
                    ids[1],
                    ids[n],
                    ids[n + 2],
                    is_new_merchant,
                    model.stats(group[:n])[2],
                )
            )
    assert_same_rows(
        actual_df.select("record_id", *aggregates, "debut", sort_array("seen")),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(payments, how):
    cards_df = payments.where(col("card_key") != "c1").groupBy("card_key").count()
    expected_df = payments.join(cards_df, "card_key", how)
    assert_same_rows(
        salted_join(payments, cards_df, ["card_key"], ["record_id"], how),
        collect_rows(expected_df),
    )


def test_percentiles_are_exact(payments):
    expected = []
    for channel, group in model.group_by(
        PAYMENTS, lambda payment: payment.channel
    ).items():
        ids = sorted(payment.record_id for payment in group)
        expected.append((channel, ids[(len(ids) - 1) // 2], ids[-1]))
    assert_same_rows(
        exact_percentiles(
            payments, ["channel"], "record_id", {"median": 50, "max": 100}
        ),
        expected,
    )


def test_hot_key_is_split_into_balanced_segments(third_in_one_key):
    split = KeySplit.plan(third_in_one_key, ["key"], ["id"])
    sizes = model.group_by(
        collect_rows(split.numbered(third_in_one_key).groupBy(*split.lane).count()),
        lambda row: row[0],
    )
    assert max(size for _, _, size in sizes.pop(-1)) < 2 * hot_keys.DEFAULT_SEGMENT_ROWS
    assert {len(segments) for segments in sizes.values()} == {1}


def test_split_point_count_is_bounded(third_in_one_key, tiny_segments, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_CUTS", 100)
    assert 0 < len(KeySplit.plan(third_in_one_key, ["key"], ["id"]).levels) <= 7


def test_detects_hot_keys(third_in_one_key):
    assert has_hot_keys(third_in_one_key, ["key"])
    assert not has_hot_keys(third_in_one_key.where(col("key") >= 0), ["key"])
