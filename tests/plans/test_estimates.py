from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from swipewatch.plans import estimates
from tests.support import made_up, model
from tests.support.data import Tables, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def varied(spark, tmp_path_factory):
    """Synthetic tables whose key and merchant cardinality far exceeds sketch capacity."""
    messages, payments = [], []
    for i in range(40_000):
        arrival = made_up.at(i * 25)
        key = f"busy{(i & -i).bit_length()}" if i % 3 == 0 else f"k{i}"
        messages.append(
            {
                "record_id": i,
                "partition_id": i % 2,
                "arrival_time": arrival,
                "msg_key": key,
            }
        )
        card, event_time = (
            ("hot", made_up.at(10**6)) if i % 2 else (f"c{i % 23_000}", arrival)
        )
        payments.append(
            made_up.payment(
                i,
                arrival,
                event_time,
                card_key=card,
                merchant_id=f"m{i}",
                amount=i**2 % 99_991,
            )
        )
    return Tables.write(
        tmp_path_factory.mktemp("varied"), raw_messages=messages, card_payments=payments
    )


@pytest.fixture(params=["sample", "odd", "varied", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate, values):
    count = len(set(values))
    assert abs(estimate - count) <= max(0.05 * count, 2) and bool(estimate) == bool(
        count
    )


def test_cards_per_partition(spark, tables):
    groups = model.group_by(
        tables.raw_messages, lambda message: message.partition_id
    ) | {-1: tables.raw_messages}
    rows = collect_rows(estimates.approx_partition_cards(spark, tables.path))
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, len(messages)) for key, messages in groups.items()],
    )
    for partition, _, estimate in rows:
        assert_close(
            estimate,
            [message.msg_key for message in groups[partition] if message.msg_key],
        )


def test_merchants_per_hour(spark, tables):
    windows = model.windows(tables.card_payments, 3600, lateness=120)
    rows = collect_rows(estimates.approx_window_merchants_stream(spark, tables.path))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(payments)) for key, payments in windows.items()],
    )
    for card, hour, _, estimate in rows:
        assert_close(estimate, [payment.merchant_id for payment in windows[card, hour]])


def test_quantiles(spark, tables):
    stats = [
        model.metrics(payments)
        for payments in model.windows(model.dedup(tables.card_payments, None)).values()
    ]
    rows = collect_rows(estimates.approx_window_quantiles(spark, tables.path))
    assert len({row[:2] for row in rows}) == len(rows) == (16 if stats else 0)
    for metric, per_mille, count, value in rows:
        values = sorted(s[metric] for s in stats)
        rank = count * per_mille / 1000
        tolerance = 0.0005 * count + 1
        assert count == len(stats) and value in values
        assert (
            bisect_left(values, value) + 1 <= rank + tolerance
            and bisect_right(values, value) >= rank - tolerance
        )


def test_hot_cards(spark, tables):
    counts = Counter(
        message.msg_key for message in tables.raw_messages if message.msg_key
    )
    total = counts.total()
    rows = collect_rows(estimates.approx_hot_cards_stream(spark, tables.path))
    assert {row[0] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.005 * total
    }
    for key, estimate, keyed_count in rows:
        assert (
            keyed_count == total
            and counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_active_cards(spark, tables):
    groups = model.group_by(
        tables.card_payments,
        lambda payment: (payment.country, payment.arrival_time.date()),
    )
    rows = collect_rows(estimates.approx_active_cards_rollup(spark, tables.path))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(payments)) for key, payments in groups.items()],
    )
    for country, day, _, daily, weekly in rows:
        week = [
            groups.get((country, day - model.seconds(86_400 * days_ago)), [])
            for days_ago in range(7)
        ]
        assert_close(daily, [payment.card_key for payment in week[0]])
        assert_close(
            weekly, [payment.card_key for payments in week for payment in payments]
        )
