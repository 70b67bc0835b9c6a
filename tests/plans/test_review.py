from swipewatch.plans import review
from tests.support import model
from tests.support.data import assert_same_rows


def latest_alerts(tables):
    groups = model.group_by(
        model.well_formed_alerts(tables.output_messages), lambda alert: alert.alert_id
    )
    return [
        model.extend(
            last,
            start=model.parse_timestamp(last.window_start),
            end=model.parse_timestamp(last.window_end),
            all=versions,
        )
        for versions in groups.values()
        for last in versions[-1:]
    ]


def case_totals(alerts):
    windows = model.group_by(alerts, lambda alert: alert.start).values()
    amount = sum(max(alert.amount_sum for alert in window) for window in windows)
    return len(alerts), sorted({alert.alert_type for alert in alerts}), amount


def test_review_queue(spark, tables):
    expected = []
    for day, alerts in model.group_by(
        latest_alerts(tables), lambda alert: alert.start.date()
    ).items():
        cards = [
            (card, *case_totals(group))
            for card, group in model.group_by(alerts, lambda alert: alert.key).items()
        ]
        cards.sort(key=lambda row: (-len(row[2]), -row[3], row[0]))
        expected += [(day, rank, *row) for rank, row in enumerate(cards[:20], 1)]
    assert_same_rows(review.review_queue(spark, tables.path), expected)


def test_alert_episodes(spark, tables):
    expected = [
        (
            card,
            episode[0].start,
            max(a.end for a in episode),
            len({a.start for a in episode}),
            *case_totals(episode),
        )
        for card, alerts in model.group_by(
            latest_alerts(tables), lambda alert: alert.key
        ).items()
        for episode in model.sessionize(alerts, lambda alert: alert.start)
    ]
    assert_same_rows(review.alert_episodes(spark, tables.path), expected)


def test_alert_dashboard(spark, tables):
    expected = []
    for key, alerts in model.group_by(
        latest_alerts(tables), lambda a: (model.floor_time(a.start, 3600), a.alert_type)
    ).items():
        delays = sorted(
            model.to_millis(alert.all[0].arrival_time - alert.end) for alert in alerts
        )
        revised_count = sum(
            len({version.transaction_count for version in alert.all}) > 1
            for alert in alerts
        )
        card_count = len({alert.key for alert in alerts})
        expected.append(
            (
                *key,
                len(alerts),
                card_count,
                revised_count,
                delays[(len(delays) - 1) // 2],
                delays[-1],
            )
        )
    assert_same_rows(review.alert_dashboard(spark, tables.path), expected)
