"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from swipewatch.plans import get_job_catalogue


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(name, tables):
        df = get_job_catalogue()[name](spark, tables.path)
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize(
    "name",
    ["hot_cards", "order_violations", "partition_peak_load", "topic_end_offsets"],
)
def test_partition_reports_prune_payload_column(explain, odd, name):
    assert "msg_value" not in explain(name, odd)


def test_topic_filter_is_pushed_down(explain, odd):
    assert re.search(
        r"PushedFilters: .*EqualTo\(topic,fraud.alerts\)", explain("review_queue", odd)
    )


@pytest.mark.parametrize("name", ["message_key_mismatches", "reject_retry_cleanup"])
def test_payloads_are_parsed_once_in_jvm(explain, odd, name):
    plan = explain(name, odd)
    assert "Python" not in plan
    assert not any(
        "from_json" in line or "regexp" in line
        for line in re.findall("Condition : .*", plan)
    )


@pytest.mark.parametrize(
    "name",
    [
        "hot_cards",
        "late_threshold_sweep",
        "configured_rule_alerts",
        "rule_threshold_sweep",
    ],
)
def test_totals_and_settings_avoid_cross_join(explain, odd, name):
    assert not re.search("Cartesian|NestedLoop", explain(name, odd))


def test_rule_alerts_shuffle_twice_with_map_side_deduplication(explain, odd):
    plan = explain("rule_alerts", odd)
    assert shuffle_keys(plan) == [
        ["event_id"],
        ["card_key", "window_start", "window_end"],
    ]
    assert "row_number(), 1, Partial" in plan


def test_skewed_window_is_partitioned_by_merchant(explain, skewed):
    plan = explain("rule_alerts", skewed)
    assert ["card_key", "window_start", "window_end", "merchant_id"] in shuffle_keys(
        plan
    )
    assert "collect_set(merchant_id" not in plan


def test_lateness_check_partitions_hot_card_by_segment(explain, skewed):
    assert shuffle_keys(explain("late_gate", skewed))[-1] == ["card_key", "_segment"]
