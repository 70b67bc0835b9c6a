"""Tests for incremental jobs when one day's data arrives in multiple loads."""

import pytest

from swipewatch.plans import get_job_catalogue
from tests.support.data import Tables, assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "name", ["processed_upsert", "window_stats_merge", "approx_active_cards_rollup"]
)
def test_incremental_loads_match_full_load(spark, odd, tmp_path, name):
    def write_slice(label, start, end):
        tables = {
            "card_payments": odd.card_payments,
            "output_messages": odd.output_messages,
        }
        slices = {
            table: rows[int(start * len(rows)) : int(end * len(rows))]
            for table, rows in tables.items()
        }
        return Tables.write(tmp_path / label, **slices).path

    job = get_job_catalogue()[name]
    output = str(tmp_path / "output")
    job(spark, write_slice("first", 0, 0.2), output)
    job(spark, write_slice("grown", 0, 0.5), output)
    assert_same_rows(
        job(spark, write_slice("rest", 0.5, 1), output),
        collect_rows(job(spark, odd.path)),
    )
