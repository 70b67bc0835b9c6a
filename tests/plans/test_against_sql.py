import pytest

from swipewatch.jobs.skew import UnknownTopicError
from swipewatch.plans import get_job_catalogue, sql
from tests.support.data import assert_same_rows


@pytest.mark.parametrize("name", sql.load_sql_queries())
def test_report_matches_reference_sql(spark, tables, name):
    if name == "partition_skew_report" and not tables.topic_partitions:
        with pytest.raises(UnknownTopicError, match="transactions.raw"):
            get_job_catalogue()[name](spark, tables.path)
        return
    report_df = get_job_catalogue()[name](spark, tables.path)
    expected_columns, expected_rows = tables.query(sql.load_sql_queries()[name])
    assert report_df.columns == expected_columns
    assert_same_rows(report_df, expected_rows)
