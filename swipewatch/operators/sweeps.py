"""What-if reports: the same aggregates for several scenarios, computed in a single pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from swipewatch.sources.tables import literal_table


def aggregate_by_scenario(
    df: DataFrame, layout: str, scenarios: Mapping[tuple, Column], **totals: Column
) -> DataFrame:
    """Return one row per scenario with the aggregates of its matching rows, or zeros if none match.

    Args:
        df: The rows to aggregate; a row may match several scenarios.
        layout: DDL schema of the columns that describe a scenario, such as "limit_seconds int".
        scenarios: Maps each scenario's values for those columns to its filter condition.
        totals: The aggregates to report.
    """
    scenario_rows = [
        (scenario_id, *values) for scenario_id, values in enumerate(scenarios)
    ]
    scenario_table = literal_table(
        df.sparkSession, scenario_rows, f"_case int, {layout}"
    )
    matching_ids = array(
        *(
            when(condition, scenario_id)
            for scenario_id, condition in enumerate(scenarios.values())
        )
    )
    exploded = df.withColumn("_case", explode(matching_ids)).where(
        col("_case").isNotNull()
    )
    aggregated = exploded.groupBy("_case").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return (
        scenario_table.join(aggregated, "_case", "left")
        .fillna(0, list(totals))
        .drop("_case")
    )
