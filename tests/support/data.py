"""Helpers for reading and writing Parquet test tables and comparing result rows."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.sources.tables import SCHEMAS


def arrow_table(name, rows):
    """Build an Arrow table with the declared schema from dicts or namespaces. Missing columns are null."""
    records = [row if isinstance(row, dict) else vars(row) for row in rows]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark, name, rows):
    """Build a DataFrame with the declared schema. See `arrow_table`."""
    return spark.createDataFrame(arrow_table(name, rows))


class Tables:
    """A directory of Parquet tables. Each is an attribute returning its rows, sorted by arrival time if present."""

    def __init__(self, path):
        self.path = str(path)

    @classmethod
    def write(cls, path, **rows_by_table):
        """Write every table to Parquet. Tables that are not provided are written empty."""
        Path(path).mkdir(exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, rows_by_table.get(name, [])), f"{path}/{name}.parquet"
            )
        return cls(path)

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = pq.read_table(f"{self.path}/{name}.parquet")
        if "arrival_time" in table.column_names:
            table = table.sort_by(
                [("arrival_time", "ascending"), ("record_id", "ascending")]
            )
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    def query(self, sql):
        """Run `sql` in DuckDB and return the column names and rows."""
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'"
                )
            result = connection.sql(sql)
            return result.columns, result.fetchall()


def _comparable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_comparable, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return float(f"{value:.10g}") if isinstance(value, float) else value


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual_counts = Counter(
        map(
            _comparable,
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_comparable, expected))
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    assert (
        not missing and not extra
    ), f"{len(missing)} rows missing, such as {missing[:3]}; {len(extra)} too many, such as {extra[:3]}"
