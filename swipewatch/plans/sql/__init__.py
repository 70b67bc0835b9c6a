"""DuckDB queries for cross-checking the reports that can be expressed in plain SQL, one file per report."""

from importlib.resources import files


def load_sql_queries() -> dict[str, str]:
    """Return SQL queries keyed by report name. The queries expect a view named after each input table."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return dict(
        sorted((file.name.removesuffix(".sql"), file.read_text()) for file in sql_files)
    )
