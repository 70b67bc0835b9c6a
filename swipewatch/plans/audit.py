"""Audits of a completed detector run: output reconciliation and consumer lag."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.jobs.reconciliation import reconcile
from swipewatch.operators.stalls import find_stalls
from swipewatch.settings import Limits, Thresholds
from swipewatch.sources.folders import scratch_path
from swipewatch.sources.tables import read_for_parsing


def output_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Limits = Limits(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Report a run's missing, unexpected, mismatched or malformed events, rejects and alerts; write its status to `output`."""
    inputs, outputs = (
        read_for_parsing(spark, data_dir, name)
        for name in ("run_inputs", "run_outputs")
    )
    reports = reconcile(
        inputs,
        outputs,
        output or scratch_path(spark, "audit"),
        limits=limits,
        thresholds=thresholds,
    )
    return reports["findings"]


def reader_stalls(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Report periods when consumer lag exceeded the allowed lateness, and the payments missed as a result."""
    return find_stalls(read_for_parsing(spark, data_dir, "run_inputs"), limits)
