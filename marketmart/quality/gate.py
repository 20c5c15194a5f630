"""Quality gate that blocks publishing the star schema when a critical check fails."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, format_string, when

from marketmart.functions.aggregates import concat_distinct_sorted
from marketmart.functions.text import format_label

# Alert message template: the number of failed checks, followed by each check's name and count.
FAILURE_MESSAGE = "Data Quality Check FAILED. %d critical check(s) failed: %s"


class QualityGateError(Exception):
    """Raised when the job ran correctly but the data failed a critical quality check. Retrying will not help."""


def verdict(report: DataFrame) -> DataFrame:
    """Summarize a quality report as one row with ``passed``, ``failed_checks`` and ``message`` (null on success)."""
    labels = concat_distinct_sorted(
        format_label("check_name", col("result_count").cast("bigint"))
    )
    failures = report.filter("is_critical = 1").agg(
        count("*").cast("int").alias("failed"), labels.alias("labels")
    )
    return failures.select(
        expr("failed = 0 AS passed"),
        expr("failed AS failed_checks"),
        when(
            col("failed") > 0, format_string(FAILURE_MESSAGE, "failed", "labels")
        ).alias("message"),
    )


def enforce(report: DataFrame) -> None:
    """Raise ``QualityGateError`` with the failure message if any critical check failed."""
    result = verdict(report).first()
    if not result.passed:
        raise QualityGateError(result.message)
