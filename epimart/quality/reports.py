"""Helpers for the shared check report schema: labels, a `violations` count and a `passed` flag."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.errors import CheckFailedError
from epimart.session import run_concurrently


def total(col: Column | str) -> Column:
    """Return a sum aggregate that gives 0 instead of null when there are no values."""
    return F.coalesce(F.sum(col), F.lit(0))


def count_duplicate_rows(count_col: str) -> Column:
    """Return an aggregate that sums the per-key row counts of keys occurring more than once."""
    return total(F.when(F.col(count_col) > 1, F.col(count_col)))


def with_passed(report: DataFrame) -> DataFrame:
    """Add a `passed` column that is true when there are no violations."""
    return report.withColumn("passed", F.col("violations") == 0)


def unpivot_to_report(
    summary_df: DataFrame,
    subject: Column,
    label_col: str,
    violations: Mapping[str, Column],
) -> DataFrame:
    """Unpivot a one-row summary into one row per check, with the check name in `label_col`."""
    checks = [
        F.struct(F.lit(name).alias(label_col), count.cast("bigint").alias("violations"))
        for name, count in violations.items()
    ]
    return with_passed(summary_df.select(subject, F.inline(F.array(*checks))))


def findings(report: DataFrame) -> list[str]:
    """Return a message per failed check. A report has one row per check, so is safe to collect."""
    detail_cols = [name for name in report.columns if name != "passed"]
    failed_rows = (row for row in report.collect() if not row.passed)
    return sorted(
        ", ".join(f"{name}={row[name]}" for name in detail_cols) for row in failed_rows
    )


def raise_on_violations(*reports: DataFrame) -> None:
    """Raise a single `CheckFailedError` listing all failed checks in the reports, if any."""
    messages_per_report = run_concurrently(
        reports[0].sparkSession, *(partial(findings, r) for r in reports)
    )
    if failures := [
        message for messages in messages_per_report for message in messages
    ]:
        raise CheckFailedError(failures)
