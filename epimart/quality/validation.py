"""Data quality checks for typed datasets, read either as tables or as all-string CSV files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.feeds import FEEDS, Feed
from epimart.functions.dates import parse_day
from epimart.lake import Lake
from epimart.operators.rows import missing_columns, union_all
from epimart.quality.reports import unpivot_to_report, count_duplicate_rows, total
from epimart.session import map_concurrently


def count_violations(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row with `row_count` and each check's violation count, using a single scan.

    Checks on missing columns are skipped. Null keys compare equal when counting duplicates.
    """
    dtypes = dict(df.dtypes)
    has_key = not missing_columns(df, feed.key)
    per_key_aggs = {"rows": F.count("*")}
    checks = {
        "zero_rows": total("rows") == 0,
        "missing_columns": F.lit(len(missing_columns(df, feed.columns))),
    }
    if feed.date in dtypes:
        date_col = F.col(feed.date)
        per_key_aggs["dated"] = F.count(
            parse_day(date_col) if dtypes[feed.date] == "string" else date_col
        )
        checks["invalid_dates"] = total("rows") - total("dated")
        checks["all_dates_invalid"] = total("dated") == 0
    if has_key:
        checks["duplicate_keys"] = count_duplicate_rows("rows")
    if "state" in dtypes:
        per_key_aggs["located"] = F.count("state")
        checks["null_state"] = total("rows") - total("located")

    grouped_df = df.groupBy(*(feed.key if has_key else ())).agg(
        *_cast_counts(per_key_aggs)
    )
    return grouped_df.agg(*_cast_counts({"row_count": total("rows"), **checks}))


def validate_dataset(
    spark: SparkSession, df: DataFrame | None, feed: Feed
) -> DataFrame:
    """Return one row per check, or only a `missing_dataset` violation if `df` is None."""
    if df is None:
        return _single_violation_report(spark, feed, "missing_dataset")
    counts_df = count_violations(df, feed).drop("row_count")
    violations = {name: F.col(name) for name in counts_df.columns}
    return unpivot_to_report(counts_df, _dataset_column(feed), "check_name", violations)


def validate_files(lake: Lake) -> DataFrame:
    """Validate both curated CSV datasets in the lake and report any missing previews."""
    curated_dfs = map_concurrently(
        lake.spark, FEEDS, lambda feed: lake.curated(feed).read_as_text()
    )
    reports = [
        validate_dataset(lake.spark, df, feed) for feed, df in curated_dfs.items()
    ]
    feeds_without_preview = [
        feed for feed in FEEDS if lake.preview(feed).path() is None
    ]
    reports += [
        _single_violation_report(lake.spark, feed, "missing_preview")
        for feed in feeds_without_preview
    ]
    return union_all(reports)


def _cast_counts(columns: Mapping[str, Column]) -> list[Column]:
    return [column.cast("bigint").alias(name) for name, column in columns.items()]


def _dataset_column(feed: Feed) -> Column:
    return F.lit(feed.dataset).alias("dataset")


def _single_violation_report(
    spark: SparkSession, feed: Feed, check_name: str
) -> DataFrame:
    single_row_df = spark.range(1, numPartitions=1)
    return unpivot_to_report(
        single_row_df, _dataset_column(feed), "check_name", {check_name: F.lit(1)}
    )
