"""Post-run smoke tests that check datasets are valid and views resolve and are non-empty."""

import logging
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.feeds import FEEDS, Feed
from epimart.operators.rows import all_of, create_literal_df, union_all
from epimart.quality.validation import count_violations
from epimart.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

_COLUMNS = {"target": "string", "row_count": "bigint", "passed": "boolean"}


def smoke_test_datasets(
    spark: SparkSession, datasets: Mapping[Feed, DataFrame | None]
) -> DataFrame:
    """Report each dataset's row count and whether it exists and passes all validation checks."""

    def check_dataset(feed: Feed, df: DataFrame | None) -> DataFrame:
        target = f"curated.{feed.dataset}"
        if df is None:
            return _failure_row(spark, target)
        counts_df = count_violations(df, feed)
        passed = all_of(
            F.col(name) == 0 for name in counts_df.columns if name != "row_count"
        )
        return counts_df.select(
            F.lit(target).alias("target"), "row_count", passed.alias("passed")
        )

    return union_all(check_dataset(feed, df) for feed, df in datasets.items())


def smoke_test_views(warehouse: Warehouse) -> DataFrame:
    """Report each analytics view's row count and whether it resolves and is non-empty."""

    def check_view(feed: Feed) -> DataFrame:
        target = f"analytics.{feed.dataset}"
        try:
            view_df = warehouse.view(feed)
        except AnalysisException as error:
            log.warning("%s does not resolve: %s", target, error.getMessage())
            return _failure_row(warehouse.spark, target)
        row_count = F.count("*")
        return view_df.agg(
            F.lit(target).alias("target"),
            row_count.alias("row_count"),
            (row_count > 0).alias("passed"),
        )

    return union_all(map(check_view, FEEDS))


def _failure_row(spark: SparkSession, target: str) -> DataFrame:
    return create_literal_df(spark, _COLUMNS, [(target, 0, False)])
