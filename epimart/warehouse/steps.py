"""Individual load steps exposed as standalone queries, for previewing what a load would do."""

from pyspark.sql import DataFrame, SparkSession

from epimart.feeds import FLU, HOSPITAL, Feed
from epimart.lake import Lake
from epimart.schemas import DIMENSIONS, FACTS
from epimart.sources.tables import read_dimensions, read_reports, read_table
from epimart.warehouse import dimensions, facts, staging
from epimart.warehouse.catalog import Warehouse
from epimart.warehouse.load import count_table_rows


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly reports with valid dimension keys, including superseded reports."""
    return read_table(spark, data_dir, FLU.report_table).filter(
        staging.has_storable_keys(FLU)
    )


def project_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospital rows that a load would stage, each with its source report's `row_id`."""
    return _stage_all_feeds(spark, data_dir)[HOSPITAL]


def sink_staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the weekly staging table in a trial warehouse, and read it back."""
    warehouse = Warehouse.trial(Lake.trial(spark, "warehouse"))
    warehouse.create_tables()
    staging.replace_staging(
        warehouse, read_table(spark, data_dir, FLU.report_table), FLU
    )
    return warehouse.table(FLU.staging_table)


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states that the staged rows require in the location dimension."""
    return dimensions.staged_locations(_stage_all_feeds(spark, data_dir))


def union_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds' staged dates; a date in both takes the weekly feed's epiweek."""
    return dimensions.staged_dates(_stage_all_feeds(spark, data_dir))


def anti_join_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension members a load would add, with their ids, years and months."""
    return dimensions.find_new_dates(
        read_table(spark, data_dir, "dim_date"), _stage_all_feeds(spark, data_dir)
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states a load would add to the location dimension, with their surrogate keys."""
    stored_df = read_table(spark, data_dir, "dim_location")
    return dimensions.find_new_locations(
        stored_df, _stage_all_feeds(spark, data_dir), stored_df
    )


def join_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up date and location ids for the staged hospital rows; null where not yet stored."""
    staged_df = _stage_all_feeds(spark, data_dir)[HOSPITAL]
    return facts.with_date_and_location_ids(
        staged_df, HOSPITAL, read_dimensions(spark, data_dir)
    )


def join_constant_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged weekly rows with the stored id of their source."""
    staged_df = _stage_all_feeds(spark, data_dir)[FLU]
    return facts.with_source_id(staged_df, FLU, read_dimensions(spark, data_dir))


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored hospital facts to all three dimensions, dropping orphaned facts."""
    stored_df = read_table(spark, data_dir, HOSPITAL.fact_table)
    return facts.join_dimensions(stored_df, read_dimensions(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored dimension and fact table."""
    return count_table_rows(
        {name: read_table(spark, data_dir, name) for name in (*DIMENSIONS, *FACTS)}
    )


def _stage_all_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {
        feed: staging.build_staging_rows(df, feed)
        for feed, df in read_reports(spark, data_dir).items()
    }
