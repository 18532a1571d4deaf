"""Warehouse jobs that run on the tables in a data directory and write only to a trial copy."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.errors import CheckFailedError
from epimart.feeds import FLU, HOSPITAL, Feed
from epimart.lake import Lake
from epimart.operators.rows import union_all
from epimart.schemas import DIMENSIONS, FACTS
from epimart.sources.database import Database
from epimart.sources.scratch import materialize
from epimart.sources.tables import read_dimensions, read_reports, read_table
from epimart.warehouse import dimensions, facts, load, merge, repair, staging
from epimart.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds' reports into the star schema, and count its rows before and after."""
    table_names = (*DIMENSIONS, *FACTS)
    warehouse = _create_trial_warehouse(spark, data_dir, *table_names)
    load.load_extracts(warehouse, read_reports(spark, data_dir))
    tables_before = {name: read_table(spark, data_dir, name) for name in table_names}
    tables_after = {name: warehouse.table(name) for name in table_names}
    return load.count_table_rows(tables_before, "rows_before").join(
        load.count_table_rows(tables_after, "rows_after"), "table_name"
    )


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with, then without, duplicate hospital keys; return the published totals after each."""
    warehouse = Warehouse.over(spark, data_dir)
    reports = read_reports(spark, data_dir)
    # Without `row_id`, resent reports cannot be deduplicated to the latest one per key.
    reports_with_duplicates = {**reports, HOSPITAL: reports[HOSPITAL].drop("row_id")}

    def attempt_load(
        delivery_number: int, extracts: dict[Feed, DataFrame]
    ) -> DataFrame:
        try:
            load.load_extracts(warehouse, extracts)
            committed = True
        except CheckFailedError as error:
            log.warning("delivery %d is rejected: %s", delivery_number, error)
            committed = False
        totals_df = materialize(load.get_published_totals(warehouse), "delivery")
        labelled_df = totals_df.withColumns(
            {"delivery": F.lit(delivery_number), "committed": F.lit(committed)}
        )
        return labelled_df.select(
            "delivery", "table_name", "committed", *totals_df.columns[1:]
        )

    return union_all(
        [attempt_load(1, reports_with_duplicates), attempt_load(2, reports)]
    )


def dim_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new states to the location dimension, and return every member's id before and after."""
    # A state is a candidate regardless of which report is latest, so no deduplication is needed.
    candidates = {
        feed: reports_df.filter(staging.has_storable_keys(feed))
        for feed, reports_df in read_reports(spark, data_dir).items()
    }
    warehouse = _create_trial_warehouse(spark, data_dir, "dim_location")
    dimensions.append_new_members(warehouse, candidates, ["dim_location"])
    stored_df = read_table(spark, data_dir, "dim_location")
    return stored_df.withColumnRenamed("location_id", "stored_id").join(
        warehouse.table("dim_location"), "state_code", "right"
    )


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new dates to the date dimension, and return every member with an `is_new` flag."""
    # Only the weekly feed needs deduplication, because its latest rows supply the epiweek.
    reports = read_reports(spark, data_dir)
    candidates = {
        FLU: staging.build_staging_rows(reports[FLU], FLU),
        HOSPITAL: reports[HOSPITAL].filter(staging.has_storable_keys(HOSPITAL)),
    }
    warehouse = _create_trial_warehouse(spark, data_dir, "dim_date")
    dimensions.append_new_members(warehouse, candidates, ["dim_date"])
    stored_df = read_table(spark, data_dir, "dim_date").select(
        "full_date", "date_id", F.lit(True).alias("was_stored")
    )
    return (
        warehouse.table("dim_date")
        .join(stored_df, ["full_date", "date_id"], "left")
        .withColumn("is_new", F.isnull("was_stored"))
        .drop("was_stored")
    )


def reload_flu_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the weekly facts with the staged reports, and read them back with natural keys."""
    return _reload_facts(spark, data_dir, FLU)


def reload_hospital_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the daily facts with the staged reports, and read them back with natural keys."""
    return _reload_facts(spark, data_dir, HOSPITAL)


def view_flu_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored weekly facts through their analytics view."""
    return Warehouse.over(spark, data_dir).view(FLU)


def view_hospital_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily facts through their analytics view."""
    return Warehouse.over(spark, data_dir).view(HOSPITAL)


def merge_hospital_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest hospital reports into the stored facts, keeping history and fact ids."""
    warehouse = _create_trial_warehouse(
        spark, data_dir, *DIMENSIONS, HOSPITAL.fact_table
    )
    reports_df = read_table(spark, data_dir, HOSPITAL.report_table)
    outcomes_df = merge.merge_facts(warehouse, {HOSPITAL: reports_df})[HOSPITAL]
    return merge.add_retained_facts(warehouse, outcomes_df, HOSPITAL)


def repair_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine facts that violate key or referential constraints, and return a per-fact audit."""
    warehouse = _create_trial_warehouse(spark, data_dir, *DIMENSIONS, *FACTS)
    return union_all(
        repair.audit_fact_repair(warehouse.table(feed.fact_table), quarantine_df, feed)
        for feed, quarantine_df in repair.repair_facts(warehouse).items()
    )


def reconcile_flu_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per state, how the stored weekly facts differ from the latest reports."""
    staged_df = staging.build_staging_rows(
        read_table(spark, data_dir, FLU.report_table), FLU
    )
    stored_df = facts.current_facts(
        read_table(spark, data_dir, FLU.fact_table),
        FLU,
        read_dimensions(spark, data_dir),
    )
    return merge.summarize_reconciliation(
        merge.compare_staged_to_stored(staged_df, stored_df, FLU), FLU
    )


def repair_date_epiweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing Saturday epiweeks in the date dimension, and count the affected facts."""
    repaired_df = dimensions.repair_dim_date(
        _create_trial_warehouse(spark, data_dir, "dim_date")
    )
    return dimensions.with_fact_counts(
        repaired_df, read_table(spark, data_dir, FLU.fact_table)
    )


def _create_trial_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    return Warehouse.copy_of(Lake.trial(spark, "warehouse"), data_dir, tables)


def _reload_facts(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = _create_trial_warehouse(spark, data_dir, *DIMENSIONS)
    load.load_extracts(
        warehouse, {feed: read_table(spark, data_dir, feed.report_table)}
    )
    return facts.with_natural_keys(
        warehouse.table(feed.fact_table), feed, warehouse.dimensions()
    )
