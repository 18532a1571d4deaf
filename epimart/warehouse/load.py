"""The warehouse load job: insert new dimension members and overwrite facts with the current extract."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.feeds import FEEDS, Feed
from epimart.operators.rows import union_all
from epimart.quality.constraints import check_foreign_keys, check_keys
from epimart.quality.reports import raise_on_violations
from epimart.session import map_concurrently, run_concurrently
from epimart.warehouse.catalog import PendingWrite, Warehouse
from epimart.warehouse.dimensions import prepare_dimension_writes
from epimart.warehouse.facts import Dimensions, build_facts
from epimart.warehouse.staging import draft_staging, quarantine_rows


def load_extracts(
    warehouse: Warehouse, extracts: Mapping[Feed, DataFrame]
) -> dict[Feed, int]:
    """Overwrite the staging and fact tables of the given feeds, and insert new dimension members.

    All tables are published atomically once every feed's new facts have passed validation. A
    rejected or interrupted load leaves only pending writes, which are invisible to readers.
    Returns the number of quarantined rows per feed.
    """
    spark = warehouse.spark
    warehouse.create_tables()
    staging_results = map_concurrently(
        spark, extracts, lambda feed: draft_staging(warehouse, extracts[feed], feed)
    )
    staging_writes = {feed: write for feed, (write, _) in staging_results.items()}

    def quarantine_rejected(feed: Feed) -> int:
        return quarantine_rows(
            warehouse, staging_results[feed][1], feed.staging_table
        ).count()

    star_schema_writes, quarantined_counts = run_concurrently(
        spark,
        lambda: _draft_star_schema(
            warehouse, {feed: write.rows for feed, write in staging_writes.items()}
        ),
        lambda: map_concurrently(spark, extracts, quarantine_rejected),
    )
    warehouse.publish(*staging_writes.values(), *star_schema_writes)
    warehouse.create_views()
    return quarantined_counts


def check_fact_keys(
    facts: DataFrame,
    feed: Feed,
    dimensions: Dimensions,
    ids_are_generated: bool = False,
) -> DataFrame:
    """Return a validation report on a fact table's key constraints and foreign keys."""
    foreign_key_checks = check_foreign_keys(facts, feed.fact_table, dimensions).select(
        "table_name",
        F.concat(F.lit("unknown_"), "column_name").alias("check_name"),
        "violations",
        "passed",
    )
    return check_keys(facts, feed.fact_table, ids_are_generated).unionByName(
        foreign_key_checks
    )


def count_table_rows(
    tables: Mapping[str, DataFrame], count_column: str = "row_count"
) -> DataFrame:
    """Return one row per table with its `table_name` and row count."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias(count_column))
        for name, df in tables.items()
    )


def get_published_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the published location, date and fact tables.

    Each fact table also gets its analytics view's row count and the sum of the feed's count measure.
    """
    table_names = ["dim_location", "dim_date", *(feed.fact_table for feed in FEEDS)]
    view_totals = union_all(
        warehouse.view(feed).agg(
            F.lit(feed.fact_table).alias("table_name"),
            F.count("*").alias("view_rows"),
            F.sum(feed.part).alias("count_sum"),
        )
        for feed in FEEDS
    )
    row_counts = count_table_rows({name: warehouse.table(name) for name in table_names})
    return row_counts.join(view_totals, "table_name", "left")


def _draft_star_schema(
    warehouse: Warehouse, staged_tables: Mapping[Feed, DataFrame]
) -> list[PendingWrite]:
    dimension_writes = prepare_dimension_writes(warehouse, staged_tables)
    dimensions = {write.table: write.rows for write in dimension_writes}

    def prepare_fact_write(feed: Feed) -> PendingWrite:
        fact_write = warehouse.draft_facts(
            feed.fact_table, build_facts(staged_tables[feed], feed, dimensions)
        )
        raise_on_violations(
            check_fact_keys(fact_write.rows, feed, dimensions, ids_are_generated=True)
        )
        return fact_write

    return [
        *dimension_writes,
        *map_concurrently(warehouse.spark, staged_tables, prepare_fact_write).values(),
    ]
