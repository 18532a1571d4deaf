"""Dimension loading. Loads are insert-only, so they never change existing IDs or attributes."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.feeds import FEEDS, Feed
from epimart.functions.dates import (
    date_key,
    date_parts,
    iso_epiweek,
    saturday_on_or_after,
)
from epimart.operators.keys import filter_new_keys, assign_surrogate_keys
from epimart.operators.rows import create_literal_df, union_all
from epimart.schemas import DIMENSIONS
from epimart.session import map_concurrently
from epimart.warehouse.catalog import PendingWrite, Warehouse

StagedTables = Mapping[Feed, DataFrame]


def staged_locations(staged_tables: StagedTables) -> DataFrame:
    """Return the distinct `state_code` values across all feeds."""
    state_dfs = (
        df.select(F.col("state").alias("state_code")) for df in staged_tables.values()
    )
    return union_all(state_dfs).distinct()


def staged_dates(staged_tables: StagedTables) -> DataFrame:
    """Return the distinct dates across all feeds, each with its minimum reported epiweek."""
    null_epiweek = F.lit(None).cast("int").alias("epiweek")
    date_dfs = (
        df.select(
            F.col(feed.date).alias("full_date"),
            "epiweek" if "epiweek" in feed.columns else null_epiweek,
        )
        for feed, df in staged_tables.items()
    )
    return (
        union_all(date_dfs).groupBy("full_date").agg(F.min("epiweek").alias("epiweek"))
    )


def find_new_sources(existing_df: DataFrame, ids_in_use: DataFrame) -> DataFrame:
    """Return the feed sources missing from the dimension, with new surrogate keys."""
    seed_df = create_literal_df(
        existing_df.sparkSession,
        {"source_code": "string", "source_name": "string"},
        [(feed.source_code, feed.source_name) for feed in FEEDS],
    )
    new_sources = filter_new_keys(seed_df, existing_df, "source_code")
    return assign_surrogate_keys(
        new_sources, ids_in_use, "source_id", ["source_code"], lanes=1
    )


def find_new_locations(
    existing_df: DataFrame, staged_tables: StagedTables, ids_in_use: DataFrame
) -> DataFrame:
    """Return the staged states missing from the dimension, with new surrogate keys."""
    new_locations = filter_new_keys(
        staged_locations(staged_tables), existing_df, "state_code"
    )
    return assign_surrogate_keys(
        new_locations, ids_in_use, "location_id", ["state_code"]
    )


def find_new_dates(existing_df: DataFrame, staged_tables: StagedTables) -> DataFrame:
    """Return the staged dates missing from the dimension. Calendar gaps are not filled."""
    full_date = F.col("full_date")
    return filter_new_keys(
        staged_dates(staged_tables), existing_df, "full_date"
    ).select(
        date_key(full_date).alias("date_id"),
        "full_date",
        "epiweek",
        *date_parts(full_date),
    )


def find_new_members(
    dimension: str,
    existing_df: DataFrame,
    staged_tables: StagedTables,
    kept_facts: DataFrame | None = None,
) -> DataFrame:
    """Return the dimension members that the staged rows reference but that do not exist yet.

    If the load retains existing facts, pass their foreign keys as `kept_facts`. New IDs then start
    above those too, so an orphaned foreign key cannot accidentally resolve to a new member.
    """
    ids_in_use = (
        existing_df if kept_facts is None else union_all([existing_df, kept_facts])
    )
    if dimension == "dim_source":
        return find_new_sources(existing_df, ids_in_use)
    if dimension == "dim_location":
        return find_new_locations(existing_df, staged_tables, ids_in_use)
    return find_new_dates(existing_df, staged_tables)


def prepare_dimension_writes(
    warehouse: Warehouse,
    staged_tables: StagedTables,
    dimensions: Iterable[str] = DIMENSIONS,
    kept_facts: DataFrame | None = None,
) -> list[PendingWrite]:
    """Return pending writes of each dimension's existing and new members, to publish with the facts."""

    def prepare_write(dimension: str) -> PendingWrite:
        existing_df = warehouse.table(dimension)
        new_members = find_new_members(
            dimension, existing_df, staged_tables, kept_facts
        )
        return warehouse.draft(dimension, existing_df.unionByName(new_members))

    return list(map_concurrently(warehouse.spark, dimensions, prepare_write).values())


def append_new_members(
    warehouse: Warehouse,
    staged_tables: StagedTables,
    dimensions: Collection[str] = DIMENSIONS,
    kept_facts: DataFrame | None = None,
) -> None:
    """Idempotently append new members as separate files, making them visible immediately."""

    def append_to_dimension(name: str) -> None:
        warehouse.append(
            name,
            find_new_members(name, warehouse.table(name), staged_tables, kept_facts),
        )

    initialized_dims = {name for name in dimensions if warehouse.entry(name)}
    map_concurrently(warehouse.spark, initialized_dims, append_to_dimension)
    if uninitialized_dims := set(dimensions) - initialized_dims:
        warehouse.publish(
            *prepare_dimension_writes(
                warehouse, staged_tables, uninitialized_dims, kept_facts
            )
        )


def repair_dim_date(warehouse: Warehouse) -> DataFrame:
    """Backfill the ISO epiweek of Saturdays first loaded by the daily feed, and return those rows.

    This is the only update ever applied to existing members. It writes a new dimension version.
    """
    dim_date = warehouse.table("dim_date")
    full_date = F.col("full_date")
    needs_backfill = F.isnull("epiweek") & (
        saturday_on_or_after(full_date) == full_date
    )
    epiweek = F.when(needs_backfill, iso_epiweek(full_date)).otherwise(F.col("epiweek"))
    warehouse.replace("dim_date", dim_date.withColumn("epiweek", epiweek))
    return dim_date.filter(needs_backfill).select(
        "date_id", "full_date", epiweek.alias("epiweek")
    )


def with_fact_counts(dates: DataFrame, flu_facts: DataFrame) -> DataFrame:
    """Add the number of weekly flu facts and distinct locations for each date."""
    counts = (
        flu_facts.join(dates.select("date_id"), "date_id", "left_semi")
        .groupBy("date_id")
        .agg(
            F.count("*").alias("flu_facts"),
            F.count_distinct("location_id").alias("locations"),
        )
    )
    return dates.join(counts, "date_id", "left").fillna(0, ["flu_facts", "locations"])
