"""Reconcile reports with the stored facts, and upsert them without a full reload."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.feeds import Feed
from epimart.operators.keys import sparse_id
from epimart.operators.rows import create_literal_df
from epimart.schemas import FACT_GRAIN, TABLE_SCHEMAS
from epimart.session import map_concurrently
from epimart.sources.scratch import materialized
from epimart.sources.versions import replace_parquet
from epimart.warehouse.catalog import PERIOD_PARTITION_EXPRS, PendingWrite, Warehouse
from epimart.warehouse.dimensions import prepare_dimension_writes, append_new_members
from epimart.warehouse.facts import (
    Dimensions,
    current_facts,
    report_id,
    with_dimension_ids,
    with_natural_keys,
)
from epimart.warehouse.staging import quarantine_rows, build_staging_rows

INSERTED = "inserted"
RETAINED = "retained"
UPDATED = "updated"
UNCHANGED = "unchanged"


def compare_staged_to_stored(
    staged_df: DataFrame, stored_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the stored id, merge `outcome` and measures for each state and date on either side.

    Null equals null and NaN equals NaN. Both sides were just deduplicated by state and date, so
    they are co-partitioned and the join adds no shuffle.
    """
    measures = F.struct(*feed.fact_measures)
    new_df = staged_df.select(*feed.grain, measures.alias("new"))
    old_df = stored_df.select(*feed.grain, feed.fact_id, measures.alias("old"))
    outcome = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.isnull("new"), RETAINED)
        .when(F.col("old") == F.col("new"), UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        new_df.join(old_df, feed.grain, "full")
        .withColumn("kept", F.coalesce("new", "old"))
        .select(*feed.grain, feed.fact_id, outcome.alias("outcome"), "kept.*")
    )


def summarize_reconciliation(comparison_df: DataFrame, feed: Feed) -> DataFrame:
    """Count each state's dates by outcome, and find the first where facts and reports differ."""
    outcome = F.col("outcome")
    outcome_by_column = {
        "matching": UNCHANGED,
        "differing": UPDATED,
        "only_staged": INSERTED,
        "only_stored": RETAINED,
    }
    return comparison_df.groupBy("state").agg(
        *(
            F.count_if(outcome == value).alias(name)
            for name, value in outcome_by_column.items()
        ),
        F.min(F.when(outcome != UNCHANGED, F.col(feed.date))).alias("first_difference"),
    )


def merge_facts(
    warehouse: Warehouse, extracts: Mapping[Feed, DataFrame]
) -> dict[Feed, DataFrame]:
    """Upsert the latest reports into their feeds' fact tables, and return each report's `outcome`.

    Stored facts keep their ids and are retained even without a matching report, as are facts from
    other sources. Only partitions that the reports fall into are read, and only those that change
    are rewritten. All tables are published atomically, so a failure leaves the warehouse unchanged.

    An externally written fact table is imported in full on its first merge. Facts that are orphaned
    or superseded are quarantined at that point; exact duplicates count as one.
    """
    spark = warehouse.spark
    warehouse.create_tables()

    def prepare_staging_write(feed: Feed) -> PendingWrite:
        return warehouse.draft(
            feed.staging_table, build_staging_rows(extracts[feed], feed)
        )

    staging_writes = map_concurrently(spark, extracts, prepare_staging_write)
    high_water_marks = _get_id_high_water_marks(warehouse, extracts)
    staged_dfs = {feed: write.rows for feed, write in staging_writes.items()}
    dimension_writes = prepare_dimension_writes(
        warehouse,
        staged_dfs,
        kept_facts=_high_water_marks_to_df(warehouse, high_water_marks),
    )
    dimensions = {write.table: write.rows for write in dimension_writes}

    def merge_feed(feed: Feed) -> tuple[PendingWrite, DataFrame]:
        table = feed.fact_table
        max_ids = high_water_marks[feed.fact_table]
        imported_df = (
            None if warehouse.entry(table) else _filter_adoptable_facts(warehouse, feed)
        )
        outcomes_df = _compute_merge_outcomes(
            warehouse, staged_dfs[feed], feed, dimensions, max_ids, imported_df
        )
        outcomes_df = replace_parquet(outcomes_df, warehouse.folder / f"merges/{table}")
        changes_df = outcomes_df.filter(F.col("outcome") != UNCHANGED)
        result_df = outcomes_df.select(
            *feed.grain, feed.fact_id, "outcome", *feed.fact_measures
        )
        return (
            _draft_fact_upsert(warehouse, changes_df, feed, max_ids, imported_df),
            result_df,
        )

    results = map_concurrently(spark, extracts, merge_feed)
    warehouse.publish(
        *staging_writes.values(),
        *dimension_writes,
        *(write for write, _ in results.values()),
    )
    return {feed: outcomes_df for feed, (_, outcomes_df) in results.items()}


def add_retained_facts(
    warehouse: Warehouse, outcomes_df: DataFrame, feed: Feed
) -> DataFrame:
    """Append the feed's facts that matched no report to the merge outcomes. Scans all facts."""
    facts_df = with_natural_keys(
        warehouse.table(feed.fact_table), feed, warehouse.dimensions()
    )
    unmatched_df = facts_df.join(outcomes_df, feed.fact_id, "left_anti")
    retained_df = unmatched_df.withColumn("outcome", F.lit(RETAINED))
    return outcomes_df.unionByName(retained_df.select(*outcomes_df.columns))


def upsert_newer(warehouse: Warehouse, staged_df: DataFrame, feed: Feed) -> None:
    """Upsert a persisted micro-batch, skipping reports that are no newer than the stored fact.

    The fact table is first partitioned by day, if it is not already. A batch then rewrites only the
    partitions for which it has a new or newer report, so a replayed batch rewrites none.
    """
    table = feed.fact_table
    if (entry := warehouse.entry(table)).get("period") != "day":
        facts_df = (
            warehouse.facts_in(table)
            if entry
            else _filter_adoptable_facts(warehouse, feed)
        )
        warehouse.publish(warehouse.draft_facts(table, facts_df, "day"))

    high_water_marks = _get_id_high_water_marks(warehouse, [feed])
    append_new_members(
        warehouse,
        {feed: staged_df},
        kept_facts=_high_water_marks_to_df(warehouse, high_water_marks),
    )
    outcomes_df = _compute_merge_outcomes(
        warehouse, staged_df, feed, warehouse.dimensions(), high_water_marks[table]
    )
    with materialized(outcomes_df.filter("is_newer")) as changes_df:
        warehouse.publish(
            _draft_fact_upsert(warehouse, changes_df, feed, high_water_marks[table])
        )


def _filter_adoptable_facts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Filter externally written facts to the feed's current ones and all from other sources.

    The rest are quarantined.
    """
    facts_df = warehouse.facts_in(feed.fact_table)
    dimensions = warehouse.dimensions()
    other_sources_df = dimensions["dim_source"].filter(
        F.col("source_code") != feed.source_code
    )
    feed_facts_df = current_facts(facts_df, feed, dimensions).select(*facts_df.columns)
    valid_df = feed_facts_df.unionByName(
        facts_df.join(other_sources_df, "source_id", "left_semi")
    )
    rejected_df = facts_df.join(valid_df, feed.fact_id, "left_anti").select(
        *TABLE_SCHEMAS[feed.fact_table]
    )
    quarantine_rows(warehouse, rejected_df, feed.fact_table)
    return valid_df


def _get_affected_partitions(
    warehouse: Warehouse, df: DataFrame, table: str
) -> list[int]:
    """Collect the fact table partitions that `df` falls into; the date range bounds their count."""
    partition_expr = F.expr(PERIOD_PARTITION_EXPRS[warehouse.entry(table)["period"]])
    return [row[0] for row in df.select(partition_expr).distinct().collect()]


def _compute_merge_outcomes(
    warehouse: Warehouse,
    staged_df: DataFrame,
    feed: Feed,
    dimensions: Dimensions,
    max_ids: Mapping[str, int],
    stored_df: DataFrame | None = None,
) -> DataFrame:
    """Convert staged rows to facts, deriving `outcome` and `is_newer` from the stored facts."""
    keyed_df = with_dimension_ids(staged_df, feed, dimensions).withColumn(
        "row_id", report_id(staged_df)
    )
    if stored_df is None:
        stored_df = warehouse.facts_in(
            feed.fact_table,
            _get_affected_partitions(warehouse, keyed_df, feed.fact_table),
        )
    measures = F.struct(*feed.fact_measures)
    old_df = with_natural_keys(stored_df, feed, dimensions).select(
        *feed.grain,
        feed.fact_id,
        measures.alias("old"),
        F.col("row_id").alias("old_row_id"),
    )
    outcome = F.when(F.isnull("old"), INSERTED).when(
        F.col("old") == measures, UNCHANGED
    )
    derived_columns = {
        feed.fact_id: F.coalesce(feed.fact_id, sparse_id() + max_ids[feed.fact_id]),
        "outcome": outcome.otherwise(UPDATED),
        "is_newer": F.coalesce(F.col("row_id") > F.col("old_row_id"), F.lit(True)),
    }
    return (
        keyed_df.join(old_df, feed.grain, "left")
        .withColumns(derived_columns)
        .drop("old", "old_row_id")
    )


def _draft_fact_upsert(
    warehouse: Warehouse,
    changes_df: DataFrame,
    feed: Feed,
    max_ids: Mapping[str, int],
    imported_df: DataFrame | None = None,
) -> PendingWrite:
    """Prepare a pending write that upserts `changes_df` into the fact table by fact id."""
    table = feed.fact_table

    def apply_changes(stored_df: DataFrame) -> DataFrame:
        unchanged_df = stored_df.join(changes_df, feed.fact_id, "left_anti")
        return unchanged_df.unionByName(changes_df.select(*stored_df.columns))

    if imported_df is None:
        partitions = _get_affected_partitions(warehouse, changes_df, table)
        pending_write = warehouse.draft_periods(
            table, apply_changes(warehouse.facts_in(table, partitions)), partitions
        )
    else:
        pending_write = warehouse.draft_facts(table, apply_changes(imported_df))
    changed_max_ids = _compute_max_ids(changes_df, table)
    pending_write.entry["highest"] = {
        name: max(max_ids[name], changed_max_ids[name]) for name in max_ids
    }
    return pending_write


def _get_id_high_water_marks(
    warehouse: Warehouse, feeds: Iterable[Feed]
) -> dict[str, dict[str, int]]:
    """Return each fact table's maximum ids. A merge records them so the next can skip the scan."""

    def get_max_ids(table: str) -> dict[str, int]:
        return warehouse.entry(table).get("highest") or _compute_max_ids(
            warehouse.table(table), table
        )

    return map_concurrently(
        warehouse.spark, (feed.fact_table for feed in feeds), get_max_ids
    )


def _compute_max_ids(facts_df: DataFrame, table: str) -> dict[str, int]:
    id_columns = [name for name in TABLE_SCHEMAS[table] if name.endswith("_id")]
    return (
        facts_df.agg(*(F.zeroifnull(F.max(name)).alias(name) for name in id_columns))
        .first()
        .asDict()
    )


def _high_water_marks_to_df(
    warehouse: Warehouse, high_water_marks: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    rows = [
        [max_ids[name] for name in FACT_GRAIN] for max_ids in high_water_marks.values()
    ]
    return create_literal_df(warehouse.spark, FACT_GRAIN, rows)
