"""Enforce key and referential constraints on the stored facts without reloading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.feeds import FEEDS, Feed
from epimart.operators.rows import all_not_null, union_all
from epimart.quality.constraints import KEY_CONSTRAINTS
from epimart.quality.reports import raise_on_violations
from epimart.schemas import FACT_GRAIN
from epimart.session import map_concurrently, run_concurrently
from epimart.sources.scratch import materialize
from epimart.warehouse.catalog import PendingWrite, Warehouse
from epimart.warehouse.facts import Dimensions
from epimart.warehouse.load import check_fact_keys
from epimart.warehouse.staging import quarantine_rows

KEPT, SURPLUS_COPY = "kept", "surplus_copy"


def classify_facts(
    facts_df: DataFrame, feed: Feed, dimensions: Dimensions
) -> DataFrame:
    """Return each distinct fact with its row count (`copies`) and the first matching `verdict`.

    The verdicts, in order, are `null_key`, `unknown_key`, `superseded` (another fact has the same
    keys and a higher id) and `kept`.
    """
    distinct_df = facts_df.groupBy(facts_df.columns).agg(F.count("*").alias("copies"))
    duplicate_keys_df = (
        facts_df.groupBy(*FACT_GRAIN)
        .agg(F.min(feed.fact_id).alias("lowest"), F.max(feed.fact_id).alias("highest"))
        .filter("lowest < highest")
    )
    joined_df = distinct_df.join(
        materialize(duplicate_keys_df, "contested-keys"), list(FACT_GRAIN), "left"
    )
    for name, dimension_df in dimensions.items():
        join_key = KEY_CONSTRAINTS[name].primary_key
        joined_df = joined_df.join(
            dimension_df.select(join_key, F.lit(True).alias(name)).distinct(),
            join_key,
            "left",
        )
    verdict = (
        F.when(~all_not_null(FACT_GRAIN), "null_key")
        .when(~all_not_null(dimensions), "unknown_key")
        .when(F.col(feed.fact_id) < F.col("highest"), "superseded")
        .otherwise(KEPT)
    )
    return joined_df.select(*facts_df.columns, "copies", verdict.alias("verdict"))


def repair_facts(warehouse: Warehouse) -> dict[Feed, DataFrame]:
    """Rewrite both fact tables with only their valid facts, and return the removed rows.

    Removed rows are quarantined first, unchanged and with their `reason`. The tables are published
    atomically once both have passed their checks, so a failure loses no facts.
    """
    warehouse.create_tables()
    dimensions = warehouse.dimensions()

    def prepare_repair(feed: Feed) -> tuple[PendingWrite, DataFrame]:
        facts_df = warehouse.facts_in(feed.fact_table)
        classified_df = materialize(
            classify_facts(facts_df, feed, dimensions), "judged-facts"
        )
        is_valid = F.col("verdict") == KEPT
        reason = F.when(is_valid, SURPLUS_COPY).otherwise(F.col("verdict"))
        reasons = F.array_repeat(
            reason, (F.col("copies") - is_valid.cast("int")).cast("int")
        )
        rejected_df = classified_df.select(
            *facts_df.columns, F.explode(reasons).alias("reason")
        ).drop("row_id")
        valid_df = classified_df.filter(is_valid).select(*facts_df.columns)
        pending_write, quarantine_df = run_concurrently(
            warehouse.spark,
            lambda: warehouse.draft_facts(feed.fact_table, valid_df),
            lambda: quarantine_rows(warehouse, rejected_df, feed.fact_table),
        )
        raise_on_violations(check_fact_keys(pending_write.rows, feed, dimensions))
        return pending_write, quarantine_df

    results = map_concurrently(warehouse.spark, FEEDS, prepare_repair)
    warehouse.publish(*(write for write, _ in results.values()))
    return {feed: quarantine_df for feed, (_, quarantine_df) in results.items()}


def audit_fact_repair(
    repaired_df: DataFrame, quarantine_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return each fact's verdict and its row counts in the repaired table and the quarantine."""
    rejection_reason = F.max(F.nullif("reason", F.lit(SURPLUS_COPY)))
    return (
        union_all([repaired_df, quarantine_df])
        .groupBy(
            F.lit(feed.fact_table).alias("table_name"),
            F.col(feed.fact_id).alias("fact_id"),
        )
        .agg(
            F.coalesce(rejection_reason, F.lit(KEPT)).alias("verdict"),
            F.count_if(F.isnull("reason")).alias("kept_rows"),
            F.count("reason").alias("quarantined_rows"),
        )
    )
