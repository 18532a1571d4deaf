"""Aggregates over the star schema, precomputed for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.numbers import finite_or_null, percent
from epimart.warehouse.facts import Dimensions

# Each grain groups by its own column and those before it.
GRAINS = {"source": "source_code", "year": "year", "month": "month", "state": "state"}


def utilization_rollup(facts_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Roll up mean and pooled bed utilization from state-month to each source's total.

    Facts are pre-aggregated by location and month. This reduces the rows that are joined to the
    location dimension, which may be too large to broadcast, and expanded for each grouping set.
    """
    group_cols = list(GRAINS.values())
    beds = F.col("inpatient_beds")
    beds_used = F.col("inpatient_beds_used")
    has_bed_counts = (beds > 0) & beds_used.isNotNull()
    reported_pct = finite_or_null(F.col("bed_utilization_pct"))
    preaggregated_df = (
        facts_df.join(dimensions["dim_date"], "date_id")
        .groupBy("source_id", "year", "month", "location_id")
        .agg(
            F.count("*").alias("facts"),
            F.sum(reported_pct).alias("percent_sum"),
            F.count(reported_pct).alias("percent_count"),
            F.sum(F.when(has_bed_counts, beds_used)).alias("used"),
            F.sum(F.when(has_bed_counts, beds)).alias("beds"),
        )
        .join(dimensions["dim_source"], "source_id")
        .join(
            dimensions["dim_location"].withColumnRenamed("state_code", "state"),
            "location_id",
        )
    )
    depth = len(group_cols) - F.bit_count(F.grouping_id())
    rollup_df = preaggregated_df.groupingSets(
        [group_cols[: n + 1] for n in range(len(group_cols))], *group_cols
    ).agg(
        F.element_at(F.lit(list(GRAINS)), depth).alias("grain"),
        F.sum("facts").alias("facts"),
        F.try_divide(F.sum("percent_sum"), F.sum("percent_count")).alias(
            "avg_utilization"
        ),
        percent(F.sum("used"), F.sum("beds")).alias("pooled_utilization"),
    )
    return rollup_df.select(
        "grain", *group_cols, "facts", "avg_utilization", "pooled_utilization"
    )
