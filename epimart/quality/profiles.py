"""Data profiling: descriptive statistics for datasets and the raw archive, with no pass or fail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.curation.clean import clean_keys
from epimart.feeds import Feed
from epimart.functions.numbers import parse_number
from epimart.functions.text import is_blank, normalize_code
from epimart.ingest.envelopes import with_entry_fields
from epimart.operators.rows import drop_null_keys, with_optional_columns
from epimart.operators.totals import aggregate_with_total
from epimart.quality.reports import total
from epimart.sources.scratch import materialize

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
_HLL_PRECISION = 14


def profile_dataset(table: DataFrame, feed: Feed) -> DataFrame:
    """Return one row with a typed dataset's row count, exact state count and date range."""
    return table.agg(
        F.lit(feed.dataset).alias("dataset"),
        F.count("*").alias("row_count"),
        F.count_distinct("state").alias("states"),
        F.min(feed.date).alias("first_date"),
        F.max(feed.date).alias("last_date"),
    )


def profile_entry_fields(archived_df: DataFrame) -> DataFrame:
    """Return the non-empty count and value range per run and field ever seen in a weekly entry.

    A field missing from a run gets a count of zero, exposing dropped fields.
    """
    value = F.col("col.value")
    field_stats_df = (
        with_entry_fields(archived_df)
        .select("run_date", F.posexplode_outer("fields"))
        .withColumn("number", parse_number(value))
        .groupBy("run_date", F.col("col.name").alias("field_name"))
        .agg(
            F.count_if(F.zeroifnull("pos") == 0).alias("as_first"),
            F.count_if(value != "").alias("with_value"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    materialized_df = materialize(field_stats_df, "entry-fields")

    # Each entry has exactly one first field, possibly null, so summing `as_first` counts entries.
    # The collected list stays small, with at most one run per calendar day.
    runs_df = materialized_df.groupBy("run_date").agg(
        F.sum("as_first").alias("entries")
    )
    field_names_df = materialized_df.select("field_name").dropna().distinct()
    return (
        field_names_df.withColumn(
            "runs", runs_df.agg(F.collect_list(F.struct(*runs_df.columns))).scalar()
        )
        .select("field_name", F.inline("runs"))
        .join(materialized_df.drop("as_first"), ["run_date", "field_name"], "left")
        .fillna(0, ["with_value"])
    )


def profile_raw_measures(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return numeric, blank and unparseable counts and the value range per snapshot and measure."""

    def profile_column(name: str) -> Column:
        parsed_value = F.col(f"{name}_number")
        blank_count = F.count_if(parsed_value.isNull() & is_blank(F.col(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(parsed_value).alias("numbers"),
            blank_count.alias("blanks"),
            (F.count("*") - F.count(parsed_value) - blank_count).alias("junk"),
            F.min(parsed_value).alias("min_value"),
            F.max(parsed_value).alias("max_value"),
        )

    parsed_df = with_optional_columns(raw, feed.raw_measures).withColumns(
        {f"{name}_number": parse_number(F.col(name)) for name in feed.raw_measures}
    )
    return (
        parsed_df.groupBy("snapshot_id")
        .agg(F.array(*map(profile_column, feed.raw_measures)).alias("profiles"))
        .select(F.lit(feed.code).alias("feed"), "snapshot_id", F.inline("profiles"))
    )


def estimate_cardinality(raw: DataFrame, feed: Feed) -> DataFrame:
    """Estimate the distinct states and state-days with valid keys, per snapshot and overall.

    Fixed-size HyperLogLog sketches are shuffled instead of keys, and the overall estimates come
    from merging the per-snapshot sketches.
    """
    valid_df = drop_null_keys(clean_keys(raw, feed, ["snapshot_id"]), feed.grain)
    sketch_keys = {"states": F.col("state"), "state_days": F.xxhash64(*feed.grain)}
    sketches_df = valid_df.groupBy("snapshot_id").agg(
        F.count("*").alias("rows"),
        *(
            F.hll_sketch_agg(key, _HLL_PRECISION).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketch_keys
    ]
    return aggregate_with_total(
        sketches_df,
        "snapshot_id",
        "snapshot",
        total("rows").alias("row_count"),
        *estimates,
    )


def find_heavy_hitters(
    raw: DataFrame, feed: Feed, min_percent: float = 1.0
) -> DataFrame:
    """Return the locations that account for at least `min_percent` of raw rows with a location.

    Rows are pre-aggregated by raw value before the shuffle, and each distinct value is normalized
    once. That makes exact counts about as cheap as a sketch, so `est_rows` is exact.
    """
    raw_counts_df = raw.groupBy(feed.raw_state).count()
    normalized_df = raw_counts_df.withColumn(
        "state", normalize_code(F.col(feed.raw_state))
    )
    state_counts_df = (
        drop_null_keys(normalized_df, ["state"])
        .groupBy("state")
        .agg(F.sum("count").alias("est_rows"))
    )
    return state_counts_df.withColumn(
        "total_rows", state_counts_df.agg(F.sum("est_rows")).scalar()
    ).filter(F.col("est_rows") * 100 >= F.col("total_rows") * min_percent)
