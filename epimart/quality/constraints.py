"""Checks for warehouse constraints that a relational database enforces but Parquet does not."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.feeds import FEEDS, Feed
from epimart.functions.numbers import fits_int32, parse_number
from epimart.functions.text import strip
from epimart.operators.rows import (
    all_not_null,
    create_literal_df,
    union_all,
    with_optional_columns,
)
from epimart.quality.reports import (
    unpivot_to_report,
    count_duplicate_rows,
    total,
    with_passed,
)
from epimart.schemas import FACT_GRAIN, MAX_STATE_LENGTH


@dataclass(frozen=True)
class KeyConstraints:
    """A table's surrogate key, natural key and any other non-nullable columns."""

    primary_key: str
    natural_key: tuple[str, ...]
    also_required: tuple[str, ...] = ()


KEY_CONSTRAINTS = {
    "dim_source": KeyConstraints("source_id", ("source_code",), ("source_name",)),
    "dim_location": KeyConstraints("location_id", ("state_code",)),
    "dim_date": KeyConstraints("date_id", ("full_date",)),
    **{
        feed.fact_table: KeyConstraints(feed.fact_id, tuple(FACT_GRAIN))
        for feed in FEEDS
    },
}


def check_keys(
    df: DataFrame, table_name: str, ids_are_generated: bool = False
) -> DataFrame:
    """Check the primary-key, unique and not-null constraints of a warehouse table.

    As in SQL, a key containing a null is never a duplicate. Newly generated IDs are already unique,
    so `ids_are_generated` skips the primary-key check and its shuffle.
    """
    constraints = KEY_CONSTRAINTS[table_name]
    required_cols = [
        constraints.primary_key,
        *constraints.natural_key,
        *constraints.also_required,
    ]
    table_label = F.lit(table_name).alias("table_name")

    def count_violations(key_cols: Sequence[str]) -> DataFrame:
        key_counts_df = df.groupBy(*key_cols).agg(
            F.count_if(all_not_null(key_cols)).alias("copies"),
            F.count_if(~all_not_null(required_cols)).alias("incomplete"),
        )
        return key_counts_df.agg(
            count_duplicate_rows("copies").alias("repeated"),
            total("incomplete").alias("incomplete"),
        )

    duplicate_count = F.col("repeated")
    incomplete_count = F.col("incomplete")
    checks = (
        {}
        if ids_are_generated
        else {(constraints.primary_key,): {"primary_key": duplicate_count}}
    )
    checks[constraints.natural_key] = {
        "unique": duplicate_count,
        "not_null": incomplete_count,
    }
    return union_all(
        unpivot_to_report(count_violations(key), table_label, "check_name", checks[key])
        for key in checks
    )


def check_foreign_keys(
    fact_df: DataFrame, table_name: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the orphaned rows and null keys for each foreign key of a fact table.

    The fact table is scanned once and pre-aggregated by ID, so only distinct IDs are joined and
    hot keys cannot skew the join.
    """
    dims_by_key = {
        KEY_CONSTRAINTS[dim_name].primary_key: dim_df
        for dim_name, dim_df in dimensions.items()
    }
    dim_ids_df = union_all(
        dim_df.select(F.lit(key).alias("column_name"), F.col(key).alias("id"))
        for key, dim_df in dims_by_key.items()
    )
    fk_counts_df = (
        fact_df.unpivot([], list(dims_by_key), "column_name", "id")
        .groupBy("column_name", "id")
        .count()
    )
    unmatched_df = fk_counts_df.join(dim_ids_df, ["column_name", "id"], "left_anti")
    all_checks_df = create_literal_df(
        fact_df.sparkSession, {"column_name": "string"}, list(zip(dims_by_key))
    )
    report_df = (
        union_all([unmatched_df, all_checks_df])
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            total(F.when(F.isnotnull("id"), F.col("count"))).alias("violations"),
            F.count("id").alias("missing_ids"),
            total(F.when(F.isnull("id"), F.col("count"))).alias("null_keys"),
        )
    )
    return with_passed(report_df)


def check_type_bounds(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count the values in each raw column that are too long or too large for the warehouse type."""

    def exceeds_max_length(text: Column) -> Column:
        may_exceed = F.octet_length(text) > MAX_STATE_LENGTH
        return may_exceed & (F.length(strip(text)) > MAX_STATE_LENGTH)

    def overflows_int32(text: Column) -> Column:
        # Overflow requires at least ten digits or an exponent, so most values can skip parsing.
        may_overflow = (
            (F.octet_length(text) >= 10) | text.contains("e") | text.contains("E")
        )
        return may_overflow & ~fits_int32(parse_number(text))

    counts_df = with_optional_columns(raw, feed.raw_counts).agg(
        F.count(F.when(exceeds_max_length(F.col(feed.raw_state)), 1)).alias(
            feed.raw_state
        ),
        *(
            F.count(F.when(overflows_int32(F.col(name)), 1)).alias(name)
            for name in feed.raw_counts
        ),
    )
    violations = {name: F.col(name) for name in counts_df.columns}
    return unpivot_to_report(
        counts_df, F.lit(feed.raw_table).alias("table_name"), "column_name", violations
    )
