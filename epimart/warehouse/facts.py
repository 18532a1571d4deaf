"""Build fact rows and map between natural keys and dimension surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.feeds import Feed
from epimart.operators.keys import sparse_id
from epimart.operators.latest import keep_latest
from epimart.schemas import TABLE_SCHEMAS

Dimensions = Mapping[str, DataFrame]


def with_date_and_location_ids(
    staged_df: DataFrame, feed: Feed, dimensions: Dimensions
) -> DataFrame:
    """Add `date_id` and `location_id`. Unmatched rows get nulls so that validation catches them.

    The joins have no broadcast hint because the location dimension grows with the data. Spark
    broadcasts a dimension while it is under the session's threshold and otherwise shuffles.
    """

    def build_lookup(
        dimension: str, natural_key: str, join_key: str, id_column: str
    ) -> DataFrame:
        # Parquet does not enforce uniqueness, so deduplicate members to prevent join fan-out.
        members_by_key = dimensions[dimension].groupBy(
            F.col(natural_key).alias(join_key)
        )
        return members_by_key.agg(F.min(id_column).alias(id_column))

    date_lookup = build_lookup("dim_date", "full_date", feed.date, "date_id")
    location_lookup = build_lookup("dim_location", "state_code", "state", "location_id")
    return staged_df.join(date_lookup, feed.date, "left").join(
        location_lookup, "state", "left"
    )


def with_source_id(df: DataFrame, feed: Feed, dimensions: Dimensions) -> DataFrame:
    """Add the feed's `source_id`. It is constant, so a scalar subquery is used instead of a join."""
    source_df = dimensions["dim_source"].filter(
        F.col("source_code") == feed.source_code
    )
    return df.withColumn("source_id", source_df.agg(F.min("source_id")).scalar())


def with_dimension_ids(
    staged_df: DataFrame, feed: Feed, dimensions: Dimensions
) -> DataFrame:
    """Add the three foreign keys that define the fact grain."""
    return with_source_id(
        with_date_and_location_ids(staged_df, feed, dimensions), feed, dimensions
    )


def report_id(staged_df: DataFrame) -> Column:
    """Return the source report's `row_id`, or null for rows staged from a curated table."""
    return (F.col("row_id") if "row_id" in staged_df.columns else F.lit(None)).cast(
        "bigint"
    )


def build_facts(staged_df: DataFrame, feed: Feed, dimensions: Dimensions) -> DataFrame:
    """Build one fact per staged row, with its report's `row_id` and an ID assigned without a shuffle.

    Sorting within partitions keeps the IDs deterministic across task retries.
    """
    return (
        with_dimension_ids(staged_df, feed, dimensions)
        .sortWithinPartitions("date_id", "location_id")
        .withColumn(feed.fact_id, sparse_id())
        .select(*TABLE_SCHEMAS[feed.fact_table], report_id(staged_df).alias("row_id"))
    )


def join_dimensions(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Inner join facts to all three dimensions, dropping facts with unresolved foreign keys."""
    return (
        facts.join(dimensions["dim_source"], "source_id")
        .join(dimensions["dim_date"], "date_id")
        .join(dimensions["dim_location"], "location_id")
    )


def with_natural_keys(
    facts: DataFrame, feed: Feed, dimensions: Dimensions
) -> DataFrame:
    """Prepend the state and date to facts from the feed's source, dropping orphaned facts."""
    return (
        join_dimensions(facts, dimensions)
        .filter(F.col("source_code") == feed.source_code)
        .withColumnsRenamed({"state_code": "state", "full_date": feed.date})
        .select(*feed.grain, *facts.columns)
    )


def current_facts(facts: DataFrame, feed: Feed, dimensions: Dimensions) -> DataFrame:
    """Deduplicate the output of `with_natural_keys`, keeping the highest fact ID per natural key."""
    return keep_latest(
        with_natural_keys(facts, feed, dimensions), feed.grain, [feed.fact_id]
    )
