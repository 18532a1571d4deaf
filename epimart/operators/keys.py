"""Surrogate key generation for new rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_new_keys(
    candidates_df: DataFrame, existing_df: DataFrame, natural_key: str
) -> DataFrame:
    """Return the candidate rows whose natural key is not in `existing_df`."""
    return candidates_df.join(existing_df.select(natural_key), natural_key, "left_anti")


def max_id_subquery(existing_df: DataFrame, id_col: str) -> Column:
    """Return a scalar subquery for the maximum existing id, or 0 if there is none."""
    return existing_df.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()


def sparse_id() -> Column:
    """Generate a unique positive id per row without a shuffle, leaving gaps between partitions."""
    return F.monotonically_increasing_id() + 1


def assign_surrogate_keys(
    df: DataFrame,
    existing_df: DataFrame,
    id_col: str,
    key_cols: Sequence[str],
    lanes: int | None = None,
) -> DataFrame:
    """Assign each row a unique id greater than every id in `existing_df`.

    `df` must be unique on `key_cols`. A global sequence would send all rows through one task, so
    rows are hashed into `lanes` buckets, by default one per shuffle partition, with interleaved ids:
    bucket `i` of `n` gets offsets `i`, `i + n`, `i + 2n` and so on. Ids are nearly contiguous and
    deterministic across task retries.
    """
    lanes = lanes or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*key_cols), F.lit(lanes)))
        .withColumn("_offset", row_index * lanes + F.col("_lane") + 1)
        .withColumn(id_col, max_id_subquery(existing_df, id_col) + F.col("_offset"))
        .drop("_lane", "_offset")
    )
