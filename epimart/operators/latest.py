"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire latest row, including its null values.

    `order_cols` must be non-null, and rows of a key that tie on them must be exact duplicates.
    Null keys are grouped like any other key.

    Both plans reduce each key to one row per input partition before the shuffle, so a heavily
    duplicated key does not cause shuffle skew. A single order column allows a hash aggregate;
    several require a sort, which Spark runs as a partial window group limit.
    """
    if len(order_cols) == 1:
        latest_df = keep_latest_with_count(df, key_cols, order_cols[0])
    else:
        recency_window = Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
        latest_df = df.withColumn("_place", F.row_number().over(recency_window)).filter(
            "_place = 1"
        )
    return latest_df.select(*df.columns)


def keep_latest_with_count(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the latest row per key by `order_col`, with the key's row count as `copies`."""
    latest_values = (
        F.max_by(name, order_col).alias(name)
        for name in df.columns
        if name not in key_cols
    )
    return df.groupBy(*key_cols).agg(*latest_values, F.count("*").alias("copies"))
