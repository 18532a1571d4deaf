"""Top-k and ranking operators that avoid sorting a whole group in one task."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Value bands per unit of log(1 + |value|); neighbouring bands are about 0.4% apart.
_BANDS_PER_UNIT = 256

# `get_latest_n_rows` groups ids into blocks by dropping this many low-order bits.
_BLOCK_BITS = 16


def top_k(
    df: DataFrame, k: int, *order_cols: Column | str, place: str = "place"
) -> DataFrame:
    """Return the first `k` rows by `order_cols`, with a 1-based row number as the first column."""
    top_df = df.orderBy(*order_cols).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias(place), "*"
    )


def get_latest_n_rows(
    read_since: Callable[[date], DataFrame], n: int, date_col: str, id_col: str
) -> DataFrame:
    """Return the `n` rows with the latest non-null `date_col`, breaking ties by lowest unique id.

    `read_since` returns the source DataFrame and may prune rows before the given date.

    A plain sort and limit sends `n` rows from every input partition to one task, which is too
    expensive when `n` is in the thousands. Counting rows by date and id block first locates the
    cutoff, so that at most `n` rows plus one block reach the final sort.
    """
    block = F.shiftright(id_col, _BLOCK_BITS)
    sort_order = (F.desc(date_col), "block")
    top_blocks_df = (
        read_since(date.min)
        .groupBy(date_col, block.alias("block"))
        .agg(F.count(date_col).alias("size"))
        .filter("size > 0")
        .orderBy(*sort_order)
        .limit(n)
        .withColumn(
            "before", F.sum("size").over(Window.orderBy(*sort_order)) - F.col("size")
        )
        .filter(F.col("before") < n)
    )
    cutoff = top_blocks_df.agg(F.max_by(F.struct(date_col, "block"), "before")).first()[
        0
    ]
    cutoff_date, cutoff_block = cutoff or (date.max, 0)
    within_cutoff = (F.col(date_col) > cutoff_date) | (
        (F.col(date_col) == cutoff_date) & (block <= cutoff_block)
    )
    return (
        read_since(cutoff_date)
        .filter(within_cutoff)
        .orderBy(F.desc(date_col), id_col)
        .limit(n)
    )


def rank_descending(
    df: DataFrame, group_col: str, id_col: str, value_col: str, num_salts: int = 64
) -> DataFrame:
    """Add each row's descending `rank` by finite `value_col` within its group, and `group_size`.

    Ties share a rank and leave a gap, as with SQL's RANK. Unlike a window over the group, this
    distributes a group of any size: rows are counted per value, values are bucketed into narrow
    bands that are ranked independently, and only the band totals are combined in one task. Salting
    by `id_col` prevents skew when many rows share a value.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(num_salts)))
    band = F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_UNIT)
    counts_df = (
        salted_df.groupBy(group_col, value_col, "_salt")
        .count()
        .withColumn("_band", band)
    )

    group_window = Window.partitionBy(group_col)
    running_band_count = F.sum("count").over(group_window.orderBy(F.desc("_band")))
    bands_df = (
        counts_df.groupBy(group_col, "_band")
        .agg(F.sum("count").alias("count"))
        .select(
            group_col,
            "_band",
            (running_band_count - F.col("count")).alias("_above_band"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )

    band_window = Window.partitionBy(group_col, "_band")
    running_value_count = F.sum("count").over(band_window.orderBy(value_col))
    ranks_df = (
        counts_df.withColumn(
            "_above_in_band", F.sum("count").over(band_window) - running_value_count
        )
        .join(bands_df, [group_col, "_band"])
        .withColumn("rank", F.expr("_above_band + _above_in_band + 1"))
    )
    return salted_df.join(ranks_df, [group_col, value_col, "_salt"]).select(
        *df.columns, "rank", "group_size"
    )
