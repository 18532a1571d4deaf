"""Partition the pairwise comparisons within arbitrarily large groups into bounded-size tiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.sources.scratch import materialize


def assign_tiles(
    members: DataFrame, group_cols: Sequence[str], key_col: str, tile_size: int
) -> DataFrame:
    """Assign members to tiles so each (probe, member) pair of a group is in exactly one tile.

    `members` must have a boolean `probe` column, and `key_col` identifies a member within its
    group. A group of up to `tile_size` members is a single tile. A larger group becomes a grid
    whose rows are hash buckets of about `tile_size` probes and whose columns are hash buckets of
    about `tile_size` members. No pair is dropped, and a skewed group is spread across tasks.

    The result is partitioned and sorted by `group_cols` and `tile`. `in_row` and `in_column` flag
    whether a member belongs to the tile's row bucket, its column bucket, or both.
    """
    grid_sizes = members.groupBy(*group_cols).agg(
        F.ceil(F.count_if("probe") / tile_size).alias("rows"),
        F.ceil(F.count("*") / tile_size).alias("columns"),
    )
    large_groups = materialize(grid_sizes.filter(F.col("columns") > 1), "grids")
    with_grid = members.join(large_groups, list(group_cols), "left").fillna(
        1, ["rows", "columns"]
    )

    num_rows = F.col("rows")
    num_columns = F.col("columns")
    tile = F.col("tile")
    row_start = F.pmod(F.xxhash64(key_col), num_rows) * num_columns
    row_end = row_start + num_columns - 1
    column_idx = F.pmod(F.xxhash64(key_col), num_columns)
    column_tiles = F.sequence(column_idx, num_rows * num_columns - 1, num_columns)
    probe_tiles = F.when(
        F.col("probe") & (num_columns > 1),
        F.array_union(column_tiles, F.sequence(row_start, row_end)),
    )
    return (
        with_grid.filter(num_rows > 0)
        .withColumn("tile", F.explode(probe_tiles.otherwise(column_tiles)))
        .withColumn("in_row", F.col("probe") & tile.between(row_start, row_end))
        .withColumn("in_column", tile % num_columns == column_idx)
        .drop("rows", "columns")
        .repartition(*group_cols, "tile")
        .sortWithinPartitions(*group_cols, "tile")
    )
