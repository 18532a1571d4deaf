"""Per-group aggregates and grand totals, computed in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.operators.rows import create_literal_df, union_all


def aggregate_with_total(
    df: DataFrame, group_col: str, scope: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by the non-null `group_col`, labelled `scope`, with a grand total labelled 'all'.

    The aggregates must ignore nulls: a rollup of an empty DataFrame returns no rows, so an all-null
    row is added to guarantee a grand total row.
    """
    null_row_df = create_literal_df(
        df.sparkSession, {group_col: dict(df.dtypes)[group_col]}, [(None,)]
    )
    scope_label = F.when(F.grouping(group_col) == 1, "all").otherwise(scope)
    rollup_df = (
        union_all([df, null_row_df])
        .rollup(group_col)
        .agg(scope_label.alias("scope"), *aggregates)
    )
    other_cols = [name for name in rollup_df.columns if name != "scope"]
    return rollup_df.filter((F.col("scope") == "all") | F.isnotnull(group_col)).select(
        "scope", *other_cols
    )


def max_with_earliest_day(value_col: str, date_col: str) -> tuple[Column, Column]:
    """Return aggregates for the maximum non-null `value_col` and the earliest date it occurs on."""
    sort_key = F.when(F.isnotnull(value_col), F.struct(-F.col(value_col), date_col))
    return F.max(value_col), F.min(sort_key)[date_col]
