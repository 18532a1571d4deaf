"""Projections, filters and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.errors import MissingInputError
from epimart.schemas import ColumnTypes, to_ddl


def all_of(conditions: Iterable[Column]) -> Column:
    """The conjunction of one or more conditions."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """The disjunction of one or more conditions."""
    return reduce(or_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Whether none of the named columns is null."""
    return all_of(F.isnotnull(name) for name in names)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name; a column that one of them lacks is null in its rows."""
    return reduce(
        lambda top, bottom: top.unionByName(bottom, allowMissingColumns=True), tables
    )


def missing_columns(table: DataFrame, names: Iterable[str]) -> list[str]:
    """Those of `names` that the table lacks."""
    present = set(table.columns)
    return [name for name in names if name not in present]


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise `MissingInputError` unless the table has all the named columns."""
    if absent := missing_columns(table, names):
        raise MissingInputError(f"required columns are absent: {', '.join(absent)}")


def with_optional_columns(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add those of `names` that the table lacks, as text columns that are all null."""
    absent = missing_columns(table, names)
    if not absent:
        return table
    return table.withColumns(dict.fromkeys(absent, F.lit(None).cast("string")))


def filter_without_pushdown(table: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows that meet a condition on columns that were just parsed from text.

    A `where` would be pushed below the parsing and repeat it once for every mention of the
    parsed value. Exploding a one-element array filters just as well and stays in place.
    """
    keep = F.when(condition, F.array(F.lit(True)))
    return table.select("*", F.explode(keep).alias("_keep")).drop("_keep")


def drop_null_keys(table: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop the rows in which a key that was just parsed from text came out null."""
    return filter_without_pushdown(table, all_not_null(keys))


def repartition_evenly(table: DataFrame, unique_key: str) -> DataFrame:
    """Deal rows that each take much work out evenly among the tasks.

    Parquet is split no finer than its row groups, and one row group can hold a whole run of
    response bodies. Moving a body costs a small fraction of parsing it.
    """
    return table.repartition(unique_key)


def create_literal_df(
    spark: SparkSession, columns: ColumnTypes, rows: Sequence[Sequence]
) -> DataFrame:
    """A handful of constant rows as a table, built without starting Python workers."""
    if not rows:
        return spark.createDataFrame([], to_ddl(columns))

    def record(row: Sequence) -> Column:
        return F.struct(
            *(
                F.lit(value).cast(columns[name]).alias(name)
                for name, value in zip(columns, row)
            )
        )

    return spark.range(1, numPartitions=1).select(F.inline(F.array(*map(record, rows))))
