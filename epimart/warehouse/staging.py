"""Filter and deduplicate typed rows for loading into the warehouse.

The input is either typed reports, where the highest `row_id` marks the latest row for a key, or a
curated table, which has no duplicate keys and no `row_id`.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.errors import MissingInputError
from epimart.feeds import Feed
from epimart.operators.latest import keep_latest_with_count, keep_latest
from epimart.operators.rows import all_not_null
from epimart.schemas import MAX_STATE_LENGTH, TABLE_SCHEMAS
from epimart.sources.versions import replace_parquet
from epimart.warehouse.catalog import PendingWrite, Warehouse

log = logging.getLogger(__name__)


def has_storable_keys(feed: Feed) -> Column:
    """Check that a row has a date and a state that fits the location dimension; never null."""
    return all_not_null(feed.grain) & (F.length("state") <= MAX_STATE_LENGTH)


def build_staging_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest row per valid state and date, with the staging columns and any `row_id`."""
    columns = TABLE_SCHEMAS[feed.staging_table]
    valid_df = df.filter(has_storable_keys(feed))
    if "row_id" not in df.columns:
        return valid_df.select(*columns)
    return keep_latest(valid_df.select(*columns, "row_id"), feed.grain, ["row_id"])


def draft_staging(
    warehouse: Warehouse, df: DataFrame, feed: Feed
) -> tuple[PendingWrite, DataFrame]:
    """Return the pending staging write and the rejected rows, unchanged and with their `reason`.

    Reports are deduplicated once, and only duplicated keys are joined back to find superseded rows.
    """
    table = feed.staging_table
    is_valid = has_storable_keys(feed)
    if "row_id" in df.columns:
        valid_df = df.filter(is_valid).select(*TABLE_SCHEMAS[table], "row_id")
        pending_write = warehouse.draft(
            table, keep_latest_with_count(valid_df, feed.grain, "row_id")
        )
        latest_ids_df = pending_write.rows.filter("copies > 1").select(
            *feed.grain, F.col("row_id").alias("best")
        )
        superseded_df = (
            df.join(latest_ids_df, feed.grain)
            .filter("row_id < best")
            .select(*df.columns)
        )
        rejected_df = df.filter(~is_valid).unionByName(superseded_df)
    else:
        original_row = F.when(~is_valid, F.struct("*")).alias("whole")
        pending_write, invalid_df = warehouse.draft_where(
            table, df.select(*TABLE_SCHEMAS[table], original_row), is_valid
        )
        rejected_df = invalid_df.select("whole.*")
    reason = (
        F.when(F.isnull(feed.date), "null_date")
        .when(F.isnull("state"), "null_state")
        .when(~is_valid, "state_too_long")
        .otherwise("superseded")
    )
    return pending_write, rejected_df.withColumn("reason", reason)


def require_rows(df: DataFrame, feed: Feed) -> None:
    """Raise `MissingInputError` if nothing would be staged, since a load would empty the facts."""
    if df.filter(has_storable_keys(feed)).isEmpty():
        raise MissingInputError(f"{feed.dataset} has no row to load")


def replace_staging(warehouse: Warehouse, df: DataFrame, feed: Feed) -> DataFrame:
    """Overwrite the feed's staging table, and return its new rows."""
    return warehouse.replace(feed.staging_table, build_staging_rows(df, feed))


def quarantine_rows(
    warehouse: Warehouse, rejected_df: DataFrame, name: str
) -> DataFrame:
    """Write rejected rows to `set_aside/<name>`, and read them back."""
    path = warehouse.folder / f"set_aside/{name}"
    log.info("rows that are left out go to %s", path)
    return replace_parquet(rejected_df, path)
