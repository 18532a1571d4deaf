"""The hospital history table: one row for each state and date seen in any snapshot.

Extracts contain only the latest rows up to a limit, so older dates age out of the curated table.
The history table retains them, with values from the latest snapshot that contained them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.curation.clean import curate
from epimart.feeds import HOSPITAL
from epimart.ingest.snapshots import list_csv_snapshots
from epimart.lake import Lake
from epimart.sources.partitioned import PartitionedTable, period_partition_expr

HISTORY_COLUMNS = {**HOSPITAL.columns, "snapshot_id": "bigint", "snapshots": "bigint"}


def history_table(lake: Lake) -> PartitionedTable:
    """Return the partitioned hospital history table."""
    partition_expr = period_partition_expr(lake.spark, HOSPITAL.date)
    path = lake / f"history/{HOSPITAL.dataset}"
    return PartitionedTable(lake.spark, path, HISTORY_COLUMNS, partition_expr)


def merge_snapshots(raw: DataFrame, listing: DataFrame, lake: Lake) -> list[int]:
    """Upsert the listed snapshots not yet merged into the history table, and return their IDs.

    Only their rows are read, and only the affected partitions are rewritten. The IDs are committed
    together with the rows, so merging is idempotent and order-independent.
    """
    history = history_table(lake)
    merged_ids = history.progress().get("snapshot_ids", [])
    snapshots = list_csv_snapshots(listing, HOSPITAL).select("snapshot_id", "recency")
    unmerged = snapshots.select("snapshot_id").filter(
        ~F.col("snapshot_id").isin(merged_ids)
    )
    pending_ids = sorted(row.snapshot_id for row in unmerged.collect())
    if not pending_ids:
        return []

    def merge_latest_records(df: DataFrame) -> DataFrame:
        # Treat snapshots that are no longer in the listing as older than all listed snapshots.
        recency_rank = F.coalesce("recency", F.lit(2**31 - 1))
        latest_values = [
            F.min_by(name, recency_rank).alias(name)
            for name in (*HOSPITAL.measures, "snapshot_id")
        ]
        return (
            df.join(snapshots, "snapshot_id", "left")
            .groupBy(*HOSPITAL.grain)
            .agg(*latest_values, F.sum("snapshots").alias("snapshots"))
        )

    updates = curate(
        raw.filter(F.col("snapshot_id").isin(pending_ids)),
        HOSPITAL,
        within=["snapshot_id"],
    )
    history.merge(
        updates.withColumn("snapshots", F.lit(1).cast("bigint")),
        merge_latest_records,
        progress={"snapshot_ids": merged_ids + pending_ids},
    )
    return pending_ids
