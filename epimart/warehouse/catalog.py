"""Manage the warehouse's namespaces, tables and views in the Spark catalog.

Tables are external Parquet tables under one root directory. New data is written alongside the
current data as pending writes, then committed by writing a single manifest of table locations.
This makes multi-table commits atomic and lets a session without a persistent metastore
re-register the tables.

Fact tables are partitioned by month or day. Date filters on a view prune partitions, and a pending
write can replace some partitions while reusing the files of the rest.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.errors import JobError
from epimart.feeds import FEEDS, Feed
from epimart.lake import Lake
from epimart.schemas import DIMENSIONS, FACTS, TABLE_SCHEMAS, to_ddl
from epimart.session import map_concurrently
from epimart.sources.files import HadoopFolder, to_sql_path_literal
from epimart.sources.partitioned import (
    PARTITION_COLUMN,
    WrittenFolderTracker,
    sync_catalog_partitions,
    write_partitions,
)
from epimart.sources.tables import table_path
from epimart.sources.versions import VersionedDataset, append_parquet

FACT_PERIOD_SETTING = "spark.epimart.factPeriod"

# Fact partition expression for each granularity. Externally written facts may have a null date.
PERIOD_PARTITION_EXPRS = {"month": "nvl(date_id div 100, 0)", "day": "nvl(date_id, 0)"}

_NAMESPACE_BY_TABLE = {
    **{feed.staging_table: "staging" for feed in FEEDS},
    **dict.fromkeys(DIMENSIONS, "dimensions"),
    **dict.fromkeys(FACTS, "facts"),
    **{feed.dataset: "analytics" for feed in FEEDS},
}
_TABLE_NAMES = tuple(name for name in _NAMESPACE_BY_TABLE if name in TABLE_SCHEMAS)

_VIEW_SQL_TEMPLATE = """
CREATE OR REPLACE VIEW {view} AS
SELECT full_date AS {date}, {week} state_code AS state, {measures}, source_name
FROM {facts}
JOIN {dates}
JOIN {dim_source} USING (source_id)
JOIN {dim_location} USING (location_id)
"""


@dataclass(frozen=True)
class PendingWrite:
    """Table data that has been written and can be validated, but is not yet visible to readers.

    `entry` is the manifest entry to commit for the table, and `rows` holds the written data.
    """

    table: str
    entry: dict
    rows: DataFrame


class Warehouse:
    """The star schema stored in a lake.

    `prefix` is prepended to the four namespace names so that several warehouses can share a catalog.
    `source_paths` maps table names to existing data to read in place; those files are never modified.
    """

    def __init__(
        self,
        lake: Lake,
        prefix: str = "",
        source_paths: Mapping[str, str] | None = None,
    ):
        self.spark = lake.spark
        self.folder = HadoopFolder(lake.spark, lake / "warehouse")
        self._prefix = prefix
        self._borrowed = source_paths or {}
        self._notes = VersionedDataset(lake.spark, self.folder / "contents")
        self._own_folders = {
            table: WrittenFolderTracker(self.folder) for table in FACTS
        }
        self._registered: dict[str, dict] = {}

    @classmethod
    def trial(
        cls, lake: Lake, source_paths: Mapping[str, str] | None = None
    ) -> "Warehouse":
        """Create a temporary warehouse with a unique namespace prefix."""
        return cls(lake, f"trial_{uuid.uuid4().hex[:12]}_", source_paths)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Open the warehouse stored in a data directory and create its views."""
        source_paths = {
            name: table_path(data_dir, name) for name in (*DIMENSIONS, *FACTS)
        }
        return cls.trial(Lake.trial(spark, "views"), source_paths).open()

    @classmethod
    def copy_of(cls, lake: Lake, data_dir: str, tables: Collection[str]) -> "Warehouse":
        """Create a temporary warehouse seeded with copy-on-write tables from a data directory."""
        warehouse = cls.trial(
            lake, {name: table_path(data_dir, name) for name in tables}
        )
        warehouse.create_tables()
        return warehouse

    def name(self, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"`{self._prefix}{_NAMESPACE_BY_TABLE[table]}`.{table}"

    def table(self, table: str) -> DataFrame:
        """Read the current version of a table."""
        return self.spark.table(self.name(table)).drop(PARTITION_COLUMN)

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the three dimension tables, keyed by name."""
        return {name: self.table(name) for name in DIMENSIONS}

    def view(self, feed: Feed) -> DataFrame:
        """Read the feed's analytics view: its facts with natural keys and the source name."""
        return self.table(feed.dataset)

    def entry(self, table: str) -> dict:
        """Return a table's manifest entry, or an empty dict if this warehouse has never written it."""
        return self._entries().get(table, {})

    def facts_in(
        self, table: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given fact partitions (default: all), with the source report's `row_id`, if any."""
        entry = self.entry(table)
        paths = [
            path
            for p, path in self._paths(entry).items()
            if partitions is None or p in partitions
        ]
        reader = self.spark.read.schema(
            to_ddl({**TABLE_SCHEMAS[table], "row_id": "bigint"})
        )
        return (
            reader.parquet(*paths)
            if entry
            else reader.parquet(self._location(table, entry))
        )

    def open(self) -> "Warehouse":
        """Register the tables for querying, and create the views if their namespace is new."""
        namespace_exists = self.spark.catalog.databaseExists(
            f"`{self._prefix}analytics`"
        )
        self.create_tables()
        if not namespace_exists:
            self.create_views()
        return self

    def create_tables(self) -> None:
        """Create missing namespaces and tables, and point every table at its current files."""
        if not self._registered:
            map_concurrently(
                self.spark, set(_NAMESPACE_BY_TABLE.values()), self._create_namespace
            )
        self._register_all(self._entries())

    def create_views(self) -> None:
        """Create or replace both analytics views."""
        map_concurrently(self.spark, FEEDS, self._create_view)

    def append(self, dimension: str, new_members: DataFrame) -> None:
        """Append rows to a dimension, making them visible immediately."""
        if entry := self.entry(dimension):
            append_parquet(
                _cast_to_schema(new_members, dimension),
                self._location(dimension, entry),
            )
            self.spark.catalog.refreshTable(self.name(dimension))
        else:
            raise JobError(f"{dimension} has not been written yet; draft it instead")

    def draft(self, table: str, df: DataFrame) -> PendingWrite:
        """Write a new version of a staging table or dimension without publishing it.

        Columns outside the table schema are kept in `PendingWrite.rows` but not exposed by the table.
        """
        folder = self._next_folder(table)
        df = _cast_to_schema(df, table)
        df.write.parquet(self.folder / folder)
        return PendingWrite(table, {"folder": folder}, self._read_like(df, folder))

    def draft_where(
        self, table: str, df: DataFrame, condition: Column
    ) -> tuple[PendingWrite, DataFrame]:
        """Split `df` in one pass into a pending write of matching rows and a DataFrame of the rest."""
        folder = self._next_folder(table)
        df = _cast_to_schema(df, table)
        df.withColumn("kept", condition).write.partitionBy("kept").parquet(
            self.folder / folder
        )
        accepted_folder = f"{folder}/kept=true"
        rejected_folder = f"{folder}/kept=false"
        self.folder.make(accepted_folder)
        self.folder.make(rejected_folder)
        pending_write = PendingWrite(
            table, {"folder": accepted_folder}, self._read_like(df, accepted_folder)
        )
        return pending_write, self._read_like(df, rejected_folder)

    def draft_facts(
        self, table: str, df: DataFrame, granularity: str | None = None
    ) -> PendingWrite:
        """Write a full, unpublished fact table, partitioned by `granularity` or `FACT_PERIOD_SETTING`."""
        default_granularity = self.entry(table).get("period", "month")
        granularity = granularity or self.spark.conf.get(
            FACT_PERIOD_SETTING, default_granularity
        )
        if granularity not in PERIOD_PARTITION_EXPRS:
            raise JobError(
                f"{FACT_PERIOD_SETTING} must be one of {', '.join(PERIOD_PARTITION_EXPRS)}"
            )
        return self._draft_partitions(
            table, df, {"period": granularity, "partitions": {}}
        )

    def draft_periods(
        self, table: str, df: DataFrame, partitions: Collection[int]
    ) -> PendingWrite:
        """Write unpublished replacements for the given fact partitions, reusing all other files."""
        entry = self.entry(table)
        unchanged = {
            p: folder
            for p, folder in entry["partitions"].items()
            if int(p) not in partitions
        }
        return self._draft_partitions(
            table, df, {"period": entry["period"], "partitions": unchanged}
        )

    def publish(self, *pending_writes: PendingWrite) -> None:
        """Commit pending writes atomically, so an interrupted job publishes all of them or none."""
        entries = self._entries() | {
            write.table: write.entry for write in pending_writes
        }
        with self._notes.new() as version:
            version.note.update(entries)
        self._register_all(entries)
        for write in pending_writes:
            if write.table in FACTS:
                self._own_folders[write.table].keep_only(
                    write.entry["partitions"].values()
                )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a staging table or dimension and return its new contents."""
        self.publish(self.draft(table, df))
        return self.table(table)

    def _entries(self) -> dict[str, dict]:
        current_version = self._notes.current()
        return current_version.note if current_version else {}

    def _next_folder(self, table: str) -> str:
        return f"{_NAMESPACE_BY_TABLE[table]}/{table}/{uuid.uuid4().hex[:12]}"

    def _read_like(self, df: DataFrame, *folders: str) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(
            *(self.folder / f for f in folders)
        )

    def _draft_partitions(self, table: str, df: DataFrame, entry: dict) -> PendingWrite:
        df = _cast_to_schema(df, table)
        partitioned_df = df.withColumn(
            PARTITION_COLUMN, F.expr(PERIOD_PARTITION_EXPRS[entry["period"]])
        )
        written_folders = write_partitions(
            partitioned_df, self.folder, self._next_folder(table), ["date_id"]
        )
        self._own_folders[table].add(written_folders.values())
        entry["partitions"].update(
            (str(p), folder) for p, folder in written_folders.items()
        )
        return PendingWrite(
            table, entry, self._read_like(df, *written_folders.values())
        )

    def _paths(self, entry: dict) -> dict[int, str]:
        return {
            int(p): self.folder / folder
            for p, folder in entry.get("partitions", {}).items()
        }

    def _location(self, table: str, entry: dict) -> str:
        if not entry and table in self._borrowed:
            return HadoopFolder(self.spark, self._borrowed[table]).path
        folder = entry.get("folder", f"{_NAMESPACE_BY_TABLE[table]}/{table}/empty")
        self.folder.make(folder)
        return self.folder / folder

    def _create_namespace(self, namespace: str) -> None:
        name = f"`{self._prefix}{namespace}`"
        location = self.folder / namespace
        if not self.spark.catalog.databaseExists(name):
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {to_sql_path_literal(location)}"
            )
        elif unquote(self.spark.catalog.getDatabase(name).locationUri) != unquote(
            location
        ):
            raise JobError(
                f"namespace {name} belongs to another warehouse; choose a prefix"
            )

    def _register_all(self, entries: Mapping[str, dict]) -> None:
        """Sync the catalog with the manifest, registering dimensions before the facts that use them."""
        previous_entries = dict(self._registered)
        stale_tables = [
            table
            for table in _TABLE_NAMES
            if previous_entries.get(table) != entries.get(table, {})
        ]
        for tables in (set(stale_tables) - set(FACTS), set(stale_tables) & set(FACTS)):
            map_concurrently(
                self.spark,
                tables,
                lambda name: self._register(name, entries.get(name, {})),
            )
        for feed in FEEDS:
            old_granularity, new_granularity = (
                manifest.get(feed.fact_table, {}).get("period")
                for manifest in (previous_entries, entries)
            )
            if old_granularity != new_granularity and self.spark.catalog.tableExists(
                self.name(feed.dataset)
            ):
                self._create_view(feed)

    def _register(self, table: str, entry: dict) -> None:
        spark, name = self.spark, self.name(table)
        location = to_sql_path_literal(self._location(table, entry))
        is_partitioned = "period" in entry
        table_exists = table in self._registered or spark.catalog.tableExists(name)
        if (
            table_exists
            and is_partitioned
            and PARTITION_COLUMN not in spark.table(name).columns
        ):
            spark.sql(f"DROP TABLE {name}")
            table_exists = False
        if not table_exists:
            partition_clause = (
                f"PARTITIONED BY ({PARTITION_COLUMN} bigint)" if is_partitioned else ""
            )
            schema_ddl = to_ddl(TABLE_SCHEMAS[table])
            spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet {partition_clause} LOCATION {location}"
            )
        elif not is_partitioned:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        if is_partitioned:
            partitions_known = table in self._registered or not table_exists
            previous_paths = (
                self._paths(self._registered.get(table, {}))
                if partitions_known
                else None
            )
            sync_catalog_partitions(spark, name, self._paths(entry), previous_paths)
        self._registered[table] = entry

    def _create_view(self, feed: Feed) -> None:
        date_relation = self.name("dim_date")
        join_keys = "date_id"
        if granularity := self._registered[feed.fact_table].get("period"):
            # Add the partition column to the join keys so that date filters prune fact partitions.
            date_relation = f"(SELECT *, {PERIOD_PARTITION_EXPRS[granularity]} AS {PARTITION_COLUMN} FROM {date_relation})"
            join_keys = f"{PARTITION_COLUMN}, {join_keys}"
        statement = _VIEW_SQL_TEMPLATE.format(
            view=self.name(feed.dataset),
            facts=self.name(feed.fact_table),
            dates=f"{date_relation} USING ({join_keys})",
            date=feed.date,
            week="epiweek," if "epiweek" in feed.columns else "",
            measures=", ".join(feed.fact_measures),
            **{dimension: self.name(dimension) for dimension in DIMENSIONS},
        )
        self.spark.sql(statement)


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    schema = TABLE_SCHEMAS[table]
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return df.selectExpr(
        *cast_exprs, *(f"`{name}`" for name in df.columns if name not in schema)
    )
