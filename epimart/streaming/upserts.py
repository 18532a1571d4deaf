"""Streaming upserts into the curated tables and the hospital fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.curation.clean import clean
from epimart.feeds import FLU, HOSPITAL, Feed
from epimart.functions.dates import WeekCalendar
from epimart.ingest import landing, verdicts
from epimart.lake import Lake
from epimart.operators.rows import filter_without_pushdown
from epimart.session import run_concurrently
from epimart.sources.partitioned import period_partition_expr
from epimart.sources.scratch import materialized
from epimart.streaming.runner import StreamJob
from epimart.warehouse.catalog import Warehouse
from epimart.warehouse.facts import with_natural_keys
from epimart.warehouse.merge import upsert_newer
from epimart.warehouse.staging import has_storable_keys, build_staging_rows


class CuratedUpsert(StreamJob):
    """Upsert rows from landed responses into a curated table and quarantine rejected responses.

    Each row is stored with its landing order, so a late-arriving older response cannot overwrite
    newer data.
    """

    feed: Feed

    def __init__(self, lake: Lake, calendar: WeekCalendar = WeekCalendar.ISO):
        super().__init__(lake)
        self.calendar = calendar
        feed = self.feed
        curated_schema = {**feed.columns, **landing.landing_order_columns(feed)}
        self.curated = self.stored_table(
            "curated", curated_schema, period_partition_expr(self.spark, feed.date)
        )
        quarantine_schema = {
            **landing.validated_response_columns(feed),
            "batch_id": "bigint",
        }
        self.quarantine = self.stored_table("quarantine", quarantine_schema, "batch_id")

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        feed = self.feed

        def upsert_curated() -> None:
            cleaned_df = clean(
                landing.extract_raw_rows(batch_df, feed),
                feed,
                feed.landing_order,
                self.calendar,
            )
            self.curated.upsert(cleaned_df, feed.grain, feed.landing_order)

        def quarantine_rejected() -> None:
            rejected_df = filter_without_pushdown(
                landing.validate_responses(batch_df, feed),
                F.col("verdict") != verdicts.OK,
            )
            quarantine_df = rejected_df.withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            self.quarantine.replace(quarantine_df, [batch_id])

        run_concurrently(self.spark, upsert_curated, quarantine_rejected)

    def result(self) -> DataFrame:
        return self.curated.read().select(*self.feed.columns)


class FluPayloadUpsert(CuratedUpsert):
    """Upsert JSON responses into the curated weekly flu table."""

    name = "flu_weekly"
    inputs = (FLU.landed_table,)
    feed = FLU


class HospitalDownloadUpsert(CuratedUpsert):
    """Upsert CSV downloads into the curated hospital table."""

    name = "hospital_daily"
    inputs = (HOSPITAL.landed_table,)
    feed = HOSPITAL


class WarehouseLoad(StreamJob):
    """Insert new dimension members from hospital reports, then upsert the hospital facts.

    Dimensions are written first, so the analytics view never sees an unresolved foreign key.
    """

    name = "hospital_facts"
    inputs = (HOSPITAL.report_table,)

    def __init__(self, lake: Lake, warehouse: Warehouse):
        super().__init__(lake)
        self.warehouse = warehouse
        warehouse.create_tables()
        warehouse.create_views()

    def prepare(self, reports: DataFrame) -> DataFrame:
        valid_reports = reports.filter(has_storable_keys(HOSPITAL))
        return valid_reports.select(*HOSPITAL.grain, *HOSPITAL.fact_measures, "row_id")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(build_staging_rows(batch_df, HOSPITAL)) as staged_df:
            upsert_newer(self.warehouse, staged_df, HOSPITAL)

    def result(self) -> DataFrame:
        facts = self.warehouse.table(HOSPITAL.fact_table)
        dimensions = self.warehouse.dimensions()
        return with_natural_keys(facts, HOSPITAL, dimensions).drop(
            "source_id", HOSPITAL.fact_id
        )
