"""CLI command handlers. Each command prints its results and raises an exception on failure."""

from argparse import Namespace
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.curation import export, history
from epimart.curation.audit import audit_snapshots
from epimart.curation.inputs import read_latest_snapshot
from epimart.curation.recovery import recover_dates
from epimart.errors import JobError, MissingInputError
from epimart.feeds import FEEDS, FLU, HOSPITAL, Feed
from epimart.functions.dates import WeekCalendar
from epimart.ingest import landing
from epimart.ingest.extracts import Selection
from epimart.lake import Lake
from epimart.named_queries import named_queries
from epimart.operators.rows import union_all
from epimart.plans.backfill import BackfillPipeline
from epimart.plans.daily import DailyRefreshRunner
from epimart.plans.refresh import RefreshPipeline, get_latest_run_date
from epimart.quality.profiles import profile_dataset
from epimart.quality.queries import validate_curated
from epimart.quality.reports import raise_on_violations
from epimart.quality.smoke import smoke_test_views
from epimart.quality.validation import validate_files
from epimart.schemas import DIMENSIONS, FACTS
from epimart.sources import landed_files, tables
from epimart.sources.archive import ROWS
from epimart.sources.database import Database
from epimart.sources.scratch import materialize
from epimart.streaming import monitors, upserts, weekly
from epimart.warehouse import repair
from epimart.warehouse.catalog import Warehouse
from epimart.warehouse.dimensions import repair_dim_date
from epimart.warehouse.load import load_extracts, count_table_rows
from epimart.warehouse.merge import merge_facts
from epimart.warehouse.publish import publish_staging
from epimart.warehouse.staging import require_rows

FEEDS_BY_CODE = {feed.code: feed for feed in FEEDS}
STREAMS = {
    job.name: job
    for job in (
        upserts.FluPayloadUpsert,
        upserts.HospitalDownloadUpsert,
        upserts.WarehouseLoad,
        weekly.WeeklyBedTotals,
        weekly.FluHospitalJoin,
        monitors.StrainAlerts,
        monitors.FeedHealth,
        monitors.SilentLocations,
    )
}

_RESPONSE_FILE_GLOBS = {FLU: "*.json", HOSPITAL: "*.csv"}


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Archive all landed responses, including rejected ones, and count rejections by reason."""
    lake = Lake(spark, options.lake)
    for feed in _get_selected_feeds(options):
        if options.files:
            responses = landed_files.read_response_files(
                spark,
                f"{options.files}/{feed.code}",
                _RESPONSE_FILE_GLOBS[feed],
                feed.response_id,
            )
        else:
            responses = tables.read_table(spark, options.data, feed.landed_table)
        if options.run_date:
            responses = landing.filter_by_run_date(responses, options.run_date)
        snapshots = landing.ingest(
            responses, feed, lake, landing.new_snapshot_timestamp()
        )
        rejected = landing.read_rejected_responses(lake, feed, snapshots)
        rejection_counts = rejected.groupBy("verdict").agg(
            F.count("*"), F.max("message")
        )
        rejection_counts.toDF("verdict", "responses", "one_message").show(
            truncate=False
        )
        if not any(lake.archive(feed).holds(snapshot, ROWS) for snapshot in snapshots):
            raise MissingInputError(f"no '{feed.code}' response is usable")


def curate(spark: SparkSession, options: Namespace) -> None:
    """Curate the latest raw snapshot and write the curated CSV and its preview."""
    lake = Lake(spark, options.lake)
    calendar = WeekCalendar[options.calendar]
    selection = _build_selection(options)
    for feed in _get_selected_feeds(options):
        if options.data:
            raw = read_latest_snapshot(spark, options.data, feed)
            print(
                export.curate_raw(
                    raw, feed, lake, calendar=calendar, selection=selection
                )
            )
        elif options.files:
            path = landed_files.find_latest_csv(spark, f"{options.files}/{feed.code}")
            raw = landed_files.read_raw_csv(spark, path, options.multi_line)
            print(
                export.curate_raw(
                    raw,
                    feed,
                    lake,
                    landed_files.LINE_ORDER_COLUMNS,
                    calendar,
                    selection,
                )
            )
        else:
            latest_snapshot = lake.archive(feed).newest()
            print(
                export.curate_archived(lake, feed, latest_snapshot, calendar, selection)
            )


def audit(spark: SparkSession, options: Namespace) -> None:
    """Quarantine raw rows with invalid keys and count curation outcomes per snapshot."""
    lake = Lake(spark, options.lake)
    for feed in _get_selected_feeds(options):
        raw = tables.read_with_inferred_schema(spark, options.data, feed.raw_table)
        audit_snapshots(raw, feed, lake).drop("snapshot_id").groupBy(
            "feed"
        ).sum().show()
    print("the counts of each snapshot are in", lake / "audits")


def recover(spark: SparkSession, options: Namespace) -> None:
    """Reprocess the hospital snapshots with additional date formats."""
    raw = tables.read_with_inferred_schema(spark, options.data, HOSPITAL.raw_table)
    dropped = recover_dates(raw, Lake(spark, options.lake), options.date_layouts)
    dropped.groupBy("outcome").count().show()


def merge_history(spark: SparkSession, options: Namespace) -> None:
    """Upsert new hospital snapshots into the history table."""
    raw = tables.read_with_inferred_schema(spark, options.data, HOSPITAL.raw_table)
    listing = tables.read_table(spark, options.data, "raw_snapshots")
    print(
        "merged snapshots:",
        history.merge_snapshots(raw, listing, Lake(spark, options.lake)),
    )


def use_samples(spark: SparkSession, options: Namespace) -> None:
    """Replace the curated datasets with the previews or the given CSV files, for demos."""
    export.load_samples(Lake(spark, options.lake), options.samples)


def validate(spark: SparkSession, options: Namespace) -> None:
    """Validate the curated CSVs or typed reports; list all violations, or a profile if none."""
    raise_on_violations(_build_validation_report(spark, options))
    datasets = _read_curated_tables(spark, options)
    union_all(profile_dataset(df, feed) for feed, df in datasets.items()).show()


def smoke_test(spark: SparkSession, options: Namespace) -> None:
    """Validate both datasets and optionally check that both analytics views are non-empty."""
    reports = [_build_validation_report(spark, options)]
    if options.warehouse:
        if options.data:
            warehouse = Warehouse.over(spark, options.data)
        else:
            warehouse = _open_warehouse(spark, options).open()
        view_report = materialize(smoke_test_views(warehouse), "view-sizes")
        view_report.show(truncate=False)
        reports.append(view_report)
    raise_on_violations(*reports)
    print("smoke test passed")


def load(spark: SparkSession, options: Namespace) -> None:
    """Load the curated CSVs or typed reports into the star schema."""
    warehouse = _open_warehouse(spark, options)
    extracts = _read_curated_tables(spark, options)
    if options.merge:
        for outcomes in merge_facts(warehouse, extracts).values():
            outcomes.groupBy("outcome").count().show()
        warehouse.create_views()
    else:
        if not options.allow_empty:
            for feed, df in extracts.items():
                require_rows(df, feed)
        for feed, rejected_count in load_extracts(warehouse, extracts).items():
            print(f"{feed.dataset}: {rejected_count} rows set aside")
    _show_row_counts(warehouse)


def repair_facts(spark: SparkSession, options: Namespace) -> None:
    """Quarantine stored fact rows that violate key or referential integrity constraints."""
    for quarantined in repair.repair_facts(
        _open_warehouse(spark, options).open()
    ).values():
        quarantined.groupBy("reason").count().show()


def repair_epiweeks(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing epiweeks for Saturdays in the date dimension."""
    warehouse = _open_warehouse(spark, options).open()
    print(repair_dim_date(warehouse).count(), "dates repaired")


def publish(spark: SparkSession, options: Namespace) -> None:
    """Reload the staging tables in the database configured in the Spark session."""
    published = publish_staging(
        Database.from_settings(spark), _read_curated_tables(spark, options)
    )
    count_table_rows({feed.staging_table: df for feed, df in published.items()}).show()


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Build validated CSVs from the latest run's responses and optionally load the warehouse."""
    lake = Lake(spark, options.lake)
    calendar = WeekCalendar[options.calendar]
    run_date = get_latest_run_date(spark, options.data)
    pipeline = RefreshPipeline(
        lake,
        options.data,
        run_date,
        calendar=calendar,
        selection=_build_selection(options),
    )
    if options.warehouse:
        warehouse = _open_warehouse(spark, options)
        pipeline.to_warehouse(warehouse)
        _show_row_counts(warehouse)
    else:
        pipeline.to_files()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the curated CSVs and the warehouse from all raw snapshots."""
    lake = Lake(spark, options.lake)
    warehouse = _open_warehouse(spark, options)
    calendar = WeekCalendar[options.calendar]
    selection = _build_selection(options)
    BackfillPipeline(
        lake, options.data, calendar=calendar, selection=selection
    ).to_warehouse(warehouse)
    _show_row_counts(warehouse)


def daily(spark: SparkSession, options: Namespace) -> None:
    """Run or resume the refresh for one run date, retrying failed stages."""
    lake = Lake(spark, options.lake)
    warehouse = _open_warehouse(spark, options)
    retry_delay = timedelta(seconds=options.retry_delay)
    calendar = WeekCalendar[options.calendar]
    selection = _build_selection(options)
    runner = DailyRefreshRunner(
        lake, warehouse, options.data, options.retries, retry_delay, calendar, selection
    )
    if not runner.run(options.run_date):
        raise JobError(
            f"the run failed; its log is in {lake / 'runs'}/{options.run_date}"
        )
    _show_row_counts(warehouse)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the files added since its last run."""
    lake = Lake(spark, options.lake)
    job_type = STREAMS[options.name]
    if job_type is upserts.WarehouseLoad:
        job = job_type(lake, _open_warehouse(spark, options))
    elif job_type is upserts.FluPayloadUpsert:
        job = job_type(lake, WeekCalendar[options.calendar])
    else:
        job = job_type(lake)
    job.run(options.data, options.every).show()


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement against the warehouse's tables and views."""
    _open_warehouse(spark, options).open()
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_show(named_queries()[options.name](spark, options.data), options)


def _get_selected_feeds(options: Namespace) -> Sequence[Feed]:
    return [FEEDS_BY_CODE[options.feed]] if options.feed else FEEDS


def _build_selection(options: Namespace) -> Selection:
    return Selection(
        options.regions, options.first_week, options.last_week, options.row_limit
    )


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(Lake(spark, options.lake), options.prefix)


def _read_curated_tables(
    spark: SparkSession, options: Namespace
) -> dict[Feed, DataFrame]:
    if options.data:
        return tables.read_reports(spark, options.data)
    return {feed: Lake(spark, options.lake).curated(feed).read() for feed in FEEDS}


def _build_validation_report(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.data:
        return validate_curated(spark, options.data)
    return validate_files(Lake(spark, options.lake))


def _show_row_counts(warehouse: Warehouse) -> None:
    count_table_rows(
        {name: warehouse.table(name) for name in (*DIMENSIONS, *FACTS)}
    ).show()


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
