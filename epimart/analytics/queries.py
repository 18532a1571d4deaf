"""Read-only analytical queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from epimart.analytics import blending, dashboard, flu, hospital, reporting, rollups
from epimart.curation.inputs import read_current_reports
from epimart.feeds import FLU, HOSPITAL
from epimart.sources.tables import (
    map_and_union_report_tables,
    read_dimensions,
    read_reports,
    read_table,
)


def avg_wili_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by their mean weighted illness percentage."""
    return dashboard.mean_illness_by_state(read_current_reports(spark, data_dir, FLU))


def top_wili_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten state-weeks with the highest weighted illness percentage."""
    return dashboard.top_illness_weeks(read_current_reports(spark, data_dir, FLU))


def top_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten state-days with the highest bed utilization."""
    return dashboard.top_utilization_days(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def peak_week_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week in which illness peaked in each state."""
    return dashboard.peak_weeks(read_current_reports(spark, data_dir, FLU))


def kpi_max_wili(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum weighted illness percentage, per state and overall."""
    return dashboard.max_illness(read_current_reports(spark, data_dir, FLU))


def kpi_latest_wili(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's weighted illness percentage, per state and overall."""
    return dashboard.latest_illness(read_current_reports(spark, data_dir, FLU))


def kpi_avg_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean bed utilization, per state and overall."""
    return dashboard.mean_utilization(read_current_reports(spark, data_dir, HOSPITAL))


def trend_wili(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weekly illness for a line chart, with one column per charted state."""
    return dashboard.illness_chart(read_current_reports(spark, data_dir, FLU))


def trend_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's daily bed utilization as one ordered series."""
    return dashboard.utilization_chart(read_current_reports(spark, data_dir, HOSPITAL))


def weekly_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by illness within each week, and include the previous week's rank."""
    return dashboard.weekly_ranks(read_current_reports(spark, data_dir, FLU))


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the monthly p50, p90 and p99 of bed utilization across all states."""
    return dashboard.monthly_utilization_quantiles(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def wili_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week and year-over-year change in illness."""
    return flu.compute_illness_changes(read_current_reports(spark, data_dir, FLU))


def smooth_wili(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each state's weekly illness percentage."""
    return flu.smooth_illness(read_current_reports(spark, data_dir, FLU))


def flu_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak illness, mean illness and total cases per state and season."""
    return flu.summarize_seasons(read_current_reports(spark, data_dir, FLU))


def pooled_ili_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly cases and visits from reporting areas to state and national level."""
    return flu.rollup_pooled_ili(read_current_reports(spark, data_dir, FLU))


def hospital_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily utilization, forward-filled for up to a week."""
    return hospital.forward_fill_utilization(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def rolling_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's rolling 7-day and 28-day utilization."""
    return hospital.compute_rolling_utilization(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def bed_strain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's runs of consecutive days with bed utilization of 90 percent or more."""
    return hospital.find_strain_episodes(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def covid_admissions_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed and suspected COVID admissions by state and admission week."""
    return hospital.aggregate_weekly_admissions(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def admission_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a state's confirmed admissions spike above its rolling baseline."""
    return hospital.detect_admission_spikes(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def align_week_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align hospital and illness data at weekly grain, keeping weeks present in either feed."""
    return blending.align_feeds_by_week(
        read_current_reports(spark, data_dir, FLU),
        read_current_reports(spark, data_dir, HOSPITAL),
    )


def flu_hospital_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate illness with bed utilization zero to four weeks later, per state."""
    return blending.compute_lag_correlations(align_week_grain(spark, data_dir))


def hospital_days_with_known_flu(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each hospital day to the latest illness value received by that day."""
    return blending.join_flu_as_of(
        read_current_reports(spark, data_dir, HOSPITAL),
        read_table(spark, data_dir, FLU.report_table),
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's date range and the overlap between them, per state."""
    reports = read_reports(spark, data_dir)
    return reporting.compute_feed_coverage(reports[FLU], reports[HOSPITAL])


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each state's weekly and daily reporting."""
    return map_and_union_report_tables(spark, data_dir, reporting.gaps)


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delay of each period's first report, per state and feed."""
    return map_and_union_report_tables(spark, data_dir, reporting.delays)


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of active states that reported for each week and day."""
    return map_and_union_report_tables(spark, data_dir, reporting.completeness)


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bed utilization from the star schema at every level from state-month to source."""
    facts_df = read_table(spark, data_dir, HOSPITAL.fact_table)
    return rollups.utilization_rollup(facts_df, read_dimensions(spark, data_dir))
