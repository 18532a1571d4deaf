"""Streaming monitors for hospital strain, feed health and states that have stopped reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.analytics.measures import STRAIN_PERCENT, select_utilization
from epimart.feeds import FLU, HOSPITAL
from epimart.functions.numbers import finite_or_null
from epimart.lake import Lake
from epimart.operators.rows import all_not_null
from epimart.operators.series import sessionize_intervals
from epimart.sources.partitioned import hash_partition_expr, period_partition_expr
from epimart.streaming.runner import StreamJob

ALERT_GAP_DAYS = 3
SILENCE_DAYS = 28


class StrainAlerts(StreamJob):
    """Sessionize high-utilization reports (signals) into one alert per state and session.

    Only alerts are stored, not individual signals. Each new signal becomes a one-day alert that is
    merged with any alerts within `gap_days`, so a late signal can extend an alert or merge two.
    """

    name = "strain_alerts"
    inputs = (HOSPITAL.report_table,)

    _COLUMNS = {
        "state": "string",
        "first_date": "date",
        "last_date": "date",
        "signals": "bigint",
        "peak_pct": "double",
    }

    def __init__(
        self,
        lake: Lake,
        threshold: float = STRAIN_PERCENT,
        gap_days: int = ALERT_GAP_DAYS,
    ):
        super().__init__(lake)
        self.threshold = threshold
        self.gap_days = gap_days
        self.alerts = self.stored_table(
            "alerts", self._COLUMNS, period_partition_expr(self.spark, "last_date")
        )

    def prepare(self, reports: DataFrame) -> DataFrame:
        return (
            select_utilization(reports)
            .dropna()
            .filter(F.col("bed_utilization_pct") >= self.threshold)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Skip replayed batches to avoid double counting. The batch ID is committed with the alerts.
        if batch_id <= self.alerts.progress().get("batch_id", -1):
            return
        new_alerts = batch_df.groupBy(
            "state", F.col("report_date").alias("first_date")
        ).agg(
            F.max("report_date").alias("last_date"),
            F.count("*").alias("signals"),
            F.max("bed_utilization_pct").alias("peak_pct"),
        )
        affected_partitions = self._partitions_in_reach(batch_df)
        intervals = self.alerts.read(affected_partitions).unionByName(new_alerts)
        merged_alerts = (
            sessionize_intervals(
                intervals, "state", "first_date", "last_date", self.gap_days
            )
            .groupBy("state", "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("signals").alias("signals"),
                F.max("peak_pct").alias("peak_pct"),
            )
        )
        self.alerts.replace(merged_alerts, affected_partitions, {"batch_id": batch_id})

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _partitions_in_reach(self, signals: DataFrame) -> set[int]:
        """Return the existing partitions whose alerts could merge with the given signals.

        Partitions that end more than `gap_days` before the earliest signal are pruned.
        """
        existing_partitions = self.alerts.partitions()
        if not existing_partitions:
            return set()
        cutoff_dates = signals.select(
            F.date_sub("report_date", self.gap_days).alias("last_date")
        )
        cutoff_partitions = self.alerts.partitions_of(cutoff_dates)
        return {
            p
            for p in existing_partitions
            if cutoff_partitions and p >= min(cutoff_partitions)
        }


class FeedHealth(StreamJob):
    """Count total, late and incomplete hospital reports per arrival date.

    Spark's state store holds the running counts, one row per day, and emits only updated rows.
    """

    name = "feed_health"
    inputs = (HOSPITAL.report_table,)
    output_mode = "update"

    _COLUMNS = {
        "received_date": "date",
        "reports": "bigint",
        "null_keys": "bigint",
        "no_utilization": "bigint",
        "late": "bigint",
    }

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.counts = self.stored_table("counts", self._COLUMNS, "year(received_date)")

    def prepare(self, reports: DataFrame) -> DataFrame:
        received_date = F.to_date("received_at")
        return reports.groupBy(received_date.alias("received_date")).agg(
            F.count("*").alias("reports"),
            F.count_if(~all_not_null(HOSPITAL.grain)).alias("null_keys"),
            F.count_if(finite_or_null(F.col("bed_utilization_pct")).isNull()).alias(
                "no_utilization"
            ),
            F.count_if(F.datediff(received_date, "report_date") > 1).alias("late"),
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Daily counts increase monotonically, so the row with the higher count is the newer one.
        self.counts.upsert(batch_df, ["received_date"], ["reports"])

    def result(self) -> DataFrame:
        return self.counts.read()


class SilentLocations(StreamJob):
    """Track each state's latest weekly report and flag states that have stopped reporting.

    Spark's state store holds one row per state. Staleness is measured against the latest report
    received from any state rather than the wall clock, so replays are deterministic.
    """

    name = "silent_locations"
    inputs = (FLU.report_table,)
    output_mode = "update"

    _COLUMNS = {
        "state": "string",
        "last_received": "timestamp_ntz",
        "last_week": "date",
    }

    def __init__(self, lake: Lake, silence_days: int = SILENCE_DAYS):
        super().__init__(lake)
        self.silence_days = silence_days
        partition_expr = hash_partition_expr(self.spark, "state")
        self.last_reports = self.stored_table(
            "last_reports", self._COLUMNS, partition_expr
        )

    def prepare(self, reports: DataFrame) -> DataFrame:
        reports_by_state = reports.filter(all_not_null(FLU.grain)).groupBy("state")
        return reports_by_state.agg(
            F.max("received_at").alias("last_received"),
            F.max("week_ending").alias("last_week"),
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.last_reports.upsert(batch_df, ["state"], ["last_received", "last_week"])

    def result(self) -> DataFrame:
        latest_reports = self.last_reports.read()
        last_received_date = F.to_date("last_received")
        as_of_date = latest_reports.agg(F.max(last_received_date)).scalar()
        staleness_df = latest_reports.withColumn(
            "quiet_days", F.datediff(as_of_date, last_received_date)
        )
        return staleness_df.withColumn(
            "is_silent", F.col("quiet_days") > self.silence_days
        )
