"""Weekly streaming aggregates and joins in which corrections supersede earlier reports.

Built-in streaming aggregations and joins cannot retract input rows. These jobs instead store the
latest report per key, partitioned by week, and recompute only the weeks affected by each batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.feeds import FLU, HOSPITAL
from epimart.functions.dates import saturday_on_or_after
from epimart.functions.numbers import percent
from epimart.lake import Lake
from epimart.operators.latest import keep_latest
from epimart.operators.rows import all_not_null, union_all
from epimart.sources.partitioned import period_partition_expr
from epimart.streaming.runner import StreamJob

_KEY = {"state": "string", "report_date": "date", "week_ending": "date"}


def _select_hospital_days(reports: DataFrame, *measures: str) -> DataFrame:
    return (
        reports.filter(all_not_null(HOSPITAL.grain))
        .withColumn("week_ending", saturday_on_or_after(F.col("report_date")))
        .select(*_KEY, "row_id", *measures)
    )


class WeeklyBedTotals(StreamJob):
    """Aggregate national bed-days per week from the latest reports that have both bed counts."""

    name = "weekly_bed_totals"
    inputs = (HOSPITAL.report_table,)

    _COUNTS = {"inpatient_beds": "int", "inpatient_beds_used": "int"}
    _TOTALS = {
        "week_ending": "date",
        "state_days": "bigint",
        "bed_days": "bigint",
        "used_bed_days": "bigint",
        "utilization_pct": "double",
    }

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = {**_KEY, "row_id": "bigint", **self._COUNTS}
        self.days = self.stored_table(
            "days", schema, period_partition_expr(self.spark, "week_ending")
        )
        self.totals = self.stored_table("totals", self._TOTALS, self.days.partitioning)

    def prepare(self, reports: DataFrame) -> DataFrame:
        return _select_hospital_days(reports, *self._COUNTS)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = self.days.upsert(batch_df, list(_KEY), ["row_id"])
        bed_days = F.sum("inpatient_beds")
        used_bed_days = F.sum("inpatient_beds_used")
        totals = (
            self.days.read(affected_partitions)
            .filter((F.col("inpatient_beds") > 0) & F.isnotnull("inpatient_beds_used"))
            .groupBy("week_ending")
            .agg(
                F.count("*").alias("state_days"),
                bed_days.alias("bed_days"),
                used_bed_days.alias("used_bed_days"),
                percent(used_bed_days, bed_days).alias("utilization_pct"),
            )
        )
        self.totals.replace(totals, affected_partitions)

    def result(self) -> DataFrame:
        return self.totals.read()


class FluHospitalJoin(StreamJob):
    """Join daily hospital reports to weekly flu reports, regardless of arrival order.

    Both sides share one table so that each batch commits atomically. Flu reports are stored per
    state and week with a null `report_date`. Hospital rows have `paired` set to false until the
    matching flu report arrives.
    """

    name = "flu_hospital_pairs"
    inputs = (FLU.report_table, HOSPITAL.report_table)

    _VALUES = {"bed_utilization_pct": "double", "wili_pct": "double"}

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = {**_KEY, "row_id": "bigint", **self._VALUES, "paired": "boolean"}
        self.pairs = self.stored_table(
            "pairs", schema, period_partition_expr(self.spark, "week_ending")
        )

    def prepare(self, flu_reports: DataFrame, hospital_reports: DataFrame) -> DataFrame:
        flu_weekly = flu_reports.filter(all_not_null(FLU.grain)).select(
            *FLU.grain, "row_id", "wili_pct"
        )
        hospital_daily = _select_hospital_days(hospital_reports, "bed_utilization_pct")
        return union_all([hospital_daily, flu_weekly]).withColumn(
            "paired", F.lit(False)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pairs.merge(batch_df, self._pair_up)

    def result(self) -> DataFrame:
        return self.pairs.read().filter("paired").select(*_KEY, *self._VALUES)

    @staticmethod
    def _pair_up(df: DataFrame) -> DataFrame:
        week_window = Window.partitionBy("state", "week_ending")
        is_flu = F.isnull("report_date")
        return keep_latest(df, list(_KEY), ["row_id"]).withColumns(
            {
                "wili_pct": F.max(F.when(is_flu, F.col("wili_pct"))).over(week_window),
                "paired": F.bool_or(is_flu).over(week_window) & ~is_flu,
            }
        )
