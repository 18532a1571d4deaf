"""Change-point detection on bed capacity, to show when wards opened or closed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.operators.segments import find_segment_ends

SEGMENT_PENALTY = 0.05
MIN_SEGMENT_DAYS = 7


def detect_capacity_periods(
    hospital: DataFrame, penalty: float = SEGMENT_PENALTY
) -> DataFrame:
    """Split each state's bed counts into stable segments; a higher `penalty` yields fewer.

    Segmentation uses log counts, so a 10% change has the same weight regardless of state size.
    """
    daily_beds = F.sort_array(F.collect_list(F.struct("report_date", "inpatient_beds")))
    log_beds = F.transform("days.inpatient_beds", lambda beds: F.log(beds))
    segment_start = F.coalesce(F.get("ends", F.col("pos") - 1), F.lit(0))
    day_count = F.array_size("segment").cast("bigint")
    bed_days = F.aggregate(
        "segment.inpatient_beds", F.lit(0.0), lambda acc, beds: acc + beds
    )
    return (
        hospital.filter("inpatient_beds > 0")
        .groupBy("state")
        .agg(daily_beds.alias("days"))
        .withColumn("ends", find_segment_ends(log_beds, penalty, MIN_SEGMENT_DAYS))
        .select("*", F.posexplode_outer("ends").alias("pos", "end"))
        .withColumn(
            "segment", F.slice("days", segment_start + 1, F.col("end") - segment_start)
        )
        .select(
            "state",
            F.array_min("segment.report_date").alias("start_date"),
            F.array_max("segment.report_date").alias("end_date"),
            day_count.alias("day_count"),
            (bed_days / day_count).alias("mean_beds"),
        )
    )
