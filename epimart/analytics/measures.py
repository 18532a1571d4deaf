"""The two core measures used by most analyses: illness percentage and bed utilization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.numbers import finite_or_null

# A day counts as strained when its bed utilization is at or above this percentage.
STRAIN_PERCENT = 90.0


def select_illness(flu_df: DataFrame) -> DataFrame:
    """Select state, week and `wili_pct`, replacing non-finite values with null."""
    return flu_df.select(
        "state", "week_ending", finite_or_null(F.col("wili_pct")).alias("wili_pct")
    )


def select_utilization(hospital_df: DataFrame) -> DataFrame:
    """State, day and `bed_utilization_pct`, which is null unless finite."""
    utilization = finite_or_null(F.col("bed_utilization_pct"))
    return hospital_df.select(
        "state", "report_date", utilization.alias("bed_utilization_pct")
    )
