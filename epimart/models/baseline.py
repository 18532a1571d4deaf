"""Seasonal illness baseline per state: a linear trend plus one annual harmonic (Serfling, 1963)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.analytics.measures import select_illness
from epimart.functions.dates import annual_fourier_terms, years_since_2020

MIN_WEEKS = 52

# One-sided 95% z-score of the normal distribution.
UPPER_LIMIT_DEVIATIONS = 1.645

# A term whose sum of squares is below this is treated as collinear with the preceding terms.
_EPSILON = 1e-18


def fit_seasonal_baselines(flu: DataFrame) -> DataFrame:
    """Fit a least-squares `baseline` and `upper_limit` for each state and observed week.

    States with fewer than `MIN_WEEKS` observations are dropped. The regressions are computed as
    window sums over a single partitioning by state. Each term in turn is projected out of the
    response and the remaining terms (Gram-Schmidt), which leaves the residual.
    """
    state_window = Window.partitionBy("state")
    terms = {
        "constant": F.lit(1.0),
        "trend": years_since_2020("week_ending"),
        **annual_fourier_terms("week_ending", harmonics=1),
    }
    fit_df = (
        select_illness(flu)
        .dropna()
        .withColumns(
            {
                **terms,
                "residual": F.col("wili_pct"),
                "weeks": F.count("*").over(state_window),
            }
        )
        .filter(F.col("weeks") >= MIN_WEEKS)
    )
    remaining = [*terms, "residual"]
    while len(remaining) > 1:
        term = F.col(remaining.pop(0))
        squared_norm = F.sum(term * term).over(state_window)
        scaled_term = F.when(squared_norm > _EPSILON, term / squared_norm).otherwise(
            0.0
        )
        fit_df = fit_df.withColumns(
            {
                name: F.col(name)
                - scaled_term * F.sum(F.col(name) * term).over(state_window)
                for name in remaining
            }
        )

    residual = F.col("residual")
    baseline = F.col("wili_pct") - residual
    residual_std = F.sqrt(
        F.sum(residual * residual).over(state_window) / (F.col("weeks") - len(terms))
    )
    return fit_df.select(
        "state",
        "week_ending",
        "wili_pct",
        baseline.alias("baseline"),
        (baseline + residual_std * UPPER_LIMIT_DEVIATIONS).alias("upper_limit"),
    )
