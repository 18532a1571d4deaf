"""Similarity search and clustering on seasonal illness curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.analytics.measures import select_illness
from epimart.functions.dates import season_start_year
from epimart.functions.numbers import is_finite
from epimart.functions.vectors import array_to_columns
from epimart.operators.clustering import assign_clusters
from epimart.operators.neighbors import CELL_SIZE, find_nearest_neighbors
from epimart.sources.scratch import materialize

CURVE_MONTHS = (10, 11, 12, 1, 2, 3, 4)


def build_season_curves(flu_df: DataFrame) -> DataFrame:
    """Build a `curve` of monthly means per state and season, dropping incomplete seasons."""
    month = F.month("week_ending")
    monthly_means = [
        F.avg(F.when(month == month_number, F.col("wili_pct")))
        for month_number in CURVE_MONTHS
    ]
    return (
        select_illness(flu_df)
        .filter(month.isin(*CURVE_MONTHS))
        .groupBy("state", season_start_year(F.col("week_ending")).alias("season"))
        .agg(F.array(*monthly_means).alias("curve"))
        .filter(F.forall("curve", is_finite))
    )


def find_similar_seasons(
    flu_df: DataFrame, k: int = 5, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find each curve's `k` nearest neighbours among earlier seasons of any state."""
    curves_df = materialize(build_season_curves(flu_df), "curves")
    curve_key = F.struct("state", "season")
    vector = F.col("curve").alias("vector")
    queries_df = (
        curves_df.withColumn("seasons", curves_df.agg(F.collect_set("season")).scalar())
        .select(curve_key.alias("query"), vector, F.explode("seasons").alias("pool"))
        .filter("pool < query.season")
    )
    history_df = curves_df.filter(
        F.col("season") < curves_df.agg(F.max("season")).scalar()
    )
    candidates_df = history_df.select(
        curve_key.alias("match"), vector, F.col("season").alias("pool")
    )
    return find_nearest_neighbors(
        queries_df, candidates_df, k, len(CURVE_MONTHS), cell_size
    ).select(
        "query.*",
        "place",
        F.col("match.state").alias("match_state"),
        F.col("match.season").alias("match_season"),
        "distance",
    )


def cluster_seasons(flu_df: DataFrame, k: int = 4) -> DataFrame:
    """Assign seasons to `k` clusters with k-means, adding each one's distance to its centroid.

    Curves are normalized to sum to 1, so that clusters reflect timing rather than severity.
    """
    total = F.col("total")
    normalized_df = (
        build_season_curves(flu_df)
        .withColumn("total", sum(array_to_columns(F.col("curve"), len(CURVE_MONTHS))))
        .filter(total > 0)
        .select(
            "state",
            "season",
            F.transform("curve", lambda mean: mean / total).alias("shape"),
        )
    )
    return assign_clusters(
        materialize(normalized_df, "shapes"), "shape", len(CURVE_MONTHS), k
    ).drop("shape")
