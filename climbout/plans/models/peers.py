"""Cluster airports into peer groups with similar recovery trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.functions.columns import alias_columns
from climbout.functions.ratios import percent
from climbout.model import ANNUAL_YEARS
from climbout.operators.kmeans import with_cluster
from climbout.plans.recovery.annual import sum_for_year

# Higher rates are outliers caused by a tiny baseline and would form singleton clusters.
MAX_RECOVERY_PCT = 200.0


def cluster_paths(annual: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return annual recovery rates and a ``cluster_id`` for each airport with traffic in every year."""
    baseline_year, *later_years = ANNUAL_YEARS
    baseline = sum_for_year(baseline_year, "total_pax")
    feature_cols = {
        f"pct_{year}": F.least(
            percent(sum_for_year(year, "total_pax"), baseline), F.lit(MAX_RECOVERY_PCT)
        )
        for year in later_years
    }
    trajectories = (
        annual.filter(F.col("year").isin(list(ANNUAL_YEARS)) & (F.col("total_pax") > 0))
        .groupBy("airport_id")
        .agg(F.count("*").alias("years"), *alias_columns(feature_cols))
        .filter(F.col("years") == len(ANNUAL_YEARS))
        .drop("years")
    )
    return with_cluster(trajectories, list(feature_cols), num_clusters, "cluster_id")
