"""Approximate summaries with stated error bounds.

All three use mergeable sketches or partial aggregates, so memory per group
is bounded whatever the group size: Greenwald-Khanna quantile summaries
(``percentile_approx``), HyperLogLog++ (``approx_count_distinct``) and a
map-side combined count per sector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the quantile summaries is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_clearance_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    df = history.filter(F.col("clearance_time_hr").isNotNull())
    q = F.percentile_approx("clearance_time_hr", [0.5, 0.9], accuracy)
    return df.groupBy("corridor").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")) \
        .select("corridor", "n", F.col("_q")[0].alias("approx_median_hr"),
                F.col("_q")[1].alias("approx_p90_hr"))


def approx_distinct_sectors(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return history.groupBy("police_station").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.approx_count_distinct("geo_sector", rsd).cast("bigint").alias("approx_sectors"))


def approx_heavy_sectors(history: DataFrame, share: float = 0.005) -> DataFrame:
    """Sectors holding at least ``share`` of all rows.

    The per-sector count is a hash aggregate whose partial (map-side) stage
    collapses every partition to one row per sector before the shuffle, so a
    heavy sector costs one row per partition; counts come out exact, which is
    inside any error bound.
    """
    n = history.agg(F.count(F.lit(1))).scalar()
    counts = history.groupBy("geo_sector").agg(F.count(F.lit(1)).cast("bigint").alias("approx_count"))
    return counts.filter(F.col("approx_count") >= F.lit(share) * n)
