"""Approximate aggregates and repeatable sampling for dashboards.

These trade exactness for one pass with small, fixed-size state per group:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Sampling draws a hash bucket out of this many.
_BUCKETS = 10_000_000


def approx_daily_visitors(final: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per event date: an estimate of distinct visitors and the exact row count."""
    return final.groupBy("event_d").agg(
        F.approx_count_distinct("visitor_id", rsd).cast("bigint").alias("visitors_est"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_price_quantiles(
    items: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per department of priced items: the exact count and approximate price quantiles."""
    priced = items.filter(F.col("item_price") >= 0)
    agg = priced.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("item_price", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return agg.select("department_name", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(final: DataFrame, key: str = "item_id", share: float = 0.01) -> DataFrame:
    """Values of ``key`` holding at least ``share`` of all rows, with their row counts.

    The per-key counts are a map-side combined aggregate; the total is their sum,
    taken as a scalar subquery, so no row-level data meets in one task.
    """
    counts = final.groupBy(key).agg(F.count(F.lit(1)).alias("views_est"))
    total = counts.agg(F.sum("views_est")).scalar()
    return counts.filter(F.col("views_est") >= F.lit(share) * total)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, row_key: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    The draw is a hash of the seed and the row's key, so the same seed and input
    give the same rows under any partitioning or task retry.  Since every row
    has the same chance, the sample is stratified by any column: each stratum
    keeps about ``fraction`` of its rows.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_key]), F.lit(_BUCKETS))
    return df.filter(draw < F.lit(int(round(fraction * _BUCKETS))))
