"""Approximate aggregates with bounded memory: quantile summaries, distinct
counts and heavy hitters.

They trade a stated error for never holding a whole group: Spark's
percentile_approx keeps a Greenwald-Khanna summary per group and
theta_sketch_agg a sample of hashed values, both merged across partitions;
heavy hitters use Misra-Gries summaries of k counters per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
"""percentile_approx accuracy: rank error at most n / accuracy (0.01% of the group)."""

DISTINCT_ENTRIES = 14
"""Log2 of the values a distinct-count sketch keeps: up to 16,384 the count is exact, beyond it the error is about 1%."""


def approx_quantiles(rows: DataFrame, groups: list[str], value: str, probs: list[float]) -> DataFrame:
    """Group count and approximate quantiles, each an actual value of the group."""
    dtype = rows.schema[value].dataType
    agg = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [float(p) for p in probs], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        *groups, "n",
        *[F.col("_q")[i].cast(dtype).alias(f"p{round(p * 100)}") for i, p in enumerate(probs)],
    )


def approx_distinct(rows: DataFrame, groups: list[str], value: str, entries: int = DISTINCT_ENTRIES) -> DataFrame:
    """Exact row count and approximate distinct non-null values per group."""
    return rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_filas"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, entries)), F.lit(0)).cast("long").alias("n_distintos"),
    )


def _misra_gries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].dropna().value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from all and drop the non-positive ones.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        if len(counters):
            yield pd.DataFrame({column: counters.index.astype(str), "n": counters.to_numpy(dtype="int64")})

    return summarize


def heavy_hitters(rows: DataFrame, column: str, k: int = 1000) -> DataFrame:
    """Misra-Gries estimates of the most frequent non-null values.

    Each partition keeps at most k counters and under-counts any value by at
    most (its rows) / (k + 1); summing the partition summaries under-counts
    by at most N / (k + 1) overall.  Only the summaries are shuffled.
    Returns (value, n) for candidate values.
    """
    summaries = rows.select(column).mapInPandas(_misra_gries(column, k), f"`{column}` string, n long")
    return summaries.groupBy(column).agg(F.sum("n").alias("n"))
