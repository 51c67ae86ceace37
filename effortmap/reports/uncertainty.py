"""Estimate the uncertainty of each cell's category with a Poisson bootstrap over observers.

Records are clustered by observer, so the resampling unit is the observer rather than the record.
Each observer gets a hash-derived Poisson weight per replicate. This avoids a sampling pass over
the records and is deterministic across task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortmap.functions.categories import CATEGORIES
from effortmap.functions.text import has_named_observer
from effortmap.operators.distribution import compute_count_distribution
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import checkpoint

# Poisson(1) CDF, truncated at the resolution of a 32-bit hash.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def bootstrap_weight(unit_col: str, replicate_col: str) -> Column:
    """Return a unit's Poisson weight in a replicate. Replicate 0 is the original data."""
    hash_sql = f"(xxhash64({unit_col}, {replicate_col}) >>> 32)"
    when_clauses = " ".join(
        f"WHEN {hash_sql} < {int(p * 2**32)} THEN {k}"
        for k, p in enumerate(_POISSON_CDF)
    )
    return F.expr(
        f"CASE WHEN {replicate_col} = 0 THEN 1 {when_clauses} ELSE {len(_POISSON_CDF)} END"
    )


def resampling_unit() -> Column:
    """Return a hash of the observer, or of the cell, year and month if the observer is unnamed."""
    fallback_key = F.xxhash64("lat_bin", "lon_bin", "year", "month")
    return F.when(has_named_observer(), F.xxhash64("observer_key")).otherwise(
        fallback_key
    )


def bootstrap_categories(clean_df: DataFrame, replicates: int = 100) -> DataFrame:
    """Compute a 90% interval for each cell's count and a confidence score for its category.

    Confidence is the fraction of replicates that match the observed category. Quartiles are
    computed per replicate, and a cell that is empty in a replicate gets the lowest category.
    """
    replicate_counts = checkpoint(
        clean_df.groupBy("grid_cell", resampling_unit().alias("unit"))
        .count()
        .selectExpr("*", f"explode(sequence(0, {replicates})) AS replicate")
        .groupBy("grid_cell", "replicate")
        .agg(F.sum(bootstrap_weight("unit", "replicate") * F.col("count")).alias("n"))
    )
    distribution = compute_count_distribution(
        replicate_counts.filter("n > 0"), "n", ["replicate"]
    )
    actual_sql = "max(if(replicate = 0, struct(n, bias_category), NULL)) OVER (PARTITION BY grid_cell)"
    join_keys = ["replicate", "n"]
    return (
        join_lookup(
            replicate_counts,
            distribution.select(*join_keys, "bias_category"),
            join_keys,
            "left",
        )
        .fillna({"bias_category": CATEGORIES[0]})
        .withColumn("actual", F.expr(actual_sql))
        .filter("replicate > 0")
        .groupBy(
            "grid_cell",
            F.expr("actual.n AS total_observations"),
            "actual.bias_category",
        )
        .agg(
            F.expr("percentile(n, 0.05) AS low_observations"),
            F.expr("percentile(n, 0.95) AS high_observations"),
            F.expr("avg(int(bias_category = actual.bias_category)) AS confidence"),
        )
    )
