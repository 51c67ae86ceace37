"""The four sampling-bias categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The categories from least to most sampled, and the fixed upper bounds of the first three.
CATEGORIES = (
    "Severely undersampled",
    "Moderately undersampled",
    "Near average",
    "Oversampled",
)
FIXED_THRESHOLDS = (6, 27, 500)

QUARTILES = ("p25", "p50", "p75")


def bias_category(
    count_col: str, thresholds: Sequence[float | str] = QUARTILES
) -> Column:
    """Classify a count. ``thresholds`` are three inclusive upper bounds: numbers or column names."""
    branches = " ".join(
        f"WHEN {count_col} <= {threshold} THEN '{name}'"
        for threshold, name in zip(thresholds, CATEGORIES[:-1], strict=True)
    )
    return F.expr(f"CASE {branches} ELSE '{CATEGORIES[-1]}' END")
