"""Materialize DataFrames to shared storage, so they are computed once and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from effortmap.sources.scratch import WorkingCopy, get_scratch_root

Kept = TypeVar("Kept")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, the fastest way to materialize an aggregate used twice."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def spill(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, for record-level data and iterative algorithms.

    Unlike a checkpoint, it supports column pruning, and the optimiser sees its actual size instead
    of an estimate that compounds with every join in a loop.
    """
    return WorkingCopy(frame).rows


def materialize_with_metrics(
    frame: DataFrame,
    materialize: Callable[[DataFrame], Kept] = checkpoint,
    **aggregates: str,
) -> tuple[Kept, dict[str, Any]]:
    """Materialize a DataFrame and compute named SQL aggregates over it in the same pass."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    materialized = materialize(frame.observe(observation, *metrics))
    return materialized, observation.get
