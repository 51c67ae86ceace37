"""Replay a stored table through a streaming job to simulate live input."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from effortmap.sources.scratch import ScratchFolder
from effortmap.streaming.job import StreamJob


def replay(job: StreamJob, df: DataFrame, num_deliveries: int = 3) -> DataFrame:
    """Replay rows in arrival order, restarting the job for each delivery, and return its result."""
    with ScratchFolder(job.spark, "landing") as landing_dir:
        for delivery_df in split_by_arrival(
            df, job.landing.arrival_column, num_deliveries
        ):
            job.landing.land(delivery_df, landing_dir)
            job.follow(landing_dir)
    return job.result()


def split_by_arrival(
    df: DataFrame, arrival_column: str, num_splits: int
) -> list[DataFrame]:
    """Split rows into consecutive time ranges with similar row counts, keeping ties together."""
    fractions = ", ".join(f"{i / num_splits}D" for i in range(num_splits))
    quantiles_df = df.selectExpr(
        f"percentile_approx(unix_micros({arrival_column}), array({fractions}))"
    )
    boundaries = sorted(set(quantiles_df.first()[0] or []))[1:]
    splits = []
    for start, end in pairwise([None, *boundaries, None]):
        split_df = (
            df
            if start is None
            else df.filter(f"{arrival_column} >= timestamp_micros({start})")
        )
        splits.append(
            split_df
            if end is None
            else split_df.filter(f"{arrival_column} < timestamp_micros({end})")
        )
    return splits
