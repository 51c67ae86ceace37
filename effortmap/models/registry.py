"""Model registry: the target table, definition and upstream dependencies of each model."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from effortmap.models import cleaning, marts, metrics
from effortmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Model:
    """A warehouse model. ``definition`` is a function of its ``inputs``, or a view's SQL query."""

    table: str
    definition: Callable[..., DataFrame] | str
    inputs: tuple[str, ...] = ()
    bucket_by: str | None = None


# The silver and fact tables are bucketed by ID, so deduplicating silver is the only shuffle of
# full records: the staging view and the uniqueness checks run per bucket.
MODELS = {
    "bronze_build": Model("lake.bronze_occurrences", cleaning.bronze),
    "silver_build": Model(
        "lake.silver_occurrences", cleaning.silver, ("bronze_build",), "occurrence_id"
    ),
    "staging_view": Model(
        "staging.occurrences", cleaning.STAGING_QUERY, ("silver_build",)
    ),
    "dim_species": Model("marts.dim_species", marts.dim_species, ("staging_view",)),
    "dim_geography": Model(
        "marts.dim_geography", marts.dim_geography, ("staging_view",)
    ),
    "dim_date": Model("marts.dim_date", marts.dim_date, ("staging_view",)),
    "fact_observations": Model(
        "marts.fact_observations",
        marts.fact_observations,
        ("staging_view",),
        "occurrence_id",
    ),
    "bias_metrics": Model(
        "metrics.bias_metrics",
        metrics.bias_metrics,
        ("fact_observations", "dim_geography"),
    ),
    "monthly_distribution": Model(
        "metrics.monthly_distribution",
        metrics.monthly_distribution,
        ("fact_observations", "dim_geography", "dim_date"),
    ),
}


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a model's table or view from the warehouse."""
    return warehouse.read(MODELS[name].table)


def build_model(warehouse: Warehouse, name: str, *inputs: DataFrame) -> DataFrame:
    """Create or replace a model's table or view and return its contents.

    If ``inputs`` is omitted, the upstream models are read from the warehouse. Bronze has no
    upstream model, so the raw records must always be passed in.
    """
    model = MODELS[name]
    if isinstance(model.definition, str):
        return warehouse.replace_view(
            model.table, model.definition, MODELS[model.inputs[0]].table
        )
    inputs = inputs or tuple(
        read_model(warehouse, dependency) for dependency in model.inputs
    )
    return warehouse.replace(model.table, model.definition(*inputs), model.bucket_by)


def log_row_count(name: str, df: DataFrame, preview: bool = False) -> int:
    """Log and return a model's row count, and optionally log its first rows."""
    row_count = df.count()
    log.info("%s holds %d rows", name, row_count)
    if preview:
        for row in df.take(_PREVIEW_ROWS):
            log.info("%s", row)
    return row_count
