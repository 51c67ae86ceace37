"""Data quality checks that run on every warehouse refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame

from effortmap.functions.categories import CATEGORIES
from effortmap.functions.grid import CONTINENTS
from effortmap.models.registry import read_model
from effortmap.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from effortmap.sources.warehouse import Warehouse


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [Unique(model, column), NotNull(model, column)]


def _foreign_key_checks(column: str, dimension: str) -> list[Check]:
    model = "fact_observations"
    return [NotNull(model, column), Relationship(model, column, dimension)]


def _clean_row_checks(model: str) -> list[Check]:
    required_columns = ("species", "latitude", "longitude", "grid_cell", "year")
    return [
        *_primary_key_checks(model, "occurrence_id"),
        *(NotNull(model, column) for column in required_columns),
    ]


WAREHOUSE_CHECKS: tuple[Check, ...] = (
    *_clean_row_checks("silver_build"),
    *_clean_row_checks("staging_view"),
    *_primary_key_checks("dim_species", "species_key"),
    *_primary_key_checks("dim_species", "species"),
    *_primary_key_checks("dim_geography", "geo_key"),
    *_primary_key_checks("dim_geography", "grid_cell"),
    NotNull("dim_geography", "continent"),
    AcceptedValues("dim_geography", "continent", CONTINENTS),
    *_primary_key_checks("dim_date", "date_key"),
    *_primary_key_checks("fact_observations", "occurrence_id"),
    *_foreign_key_checks("species_key", "dim_species"),
    *_foreign_key_checks("geo_key", "dim_geography"),
    *_foreign_key_checks("date_key", "dim_date"),
    *_primary_key_checks("bias_metrics", "geo_key"),
    AcceptedValues("bias_metrics", "bias_category", CATEGORIES),
)


def check_warehouse(warehouse: Warehouse, enforce: bool = True) -> DataFrame:
    """Run all checks on the stored models. With ``enforce``, a failed check raises at the end."""
    model_names = {check.model for check in WAREHOUSE_CHECKS}
    models = {name: read_model(warehouse, name) for name in model_names}
    return run_checks(warehouse, WAREHOUSE_CHECKS, models, enforce)
