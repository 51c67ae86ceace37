"""Build individual models from a data directory, writing to a new warehouse in shared storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from effortmap.models import as_coded, cleaning
from effortmap.models.registry import build_model, log_row_count
from effortmap.operators.parallel import run_in_parallel
from effortmap.sources.tables import read_table
from effortmap.sources.warehouse import Warehouse


def bronze_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw occurrences, unfiltered, into the typed bronze table."""
    raw_df = read_table(spark, data_dir, "occurrences")
    bronze_df = build_model(Warehouse.private(spark), "bronze_build", raw_df)
    log_row_count("bronze_build", bronze_df, preview=True)
    return bronze_df


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table by filtering, deduplicating and enriching the bronze table."""
    warehouse = Warehouse.private(spark)
    build_model(warehouse, "bronze_build", read_table(spark, data_dir, "occurrences"))
    silver_df = build_model(warehouse, "silver_build")
    log_row_count("silver_build", silver_df)
    return silver_df


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view, which exposes the silver table with warehouse column names."""
    warehouse = Warehouse.private(spark)
    build_model(warehouse, "silver_build", read_table(spark, data_dir, "occurrences"))
    return build_model(warehouse, "staging_view")


def dim_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the species dimension: a hashed key and the most frequent taxonomy per species."""
    return build_model(
        Warehouse.private(spark), "dim_species", _read_staging(spark, data_dir)
    )


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geography dimension: continent, label and most frequent country per cell."""
    return build_model(
        Warehouse.private(spark), "dim_geography", _read_staging(spark, data_dir)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension: name, season and decade per observed month."""
    return build_model(
        Warehouse.private(spark), "dim_date", _read_staging(spark, data_dir)
    )


def fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: one row per occurrence, with foreign keys to the three dimensions."""
    return build_model(
        Warehouse.private(spark), "fact_observations", _read_staging(spark, data_dir)
    )


def bias_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main output table: counts, share, ranks and sampling category per cell."""
    return build_model(
        _build_star_schema(spark, data_dir, "dim_geography"), "bias_metrics"
    )


def monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observations, species and observers per month, continent, country and hemisphere."""
    warehouse = _build_star_schema(spark, data_dir, "dim_geography", "dim_date")
    return build_model(warehouse, "monthly_distribution").orderBy(
        "year", "month", "continent"
    )


def dim_species_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every taxonomy of each species, which produces duplicate species keys."""
    return as_coded.dim_species(_read_staging(spark, data_dir))


def dim_geography_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country and province of each cell, which produces duplicate cell keys."""
    return as_coded.dim_geography(_read_staging(spark, data_dir))


def bias_metrics_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the bias table inflated by duplicate dimension keys, to reconcile old reports."""
    return as_coded.bias_metrics(_read_staging(spark, data_dir))


def monthly_distribution_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the monthly table inflated by duplicate dimension keys."""
    return as_coded.monthly_distribution(_read_staging(spark, data_dir))


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cell's join fan-out factor caused by duplicate dimension keys."""
    return as_coded.fanout_audit(_read_staging(spark, data_dir))


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.staging(cleaning.read_clean_rows(spark, data_dir))


def _build_star_schema(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> Warehouse:
    """Build the fact table and ``dimensions`` in a new warehouse, cleaning the input only once."""
    warehouse = Warehouse.private(spark)
    silver_df = build_model(
        warehouse, "silver_build", read_table(spark, data_dir, "occurrences")
    )
    names = ("fact_observations", *dimensions)
    staging_df = cleaning.staging(silver_df)
    run_in_parallel(
        spark, *(partial(build_model, warehouse, name, staging_df) for name in names)
    )
    return warehouse
