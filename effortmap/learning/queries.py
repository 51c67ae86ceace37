"""Run the models on a data directory. Held-out scores are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortmap.learning import countries, effort, missing_species, ranges, seasons
from effortmap.models.cleaning import read_clean_rows
from effortmap.sources.tables import read_table
from effortmap.sources.warehouse import Warehouse


def expected_effort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inhabited cells that are heavily undersampled for their population and location."""
    settlements = read_table(spark, data_dir, "settlements")
    return effort.expected_effort(
        read_clean_rows(spark, data_dir), settlements
    ).reported()


def seasonal_cell_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into four seasonal recording patterns and write each cluster's mean profile."""
    assignments = seasons.cluster_cells(read_clean_rows(spark, data_dir))
    centroids = Warehouse.private(spark).replace(
        seasons.PROFILE_TABLE, seasons.compute_mean_profiles(assignments)
    )
    return seasons.with_centroid_distances(assignments, centroids)


def missing_species_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten most likely unrecorded species per cell and evaluate on later years."""
    return missing_species.forecast_species(read_clean_rows(spark, data_dir)).reported()


def country_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute countries from coordinates and evaluate the predictions on recent records."""
    country_lookup = read_table(spark, data_dir, "countries")
    return countries.impute_countries(
        read_clean_rows(spark, data_dir), country_lookup
    ).reported()


def species_range_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each species' probability of presence in every land cell, corrected for effort."""
    return ranges.presence_probabilities(
        read_clean_rows(spark, data_dir),
        read_table(spark, data_dir, "land_shapes"),
        read_table(spark, data_dir, "settlements"),
    ).reported()
