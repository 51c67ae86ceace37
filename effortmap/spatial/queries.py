"""Entry points that run the spatial analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortmap.models.cleaning import read_clean_rows
from effortmap.sources.tables import read_table
from effortmap.spatial import degree_grid, density, land


def polygon_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record the continent of the land polygon that contains it."""
    shapes = read_table(spark, data_dir, "land_shapes")
    return land.assign_continents_by_outline(read_clean_rows(spark, data_dir), shapes)


def continent_box_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the continent bounding boxes disagree with the land polygons."""
    shapes = read_table(spark, data_dir, "land_shapes")
    return land.audit_continent_boxes(read_clean_rows(spark, data_dir), shapes)


def land_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find land cells with no observations, which reports on sampled cells omit."""
    shapes = read_table(spark, data_dir, "land_shapes")
    return land.compute_coverage_gaps(read_clean_rows(spark, data_dir), shapes)


def settlement_distance_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each cell's observations are from their nearest settlement."""
    settlements = read_table(spark, data_dir, "settlements")
    return land.compute_settlement_distances(
        read_clean_rows(spark, data_dir), settlements
    )


def neighbourhood_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells with their neighbours to distinguish hotspots and coldspots from outliers."""
    return degree_grid.compute_neighbourhood_scores(read_clean_rows(spark, data_dir))


def undersampled_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent undersampled cells into regions that one expedition could cover."""
    return degree_grid.find_undersampled_regions(read_clean_rows(spark, data_dir))


def density_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense clusters of recording sites that make cells oversampled."""
    return density.find_dense_clusters(read_clean_rows(spark, data_dir))


def land_area_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by observations per land area to avoid bias against coasts and high latitudes."""
    shapes = read_table(spark, data_dir, "land_shapes")
    return land.rank_by_land_density(read_clean_rows(spark, data_dir), shapes)


def effort_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spatial autocorrelation of sampling effort by distance in degrees."""
    return degree_grid.compute_correlogram(read_clean_rows(spark, data_dir))


def grid_shift_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells whose bias category changes when the grid origin is shifted."""
    return degree_grid.compute_grid_shift_sensitivity(read_clean_rows(spark, data_dir))
