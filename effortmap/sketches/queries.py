"""Entry points for running approximate reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortmap.models.cleaning import read_clean_rows
from effortmap.sketches import summaries
from effortmap.sketches.similar_cells import find_similar_cells
from effortmap.sources.warehouse import Warehouse


def approx_cell_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct species and observer counts per cell without shuffling their names."""
    return summaries.estimate_cell_distincts(read_clean_rows(spark, data_dir))


def approx_cell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate category cut points for the 0.01-degree grid, by continent and worldwide."""
    return summaries.estimate_fine_cell_quantiles(read_clean_rows(spark, data_dir))


def sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per cell and year, then roll them up into coarser distinct counts."""
    sketches = summaries.cell_year_sketches(read_clean_rows(spark, data_dir))
    return summaries.roll_up_sketches(
        Warehouse.private(spark).replace(summaries.SKETCH_TABLE, sketches)
    )


def approx_frequent_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the species with at least 1% of a continent's records, in bounded memory."""
    return summaries.find_frequent_species(read_clean_rows(spark, data_dir))


def approx_similar_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each one-degree cell's approximate nearest neighbour by species set similarity."""
    return find_similar_cells(read_clean_rows(spark, data_dir))
