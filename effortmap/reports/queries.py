"""Entry points that run the sampling bias reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortmap.models.cleaning import read_clean_rows
from effortmap.reports import (
    cells,
    continents,
    contributors,
    effort,
    growth,
    history,
    remedies,
    richness,
    uncertainty,
)
from effortmap.sources.tables import read_table


def zscore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sampled cells by the z-score of their observation count."""
    return cells.compute_zscores(read_clean_rows(spark, data_dir))


def top_undersampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each continent's ten least sampled cells, with ties, as targets for field work."""
    return cells.find_least_sampled_cells(read_clean_rows(spark, data_dir))


def fixed_cut_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify cells by fixed thresholds, so categories are comparable across runs."""
    return cells.classify_by_fixed_cuts(read_clean_rows(spark, data_dir))


def fine_grid_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and classify every cell of the 0.01-degree grid."""
    return cells.rank_fine_grid_cells(read_clean_rows(spark, data_dir))


def grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the bias at four cell sizes, for zooming and to check sensitivity to resolution."""
    return cells.build_bias_pyramid(read_clean_rows(spark, data_dir))


def bias_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bias separately for every taxonomic class."""
    return cells.rank_cells_by_class(read_clean_rows(spark, data_dir))


def continent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows, species and cells per continent, as a first look at new data."""
    return continents.summarize_continents(read_clean_rows(spark, data_dir))


def continent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continent's observation count, average per cell and global share."""
    return continents.compute_shares(read_clean_rows(spark, data_dir))


def continent_bias_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each continent's bias: positive is oversampled, negative is undersampled."""
    return continents.compute_bias_scores(read_clean_rows(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and observations of each bias category, by continent and worldwide."""
    return continents.count_by_category(read_clean_rows(spark, data_dir))


def skew_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and the quartiles of the cell counts, by continent and worldwide."""
    return continents.summarize_skew(read_clean_rows(spark, data_dir))


def monthly_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly time series of observation, species and observer counts per continent."""
    return continents.summarize_by_month(read_clean_rows(spark, data_dir))


def sampling_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the inequality of observation counts across cells, by continent and decade."""
    return continents.compute_inequality(read_clean_rows(spark, data_dir))


def weekday_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each continent's weekend sampling bias."""
    return continents.count_by_weekday(read_clean_rows(spark, data_dir))


def cell_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate species list completeness, to distinguish undersampled from species-poor cells."""
    return richness.estimate_completeness(read_clean_rows(spark, data_dir))


def rarefied_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the species richness of cells, rarefied to 10, 50 and 500 records."""
    return richness.compute_rarefied_richness(read_clean_rows(spark, data_dir))


def richness_effort_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells with more or fewer species than their sampling effort predicts."""
    return richness.fit_richness_to_effort(read_clean_rows(spark, data_dir))


def observer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each cell's records are among its top observers."""
    return effort.compute_observer_shares(read_clean_rows(spark, data_dir))


def cell_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells whose temporal coverage has gaps or is stale."""
    return effort.compute_time_gaps(read_clean_rows(spark, data_dir))


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare countries, with or without data, by observations per area and per capita."""
    countries = read_table(spark, data_dir, "countries")
    return effort.compute_country_coverage(read_clean_rows(spark, data_dir), countries)


def weekly_bias_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly snapshots of the bias report, to track changes in cell categories."""
    return history.build_weekly_history(read_table(spark, data_dir, "occurrences"))


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every cell to at most 27 records, with weights that preserve its total."""
    return remedies.downsample_cells(read_clean_rows(spark, data_dir))


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record weights that balance effort across both cells and calendar months."""
    return remedies.compute_raking_weights(read_clean_rows(spark, data_dir))


def survey_cell_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select twenty undersampled cells for field work that together cover the most species."""
    return remedies.select_survey_cells(read_clean_rows(spark, data_dir))


def publisher_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and species presences that would be lost without each publisher."""
    return contributors.compute_publisher_dependence(read_clean_rows(spark, data_dir))


def observer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track yearly cohort retention, to show whether effort comes from returning observers."""
    return contributors.compute_cohort_retention(read_clean_rows(spark, data_dir))


def coverage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show by year whether additional records still add new cells and species."""
    return growth.compute_cumulative_coverage(read_clean_rows(spark, data_dir))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reporting lag per continent, to distinguish undersampling from late-arriving data."""
    return growth.compute_reporting_lag(read_table(spark, data_dir, "occurrences"))


def outing_list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each continent's outings by list length, to separate casual reports from full lists."""
    return contributors.count_outings_by_list_length(read_clean_rows(spark, data_dir))


def individual_observers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count individual observers in each cell, splitting delimited lists of names."""
    return contributors.count_people_per_cell(read_clean_rows(spark, data_dir))


def category_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how likely each cell is to keep its bias category when observers are resampled."""
    return uncertainty.bootstrap_categories(read_clean_rows(spark, data_dir))
