"""Taxonomy report queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortmap.models.cleaning import read_clean_rows, filter_valid_records
from effortmap.operators.dedup import top_n_per_key
from effortmap.sources.tables import read_table
from effortmap.taxonomy import names, range_sizes, species, tree, typed_names


def species_bias_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each species' threat status and the undersampled share of its known range."""
    return species.compute_undersampling_exposure(
        read_clean_rows(spark, data_dir), read_table(spark, data_dir, "taxa")
    )


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure taxonomic bias as observations per species, rolled up from family to grand total."""
    return species.rollup(read_clean_rows(spark, data_dir))


def effort_corrected_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting rates per decade to separate abundance trends from sampling effort."""
    return species.compute_reporting_rates(read_clean_rows(spark, data_dir))


def taxon_subtree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's current valid records and their distinct cells in each taxon's subtree."""
    feed = read_table(spark, data_dir, "occurrence_feed")
    latest_df = top_n_per_key(
        feed, ["occurrence_id"], ["last_interpreted DESC", "message_id DESC"]
    )
    return tree.count_by_subtree(
        filter_valid_records(latest_df), read_table(spark, data_dir, "taxa")
    )


def synonym_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map recorded names to accepted names so that synonyms do not count as extra species."""
    return tree.resolve_names(
        read_clean_rows(spark, data_dir), read_table(spark, data_dir, "taxa")
    )


def species_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' monthly distribution, corrected for seasonal sampling effort."""
    return species.compute_seasonality(read_clean_rows(spark, data_dir))


def species_range_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recorded ranges and flag species that appear threatened only due to sparse data."""
    taxa = read_table(spark, data_dir, "taxa")
    return range_sizes.compute_range_sizes(read_clean_rows(spark, data_dir), taxa)


def species_range_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each species' rate of northward range shift, corrected for sampling effort."""
    return species.compute_range_shifts(read_clean_rows(spark, data_dir))


def species_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known species for each unknown name that is a variant or misspelling."""
    return names.match_names(
        read_clean_rows(spark, data_dir), read_table(spark, data_dir, "taxa")
    )


def typed_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match names transcribed from labels to taxa, tolerating typos, accents and annotations."""
    typed_df, taxa = (
        read_table(spark, data_dir, name) for name in ("typed_names", "taxa")
    )
    return typed_names.match_typed_names(typed_df, taxa)
