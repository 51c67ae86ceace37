"""Models with duplicate dimension keys, retained to reconcile reports built that way.

A dimension built from every distinct combination of attributes has multiple rows per key, so
joining it to the fact table causes fan-out. These models reproduce the inflated figures by
multiplying counts, without materialising the duplicated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import dates, grid
from effortmap.models.marts import to_geography_dimension, to_species_dimension
from effortmap.models.metrics import (
    MONTHLY_COLUMNS,
    REGION_COLUMNS,
    with_relative_metrics,
)
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import checkpoint
from effortmap.operators.tallies import count_by_grouping_sets
from effortmap.sources.schemas import TAXONOMY_COLUMNS

_CELL = ["lat_bin", "lon_bin"]
_PLACE = [*_CELL, "country", "state_province"]
_TAXONOMY = ["species", *TAXONOMY_COLUMNS]


def dim_species(staging: DataFrame) -> DataFrame:
    """Return one row per distinct species and taxonomy. ``species_key`` is not unique."""
    return to_species_dimension(staging.select(*_TAXONOMY).distinct())


def dim_geography(staging: DataFrame) -> DataFrame:
    """Return one row per distinct cell, country and province. ``geo_key`` is not unique."""
    return to_geography_dimension(staging.select(*_PLACE).distinct())


def bias_metrics(staging: DataFrame) -> DataFrame:
    """Compute bias metrics per cell and country, including fan-out from both dimensions."""
    locations, taxonomies, species, observers, years = count_by_grouping_sets(
        staging,
        _PLACE,
        _TAXONOMY,
        [*_CELL, "species"],
        [*_CELL, "recorded_by"],
        [*_CELL, "year"],
    )
    combined = (
        _with_inflated_counts(species, taxonomies)
        .unionByName(observers, allowMissingColumns=True)
        .unionByName(years, allowMissingColumns=True)
    )
    cell_stats = combined.groupBy(*_CELL).agg(
        F.expr("sum(inflated) AS inflated"),
        F.expr("count(species) AS unique_species"),
        F.expr("count(recorded_by) AS unique_observers"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
    )
    joined = _count_provinces_per_country(locations).join(cell_stats, _CELL)
    return with_relative_metrics(
        joined.withColumn("total_observations", F.expr("inflated * provinces"))
    )


def monthly_distribution(staging: DataFrame) -> DataFrame:
    """Compute monthly metrics, counting each observation under every country in its cell."""
    keys = [*_CELL, "year", "month"]
    locations, taxonomies, species, observers = count_by_grouping_sets(
        staging, _PLACE, _TAXONOMY, [*keys, "species"], [*keys, "recorded_by"]
    )
    countries = _count_provinces_per_country(locations).select(
        *_CELL, *REGION_COLUMNS, "provinces"
    )
    regions = checkpoint(
        countries.select(*REGION_COLUMNS)
        .distinct()
        .sortWithinPartitions("continent", "hemisphere")
        .withColumn("region", F.monotonically_increasing_id())
    )
    cell_regions = checkpoint(
        countries.join(regions, list(REGION_COLUMNS)).drop(*REGION_COLUMNS)
    )
    totals = (
        _with_inflated_counts(species, taxonomies)
        .groupBy(*keys)
        .agg(F.expr("sum(inflated) AS inflated"))
    )
    entities = species.unionByName(observers, allowMissingColumns=True)
    counts = (
        join_lookup(totals, cell_regions, _CELL)
        .unionByName(
            _count_distinct_per_region(entities, cell_regions), allowMissingColumns=True
        )
        .groupBy("year", "month", "region")
        .agg(
            F.expr("sum(inflated * provinces) AS observations"),
            F.expr("sum(species) AS species_richness"),
            F.expr("sum(observers) AS active_observers"),
        )
        .join(regions, "region")
    )
    enriched = counts.withColumns(
        {"month_name": dates.month_name(), "season": dates.season()}
    )
    return enriched.selectExpr(*MONTHLY_COLUMNS)


def fanout_audit(staging: DataFrame) -> DataFrame:
    """Compare each cell's true observation count with the count after join fan-out."""
    locations, taxonomies, species = count_by_grouping_sets(
        staging, _PLACE, _TAXONOMY, [*_CELL, "species"]
    )
    combined = _with_inflated_counts(species, taxonomies).unionByName(
        locations, allowMissingColumns=True
    )
    cell_stats = combined.groupBy(grid.grid_cell().alias("grid_cell")).agg(
        F.expr("sum(tally) FILTER (WHERE species IS NOT NULL) AS true_observations"),
        F.expr("count_if(species IS NULL) AS geography_rows"),
        F.expr("count_if(species IS NULL) * sum(inflated) AS inflated_observations"),
    )
    return cell_stats.withColumn(
        "inflation", F.expr("inflated_observations / true_observations")
    )


def _with_inflated_counts(
    species_counts: DataFrame, taxonomies: DataFrame
) -> DataFrame:
    """Add ``inflated``: each species' ``tally`` multiplied by its number of dimension rows."""
    variant_counts = taxonomies.groupBy("species").agg(F.expr("count(*) AS variants"))
    return join_lookup(species_counts, variant_counts, ["species"]).withColumn(
        "inflated", F.expr("tally * variants")
    )


def _count_distinct_per_region(
    entities: DataFrame, cell_regions: DataFrame
) -> DataFrame:
    """Return partial distinct counts of ``species`` and ``observers`` per month and ``region``.

    The caller must sum them. A dense cell can map to hundreds of regions, so each species or
    observer carries its regions as 64-bit bitmasks instead of being duplicated per region.
    Rows with identical bitmasks are aggregated before the masks are exploded.
    """
    region_masks = cell_regions.groupBy(*_CELL, F.expr("region div 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(region % 64))) AS bits")
    )
    return (
        join_lookup(entities, region_masks, _CELL)
        .groupBy("year", "month", "word", "species", "recorded_by")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy("year", "month", "word", "bits")
        .agg(
            F.expr("count(species) AS species"),
            F.expr("count(recorded_by) AS observers"),
        )
        .withColumn("bit", F.expr("explode(sequence(0, 63))"))
        .filter("getbit(bits, bit) = 1")
        .selectExpr(
            "year", "month", "word * 64 + bit AS region", "species", "observers"
        )
    )


def _count_provinces_per_country(locations: DataFrame) -> DataFrame:
    """Aggregate geography rows by cell and country, with the row count in ``provinces``."""
    countries = to_geography_dimension(locations).drop("state_province")
    return countries.groupBy(*countries.columns).agg(F.expr("count(*) AS provinces"))
