"""Measure the effect of uneven sampling effort on species and higher taxa."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.dates import decade
from effortmap.functions.grid import has_valid_coordinates
from effortmap.functions.text import UNKNOWN
from effortmap.operators.dedup import mode_per_key
from effortmap.operators.distribution import filter_at_most_median
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import checkpoint

_RANKS = ["kingdom", "taxon_class", "taxon_order", "family"]


def get_threat_statuses(taxa: DataFrame) -> DataFrame:
    """Return each accepted species' ``threat_status``, using the lowest key for duplicate names."""
    return (
        taxa.filter("taxon_rank = 'SPECIES' AND accepted_key IS NULL")
        .groupBy(F.expr("taxon_name AS species"))
        .agg(F.expr("min_by(threat_status, taxon_key) AS threat_status"))
    )


def compute_undersampling_exposure(clean_df: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return each species' threat status and the share of its cells that are undersampled."""
    ranges = checkpoint(clean_df.groupBy("species", "grid_cell").count())
    cell_counts = ranges.groupBy("grid_cell").agg(F.expr("sum(count) AS thin_count"))
    exposure_df = (
        join_lookup(
            ranges,
            filter_at_most_median(cell_counts, "thin_count"),
            ["grid_cell"],
            "left",
        )
        .groupBy("species")
        .agg(
            F.expr("sum(count) AS observations"),
            F.expr("count(*) AS range_cells"),
            F.expr("count(thin_count) AS undersampled_cells"),
            F.expr("count(thin_count) / count(*) AS exposure"),
        )
    )
    return exposure_df.join(get_threat_statuses(taxa), "species", "left").select(
        "species", "threat_status", *exposure_df.columns[1:]
    )


def rollup(clean_df: DataFrame) -> DataFrame:
    """Count observations, species and cells by family, order, class and kingdom, and overall.

    All records of a species use its most frequent classification, as in the species dimension.
    """
    counts = checkpoint(clean_df.groupBy("species", "grid_cell", *_RANKS).count())
    modal_taxonomy = mode_per_key(counts, ["species"], _RANKS, weight="count").fillna(
        UNKNOWN
    )
    return (
        join_lookup(counts.drop(*_RANKS), modal_taxonomy, ["species"])
        .rollup(*_RANKS)
        .agg(
            F.expr(f"{len(_RANKS)} - bit_count(grouping_id()) AS depth"),
            F.expr("sum(count) AS observations"),
            F.expr("count(DISTINCT species) AS unique_species"),
            F.expr("count(DISTINCT grid_cell) AS grid_cells"),
        )
        .fillna("ALL")
        .selectExpr(
            "depth",
            "* EXCEPT (depth)",
            "observations / unique_species AS obs_per_species",
        )
    )


def compute_reporting_rates(clean_df: DataFrame) -> DataFrame:
    """Compute the share of visits to each species' range that recorded the species, per decade.

    A visit is one observer in one cell on one day. Visits are pre-aggregated before the join to
    species ranges, which limits fan-out to one row per species, cell and decade.
    """
    group_keys = ["grid_cell", "decade"]
    visits = checkpoint(
        clean_df.withColumn("decade", decade())
        .groupingSets([group_keys, [*group_keys, "species"]], *group_keys, "species")
        .agg(F.expr("count(DISTINCT struct(observer_key, year, month, day)) AS visits"))
    )
    species_visits = visits.filter("species IS NOT NULL")
    total_visits = visits.filter("species IS NULL").selectExpr(
        *group_keys, "visits AS range_visits"
    )
    ranges = species_visits.select("species", "grid_cell").distinct()
    return (
        join_lookup(ranges, total_visits, ["grid_cell"])
        .unionByName(species_visits, allowMissingColumns=True)
        .groupBy("species", "decade")
        .agg(
            F.expr("sum(range_visits) AS range_visits"),
            F.expr("coalesce(sum(visits), 0) AS species_visits"),
        )
        .withColumn("reporting_rate", F.expr("species_visits / range_visits"))
    )


def compute_seasonality(clean_df: DataFrame) -> DataFrame:
    """Compute each species' raw and effort-corrected share of observations by calendar month.

    ``raw_share`` mostly reflects observer activity. ``corrected_share`` first normalizes each month
    by ``range_observations``, the record count for all species in this species' known cells.
    """
    counts = checkpoint(clean_df.groupBy("species", "grid_cell", "month").count())
    effort = counts.groupBy("grid_cell", "month").agg(F.expr("sum(count) AS of_any"))
    ranges = counts.select("species", "grid_cell").distinct()
    rate_sql = "observations / range_observations"
    return (
        join_lookup(ranges, effort, ["grid_cell"])
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("species", "month")
        .agg(
            F.expr("coalesce(sum(count), 0) AS observations"),
            F.expr("sum(of_any) AS range_observations"),
        )
        .selectExpr(
            "*",
            "observations / sum(observations) OVER (PARTITION BY species) AS raw_share",
            f"{rate_sql} / sum({rate_sql}) OVER (PARTITION BY species) AS corrected_share",
        )
    )


def compute_range_shifts(clean_df: DataFrame, min_years: int = 10) -> DataFrame:
    """Estimate northward shift in degrees per decade for species seen in ``min_years``+ years.

    ``raw_shift`` is the least-squares slope of latitude on year, so it also reflects observer
    movement. ``corrected_shift`` normalizes record weights to sum to one per cell and year across
    all species, so that heavily visited cells do not bias the slope.
    """
    group_keys = ["grid_cell", "year"]
    yearly_stats = checkpoint(
        clean_df.filter(has_valid_coordinates())
        .groupBy("species", *group_keys)
        .agg(F.expr("count(*) AS n"), F.expr("avg(latitude) AS y"))
    )
    effort = yearly_stats.groupBy(*group_keys).agg(F.expr("sum(n) AS of_any"))

    def build_slope_sql(weight: str) -> str:
        terms = ("x", "y", "x * x", "x * y")
        x, y, xx, xy = (f"(sum({weight} * {term}) / sum({weight}))" for term in terms)
        return f"10 * try_divide({xy} - {x} * {y}, {xx} - {x} * {x})"

    return (
        join_lookup(yearly_stats, effort, group_keys)
        .withColumn("x", F.expr("year - 2000D"))
        .groupBy("species")
        .agg(
            F.expr("sum(n) AS observations"),
            F.expr("count(DISTINCT year) AS years"),
            F.expr(f"{build_slope_sql('n')} AS raw_shift"),
            F.expr(f"{build_slope_sql('n / of_any')} AS corrected_shift"),
        )
        .filter(f"years >= {min_years}")
    )
