"""Contributor reports: publishers, observers, teams and outings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.grid import continent
from effortmap.functions.text import has_named_observer, publisher


def compute_publisher_dependence(clean_df: DataFrame) -> DataFrame:
    """Measure the coverage that would be lost if each publisher withdrew its records.

    ``sole_cells`` counts the publisher's ``grid_cells`` that no other publisher covers. A presence
    is a (cell, species) pair, and ``sole_presences`` counts the ``presences`` that no other
    publisher reports.
    """
    cell_keys = ["institution_code", "grid_cell"]
    # A null species marks a cell-level subtotal. Each window partition has one row per publisher.
    coverage = (
        clean_df.withColumn("institution_code", publisher())
        .groupingSets([cell_keys, [*cell_keys, "species"]], *cell_keys, "species")
        .agg(F.expr("count(*) AS rows"))
        .withColumn(
            "alone", F.expr("count(*) OVER (PARTITION BY grid_cell, species) = 1")
        )
    )
    return coverage.groupBy("institution_code").agg(
        F.expr("sum(rows) FILTER (WHERE species IS NULL) AS observations"),
        F.expr("count_if(species IS NULL) AS grid_cells"),
        F.expr("count_if(species IS NULL AND alone) AS sole_cells"),
        F.expr("count(species) AS presences"),
        F.expr("count(species) FILTER (WHERE alone) AS sole_presences"),
    )


def compute_cohort_retention(clean_df: DataFrame) -> DataFrame:
    """Compute yearly retention of named observers, in cohorts by first active year.

    This distinguishes effort driven by long-term volunteers from effort that relies on turnover.
    """
    return (
        clean_df.filter(has_named_observer())
        .groupBy("observer_key", "year")
        .count()
        .withColumn("first_year", F.expr("min(year) OVER (PARTITION BY observer_key)"))
        .groupBy("first_year", F.expr("year - first_year AS years_later"))
        .agg(F.expr("count(*) AS observers"), F.expr("sum(count) AS observations"))
        .selectExpr(
            "*",
            "observers / max(observers) OVER (PARTITION BY first_year) AS retention",
        )
    )


def count_outings_by_list_length(clean_df: DataFrame) -> DataFrame:
    """Count outings per continent and list length (the number of distinct species recorded).

    An outing is one named observer in one cell on one known day. A short list is a casual report
    and does not imply that other species were absent, so equal record counts do not mean equal
    effort when list lengths differ (Szabo et al., 2010).
    """
    return (
        clean_df.filter(has_named_observer() & F.col("day").isNotNull())
        .groupBy("observer_key", "lat_bin", "lon_bin", "year", "month", "day")
        .agg(
            F.expr("count(DISTINCT species) AS list_length"), F.expr("count(*) AS rows")
        )
        .groupBy(continent().alias("continent"), "list_length")
        .agg(F.expr("count(*) AS outings"), F.expr("sum(rows) AS observations"))
        .selectExpr(
            "*",
            "outings / sum(outings) OVER (PARTITION BY continent) AS share_of_outings",
        )
    )


def count_people_per_cell(clean_df: DataFrame) -> DataFrame:
    """Count distinct ``people`` and ``observer_entries`` in each cell with named observers.

    The bias table treats a list of names delimited by ``|`` or ``;`` as one observer. That counts
    a large team only once, and a small team once for each ordering of its names.
    """
    names_sql = (
        "array_remove(transform(split(observer_key, '[|;]'), name -> trim(name)), '')"
    )
    return (
        clean_df.filter(has_named_observer())
        .select("grid_cell", "observer_key")
        .distinct()
        .selectExpr("grid_cell", f"array_distinct({names_sql}) AS team")
        .selectExpr("grid_cell", "size(team) AS team_size", "team")
        .selectExpr(
            "grid_cell", "team_size", "posexplode_outer(team) AS (place, person)"
        )
        .groupBy("grid_cell", "person")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS entries_led"),
            F.expr("min(team_size) AS smallest_team"),
        )
        .groupBy("grid_cell")
        .agg(
            F.expr("sum(entries_led) AS observer_entries"),
            F.expr("count(person) AS people"),
            F.expr("count_if(smallest_team > 1) AS only_in_teams"),
        )
    )
