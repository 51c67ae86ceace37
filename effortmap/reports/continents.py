"""Summary metrics per continent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import dates, grid
from effortmap.operators.distribution import (
    compute_count_distribution,
    with_distribution_stats,
)
from effortmap.operators.lineage import checkpoint
from effortmap.reports.cells import count_by_cell, compute_zscores

_COUNT_COLUMN = "total_observations"
_GLOBAL_SHARE_SQL = "100 * observations / sum(observations) OVER () AS pct_of_global"


def summarize_continents(clean_df: DataFrame) -> DataFrame:
    """Count rows, species and cells per continent, largest first. Antarctica maps to ``Other``."""
    return (
        clean_df.groupBy("lat_bin", "lon_bin", "species")
        .count()
        .groupBy(grid.continent(antarctica=False).alias("continent"))
        .agg(
            F.expr("sum(count) AS observations"),
            F.expr("count(DISTINCT species) AS unique_species"),
            F.expr("count(DISTINCT lat_bin, lon_bin) AS grid_cells"),
        )
        .orderBy(F.desc("observations"), "continent")
    )


def compute_shares(clean_df: DataFrame) -> DataFrame:
    """Compute each continent's observation count, average per sampled cell and global share."""
    return (
        count_by_cell(clean_df)
        .groupBy("continent")
        .agg(
            F.expr(f"sum({_COUNT_COLUMN}) AS observations"),
            F.expr("count(*) AS grid_cells"),
        )
        .selectExpr("*", "observations / grid_cells AS avg_per_cell", _GLOBAL_SHARE_SQL)
    )


def compute_bias_scores(clean_df: DataFrame) -> DataFrame:
    """Compute a signed bias score per continent as the sum of its cells' z-scores.

    The score is the surplus or deficit of observations relative to a uniform distribution over all
    sampled cells, in standard deviations of the cell counts. Scores sum to zero, and are all zero
    if every cell has the same count. ``mean_zscore`` is the score per cell, for comparing
    continents of different sizes.
    """
    return (
        compute_zscores(clean_df)
        .groupBy("continent")
        .agg(
            F.expr(f"sum({_COUNT_COLUMN}) AS observations"),
            F.expr("count(*) AS grid_cells"),
            F.expr(f"avg({_COUNT_COLUMN}) AS avg_per_cell"),
            F.expr("coalesce(avg(sampling_zscore), 0) AS mean_zscore"),
            F.expr("coalesce(sum(sampling_zscore), 0) AS bias_score"),
        )
    )


def count_by_category(clean_df: DataFrame) -> DataFrame:
    """Count cells and observations in each global bias category, per continent and worldwide."""
    cells = with_distribution_stats(
        checkpoint(count_by_cell(clean_df)), _COUNT_COLUMN, ["bias_category"]
    )
    return (
        cells.withColumn("region", grid.explode_regions())
        .groupBy("region", "bias_category")
        .agg(
            F.expr("count(*) AS grid_cells"),
            F.expr(f"sum({_COUNT_COLUMN}) AS observations"),
            F.expr(f"min({_COUNT_COLUMN}) AS min_observations"),
            F.expr(f"max({_COUNT_COLUMN}) AS max_observations"),
        )
        .selectExpr(
            "*",
            "100 * grid_cells / sum(grid_cells) OVER (PARTITION BY region) AS pct_of_cells",
        )
    )


def summarize_skew(clean_df: DataFrame) -> DataFrame:
    """Summarize cell counts (mean, standard deviation, quartiles) per continent and worldwide."""
    cells = count_by_cell(clean_df).withColumn("region", grid.explode_regions())
    return (
        compute_count_distribution(cells, _COUNT_COLUMN, ["region"])
        .filter("above = 0")
        .selectExpr(
            "region",
            "size AS grid_cells",
            "mean AS mean_obs",
            "std AS std_obs",
            "p25",
            "p50",
            "p75",
            f"{_COUNT_COLUMN} AS max_obs",
            "mean / p50 AS mean_to_median",
        )
    )


def summarize_by_month(clean_df: DataFrame) -> DataFrame:
    """Count observations, species and observers per month and continent, with the monthly share."""
    return (
        clean_df.groupBy("year", "month", grid.continent().alias("continent"))
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("count(DISTINCT species) AS species_richness"),
            F.expr("count(DISTINCT observer_key) AS active_observers"),
        )
        .selectExpr(
            "*",
            "100 * observations / sum(observations) OVER (PARTITION BY year, month)"
            " AS pct_of_month",
        )
    )


def compute_inequality(clean_df: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of cell counts per continent and decade.

    Cells with equal counts are grouped, since their rank weights can be summed in closed form.
    """
    group_keys = ["continent", "decade"]
    cells = (
        clean_df.groupBy("lat_bin", "lon_bin", dates.decade().alias("decade"))
        .agg(F.expr("count(*) AS n"))
        .withColumn("continent", grid.continent())
    )
    top_decile_cells_sql = "least(tied, greatest((size + 9) div 10 - above, 0))"
    return (
        compute_count_distribution(cells, "n", group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("max(total) AS observations"),
            F.expr("max(size) AS grid_cells"),
            F.expr(
                "sum(double(n * tied) * (below - above)) / max(size) / max(total) AS gini"
            ),
            F.expr(f"sum(n * {top_decile_cells_sql}) / max(total) AS top_decile_share"),
        )
    )


def count_by_weekday(clean_df: DataFrame) -> DataFrame:
    """Count observations per continent and weekday (1 is Monday, 0 is undated).

    ``effort_ratio`` compares each count with a uniform distribution over the week.
    """
    with_parsed_date = clean_df.withColumn(
        "written", dates.parse_iso_date("event_date")
    )
    return (
        with_parsed_date.groupBy(
            grid.continent().alias("continent"),
            F.expr("coalesce(weekday(written) + 1, 0) AS weekday"),
        )
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("nullif(count(written), 0) AS dated"),
        )
        .withColumn(
            "effort_ratio",
            F.expr("7 * dated / sum(dated) OVER (PARTITION BY continent)"),
        )
        .drop("dated")
    )
