"""Corrections for uneven sampling effort: downsampling, reweighting and survey planning."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.dedup import top_n_per_key
from effortmap.operators.distribution import filter_at_most_median
from effortmap.operators.lineage import checkpoint, materialize_with_metrics

_MONTHS = range(1, 13)
_PICK_SCHEMA = pa.schema(
    {
        "pick": pa.int32(),
        "grid_cell": pa.string(),
        "observations": pa.int64(),
        "new_species": pa.int64(),
        "covered_species": pa.int64(),
    }
)


def downsample_cells(clean_df: DataFrame, max_per_cell: int = 27) -> DataFrame:
    """Deterministically sample up to ``max_per_cell`` rows per cell.

    The sample weights in each cell sum to its original row count.
    """
    records = clean_df.select("occurrence_id", "grid_cell", "species")
    sampled = top_n_per_key(
        records, ["grid_cell"], ["md5(occurrence_id)", "occurrence_id"], max_per_cell
    )
    # Count species (never null) so that both branches project the same columns. Spark can then
    # reuse the upstream shuffle instead of rescanning the source.
    cell_totals = records.groupBy("grid_cell").agg(F.expr("count(species) AS n"))
    return sampled.join(cell_totals, "grid_cell").selectExpr(
        *records.columns, f"n / least(n, {max_per_cell}) AS weight"
    )


def compute_raking_weights(clean_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute weights that balance cells and calendar months by iterative proportional fitting.

    Each weight is the product of a cell factor and a month factor. Cell factors are derived per
    row from the month factors, so each iteration is one aggregation that collects twelve values.
    """
    month_counts_sql = ", ".join(f"count_if(month = {month})" for month in _MONTHS)
    cells, metrics = materialize_with_metrics(
        clean_df.groupBy("grid_cell").agg(
            F.expr(f"array({month_counts_sql}) AS counts"), F.expr("count(*) AS n")
        ),
        total="coalesce(sum(n), 0)",
        per_cell="coalesce(avg(n), 0)",
    )

    cell_total_sql = " + ".join(f"counts[{m - 1}] * factors[{m - 1}]" for m in _MONTHS)
    cell_factor_sql = f"{metrics['per_cell']!r}D / ({cell_total_sql}) AS cell_factor"
    month_totals_sql = ", ".join(f"sum(cell_factor * counts[{m - 1}])" for m in _MONTHS)

    month_factors = [1.0 for _ in _MONTHS]
    scaled = cells.selectExpr("*", "1D AS cell_factor")
    for _ in range(iterations):
        scaled = cells.selectExpr(
            "*", f"{_array_sql(month_factors)} AS factors", cell_factor_sql
        )
        month_totals = scaled.selectExpr(f"array({month_totals_sql})").collect()[0][0]
        month_target = metrics["total"] / max(sum(map(bool, month_totals)), 1)
        month_factors = [
            month_target / total if total else 0.0 for total in month_totals
        ]
    weight_sql = f"cell_factor * {_array_sql(month_factors)}[i] AS weight"
    return (
        scaled.selectExpr("*", "posexplode(counts) AS (i, observations)")
        .filter("observations > 0")
        .selectExpr("grid_cell", "i + 1 AS month", "observations", weight_sql)
    )


def _array_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"


def select_survey_cells(clean_df: DataFrame, max_cells: int = 20) -> DataFrame:
    """Greedily select undersampled cells to maximise coverage of known species.

    Ties are broken by fewest observations, then by cell name. Each iteration runs one aggregation
    over the uncovered species and collects only the best cell to the driver.
    """
    species_counts = checkpoint(clean_df.groupBy("grid_cell", "species").count())
    cells = species_counts.groupBy("grid_cell").agg(
        F.expr("sum(count) AS observations")
    )
    candidates = checkpoint(
        species_counts.join(filter_at_most_median(cells, "observations"), "grid_cell")
    )
    picks: list[dict] = []
    covered_count = 0
    while len(picks) < max_cells:
        selected = candidates.filter(
            F.col("grid_cell").isin([pick["grid_cell"] for pick in picks])
        )
        best_cell = (
            candidates.join(selected.select("species"), "species", "anti")
            .groupBy("grid_cell", "observations")
            .agg(F.expr("count(*) AS new_species"))
            .orderBy(F.desc("new_species"), "observations", "grid_cell")
            .first()
        )
        if best_cell is None:
            break
        covered_count += best_cell.new_species
        picks.append(
            {
                "pick": len(picks) + 1,
                **best_cell.asDict(),
                "covered_species": covered_count,
            }
        )
    return clean_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(picks, _PICK_SCHEMA)
    )
