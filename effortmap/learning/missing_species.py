"""Predict the species most likely to be present but unrecorded in each cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import grid
from effortmap.learning.evaluation import EvaluationResult
from effortmap.operators.dedup import rank_top_n_per_key
from effortmap.operators.joins import join_lookup
from effortmap.operators.lattice import with_cells_around
from effortmap.operators.lineage import checkpoint, materialize_with_metrics

_CELL = ["lat_bin", "lon_bin"]
_PAIR = [*_CELL, "species"]
_NEIGHBOURHOOD_STEPS = 2


def forecast_species(
    clean: DataFrame,
    last_training_year: int = 2022,
    top_n: int = 10,
    min_species: int = 5,
) -> EvaluationResult:
    """Rank each cell's unrecorded species by how often they are recorded in neighbouring cells.

    Lists shorter than ``top_n`` are padded with the most widespread species, which also serve as
    the baseline. Rows after ``last_training_year`` are used only for evaluation.
    """
    pairs = checkpoint(
        clean.groupBy(*_PAIR).agg(
            F.expr(f"count_if(year <= {last_training_year}) AS trained"),
            F.expr(f"any(year > {last_training_year}) AS found_later"),
        )
    )
    training = pairs.filter("trained > 0").drop("found_later")
    cells, max_richness = materialize_with_metrics(
        training.groupBy(*_CELL)
        .agg(F.expr("count(*) AS known"))
        .filter(f"known >= {min_species}"),
        known="coalesce(max(known), 0)",
    )
    # At least top_n of the (known + top_n) most widespread species are unrecorded in a cell.
    widespread = join_lookup(
        cells.selectExpr(
            *_CELL, f"explode(sequence(1, known + {top_n})) AS popularity"
        ),
        _rank_widespread_species(training, max_richness["known"] + top_n),
        ["popularity"],
    )
    neighbour_scores = join_lookup(
        _compute_neighbourhood_scores(training), cells, _CELL, "semi"
    )
    candidates = (
        neighbour_scores.unionByName(widespread, allowMissingColumns=True)
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy(*_PAIR)
        .agg(
            F.expr("sum(evidence) AS evidence"),
            F.expr("min(popularity) AS popularity"),
            F.expr("count_if(trained > 0) > 0 AS recorded"),
            F.expr("count_if(found_later) > 0 AS found_later"),
        )
        .filter("NOT recorded AND coalesce(evidence, popularity) IS NOT NULL")
        .withColumn("method", F.expr("explode(array('model', 'baseline'))"))
        .filter("method = 'model' OR popularity IS NOT NULL")
    )
    order = [
        "if(method = 'model', evidence, NULL) DESC",
        "popularity NULLS LAST",
        "species",
    ]
    ranked, hit_rates = materialize_with_metrics(
        rank_top_n_per_key(candidates, [*_CELL, "method"], order, top_n, "position"),
        model="avg(if(method = 'model', int(found_later), NULL))",
        baseline="avg(if(method = 'baseline', int(found_later), NULL))",
    )
    predictions = ranked.filter("method = 'model'").select(
        grid.grid_cell().alias("grid_cell"), "position", "species", "found_later"
    )
    return EvaluationResult(
        predictions, "hit rate", hit_rates["model"], hit_rates["baseline"]
    )


def _compute_neighbourhood_scores(training: DataFrame) -> DataFrame:
    """Compute the distance-weighted score that each cell's records contribute to its neighbours.

    ``evidence`` is an integer so that its sum, and therefore the ranking, is deterministic.
    """
    return with_cells_around(
        training, _NEIGHBOURHOOD_STEPS, grid.CELL_DEGREES
    ).selectExpr(
        "around.lat_bin",
        "around.lon_bin",
        "species",
        "bigint(1000 * sqrt(trained) / (1 + pow(around.distance, 2))) AS evidence",
    )


def _rank_widespread_species(training: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` species recorded in the most cells, ranked from 1 in ``popularity``."""
    top = (
        training.groupBy("species")
        .count()
        .orderBy(F.desc("count"), "species")
        .limit(top_n)
    )
    return top.selectExpr(
        "species", "row_number() OVER (ORDER BY count DESC, species) AS popularity"
    )
