"""Species range maps corrected for sampling bias.

A species is recorded in a cell if it is both present and detected (MacKenzie et al., 2002).
Detection probability is derived from the cell's record count across all species, a target-group
measure of effort (Phillips et al., 2009), and from the species' share of records in the cells where
it was observed. Occupancy probability comes from a single logistic model over all species. A
non-detection is therefore weak evidence of absence in a cell with few records, and strong evidence
in a cell with many.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import grid
from effortmap.learning.evaluation import EvaluationResult
from effortmap.operators.joins import join_lookup
from effortmap.operators.lattice import with_cells_around
from effortmap.operators.lineage import checkpoint, materialize_with_metrics
from effortmap.operators.parallel import run_in_parallel
from effortmap.session import shuffle_partitions
from effortmap.spatial.land import compute_land_per_grid_cell

_CELL = ["lat_bin", "lon_bin"]
_FEATURES = ("intercept", "local_range", "global_range", "land_share", "access")
_NEIGHBOURHOOD_STEPS = 2

# A cell's weight in its neighbours' features is its record count, capped at this value.
_FULL_WEIGHT_THRESHOLD = 30

# Pseudo-count that shrinks each neighbourhood estimate toward the global estimate.
_PRIOR_RECORDS = 5

_L2_PENALTY = 1.0
_MAX_ITERATIONS = 25
_TOLERANCE = 0.01

# Every fifth diagonal of grid cells is held out from training.
_HOLDOUT_CONDITION = f"pmod((lat_bin + lon_bin) div {grid.CELL_DEGREES}, 5) = 0"


def presence_probabilities(
    clean: DataFrame,
    shapes: DataFrame,
    settlements: DataFrame,
    max_examples: int = 500_000,
) -> EvaluationResult:
    """Compute the record count and three probabilities for every species and land grid cell.

    ``occupancy_probability`` is the model's estimate from the surrounding cells, with population
    held constant. ``detection_probability`` is the probability that the species would be recorded
    in the cell if present. ``presence_probability`` is the posterior given the observations: it is
    1 where the species was recorded, and elsewhere decreases as sampling effort increases.

    The model is fitted on a systematic sample of about ``max_examples`` (species, sampled cell)
    pairs. Holdout cells are excluded from both the training pairs and their features. The model is
    evaluated on all holdout pairs, with each species' prevalence in the training cells as baseline.
    """
    counts = checkpoint(
        clean.filter(grid.in_degree_grid()).groupBy(*_CELL, "species").count()
    )
    land_cells, land_metrics = materialize_with_metrics(
        _build_land_cells(counts, shapes, settlements),
        training=f"count_if(cell_records > 0 AND NOT {_HOLDOUT_CONDITION})",
        access="coalesce(avg(if(cell_records > 0, access, NULL)), 0)",
    )
    sampled = land_cells.filter("cell_records > 0")
    train_features, full_features = run_in_parallel(
        clean.sparkSession,
        lambda: _RangeFeatures(counts.filter(f"NOT {_HOLDOUT_CONDITION}")),
        lambda: _RangeFeatures(counts),
    )
    stride = max(
        math.ceil(train_features.n_species * land_metrics["training"] / max_examples), 1
    )
    examples, metrics = materialize_with_metrics(
        train_features.about(
            sampled.filter(f"NOT {_HOLDOUT_CONDITION}"), counts, stride
        ).selectExpr(*_FEATURES, "detection", "recorded"),
        rows="count(*)",
    )
    occupancy = _occupancy_sql(_fit(examples))

    estimates = (f"detection * {occupancy}", "prevalence")
    brier = (f"avg(pow(recorded - {estimate}, 2))" for estimate in estimates)
    scores = (
        train_features.about(sampled.filter(_HOLDOUT_CONDITION), counts)
        .selectExpr(*brier)
        .first()
    )
    undetected = "occupancy_probability * (1 - detection)"
    predictions = (
        full_features.about(
            land_cells.withColumn("access", F.lit(land_metrics["access"])), counts
        )
        .withColumn("occupancy_probability", F.expr(occupancy))
        .select(
            "species",
            grid.grid_cell().alias("grid_cell"),
            "observations",
            "occupancy_probability",
            F.expr("detection AS detection_probability"),
            F.expr(
                f"if(observations > 0, 1, {undetected} / ({undetected} + 1 - occupancy_probability))"
                " AS presence_probability"
            ),
        )
    )
    return EvaluationResult(
        predictions, "Brier score", *scores, fitted=metrics["rows"] > 0
    )


class _RangeFeatures:
    """Local and global range features derived from record counts per cell and species."""

    def __init__(self, counts: DataFrame):
        cells, self._world = materialize_with_metrics(
            counts.groupBy(*_CELL).agg(
                F.expr("sum(count) AS records"),
                F.expr(f"least(sum(count), {_FULL_WEIGHT_THRESHOLD}) AS voice"),
            ),
            cells="greatest(count(*), 1)",
            voices="coalesce(sum(voice), 1)",
        )
        weighted_counts = counts.join(F.broadcast(cells), _CELL).withColumn(
            "votes", F.expr("voice * count / records")
        )
        self._species, metrics = materialize_with_metrics(
            weighted_counts.groupBy("species")
            .agg(
                F.expr("sum(count) / (sum(records) + 1) AS share"),
                F.expr("sum(votes) / sum(voice) AS vote_share"),
                F.expr(f"sum(voice) / {self._world['voices']} AS reach"),
                F.expr(f"count(*) / {self._world['cells']} AS prevalence"),
            )
            .repartition(shuffle_partitions(counts.sparkSession), "species"),
            species="count(*)",
        )
        self.n_species = metrics["species"]
        self._votes = checkpoint(
            _weighted_neighbour_sum(weighted_counts, "votes", "species")
        )
        self._voices = _weighted_neighbour_sum(cells, "voice")

    def about(self, cells: DataFrame, counts: DataFrame, stride: int = 1) -> DataFrame:
        """Return features and ``observations`` for each species in every ``stride``-th cell.

        The two range features estimate the fraction of the neighbourhood, and of the world, within
        the species' range. A cell's own records are excluded from its neighbourhood.
        """
        indexed_cells, metrics = materialize_with_metrics(
            cells.join(self._voices, _CELL, "left").selectExpr(
                "*", "row_number() OVER (ORDER BY lat_bin, lon_bin) AS number"
            ),
            last="count(*)",
        )
        indices = f"sequence(-int(pmod(xxhash64(species), {stride})), {metrics['last']}, {stride})"
        species_cells = self._species.selectExpr("*", f"explode({indices}) AS number")
        join_keys = ["species", *_CELL]
        observed = self._votes.join(counts, join_keys, "full").join(
            F.broadcast(cells), _CELL, "semi"
        )
        local_range = f"(votes / vote_share + {_PRIOR_RECORDS} * reach) / (voice + {_PRIOR_RECORDS})"
        return (
            join_lookup(
                species_cells.join(F.broadcast(indexed_cells), "number"),
                observed,
                join_keys,
                "left",
            )
            .fillna(0)
            .selectExpr(
                "*",
                "count AS observations",
                "double(count > 0) AS recorded",
                "least(-expm1(cell_records * log1p(-share)), 0.999) AS detection",
                "1D AS intercept",
                f"ln(least({local_range}, 1)) AS local_range",
                "ln(reach) AS global_range",
            )
        )


def _weighted_neighbour_sum(cells: DataFrame, value_col: str, *keys: str) -> DataFrame:
    """Sum ``value_col`` over each cell's neighbours, weighted by inverse squared distance."""
    return (
        cells.select(*keys, *_CELL, value_col)
        .transform(with_cells_around, _NEIGHBOURHOOD_STEPS, grid.CELL_DEGREES)
        .filter("around.distance > 0")
        .groupBy(*keys, "around.lat_bin", "around.lon_bin")
        .agg(F.expr(f"sum({value_col} / pow(around.distance, 2)) AS {value_col}"))
    )


def _build_land_cells(
    counts: DataFrame, shapes: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return the land grid cells (at most 2,592) with their record counts and log population."""
    population = (
        settlements.filter(grid.in_degree_grid())
        .withColumns(grid.cell_bins())
        .groupBy(*_CELL)
        .agg(F.expr("log10(1 + sum(greatest(double(population), 0))) AS access"))
    )
    records = counts.groupBy(*_CELL).agg(F.expr("sum(count) AS cell_records"))
    land = compute_land_per_grid_cell(shapes)
    return land.join(population, _CELL, "left").join(records, _CELL, "left").fillna(0)


def _occupancy_sql(weights: Mapping[str, float]) -> str:
    """Build the SQL expression for occupancy probability from the feature columns."""
    return f"1 / (1 + exp(-({' + '.join(f'{w!r}D * {name}' for name, w in weights.items())})))"


def _fit(examples: DataFrame) -> dict[str, float]:
    """Maximise the ridge-penalised likelihood by Fisher scoring, one aggregation per iteration."""
    n_features = len(_FEATURES)
    agg_exprs = [f"sum(pull * {a})" for a in _FEATURES]
    agg_exprs += [f"sum(curvature * {a} * {b})" for a in _FEATURES for b in _FEATURES]
    weights = np.zeros(n_features)
    for _ in range(_MAX_ITERATIONS):
        terms = examples.selectExpr(
            "*",
            f"{_occupancy_sql(dict(zip(_FEATURES, weights.tolist())))} AS lives",
            "(1 - lives) / (1 - lives * detection) AS doubt",
            "(recorded - lives * detection) * doubt AS pull",
            "lives * detection * (1 - lives) * doubt AS curvature",
        )
        totals = np.array(
            [total or 0.0 for total in terms.selectExpr(*agg_exprs).first()]
        )
        information = totals[n_features:].reshape(
            n_features, n_features
        ) + _L2_PENALTY * np.eye(n_features)
        step = np.linalg.solve(information, totals[:n_features] - _L2_PENALTY * weights)
        weights += step / max(abs(step).max() / 2, 1)
        if abs(step).max() < _TOLERANCE:
            break
    return dict(zip(_FEATURES, weights.tolist()))
