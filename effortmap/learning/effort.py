"""Model the expected recording effort from population and location."""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations_with_replacement

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.sphere import AXES, unit_vector
from effortmap.learning.evaluation import EvaluationResult
from effortmap.operators.lineage import materialize_with_metrics
from effortmap.operators.parallel import run_in_parallel
from effortmap.spatial.degree_grid import (
    CELL_KEYS,
    bin_to_degree_grid,
    count_by_degree_cell,
)

FOLDS = 5

# Per-cell settlement features, plus a smooth quadratic spatial trend over the globe.
_FEATURES = (
    "log1p(people)",
    "pow(log1p(people), 2)",
    "ln(towns)",
    *(f"centre.{axis}" for axis in AXES),
    *(f"centre.{a} * centre.{b}" for a, b in combinations_with_replacement(AXES, 2)),
)


def expected_effort(clean: DataFrame, settlements: DataFrame) -> EvaluationResult:
    """Predict ln(1 + observations) for each inhabited one-degree cell using ridge regression.

    Cross-validation folds are built from five-degree blocks to limit leakage between neighbouring
    cells. Each cell is predicted by a model trained on the other folds. A large negative residual
    marks a cell that is heavily undersampled for its population. With fewer than two folds no
    model can be trained: all predictions are 0 and ``fitted`` is false.
    """
    inhabited = (
        bin_to_degree_grid(settlements)
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr("count(*) AS towns"),
            F.expr("sum(greatest(double(population), 0)) AS people"),
        )
        .withColumn("centre", unit_vector("lat_bin + 0.5D", "lon_bin + 0.5D"))
    )
    cells, metrics = materialize_with_metrics(
        inhabited.join(F.broadcast(count_by_degree_cell(clean)), CELL_KEYS, "left")
        .fillna({"observations": 0})
        .withColumns(
            {
                "fold": F.expr(
                    f"int(pmod(floor(lat_bin / 5) + floor(lon_bin / 5), {FOLDS}))"
                ),
                "label": F.expr("log1p(observations)"),
                "features": array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")),
            }
        ),
        folds="collect_set(fold)",
    )
    fitted = len(metrics["folds"]) > 1
    if not fitted:
        predicted = cells.withColumn("prediction", F.lit(0.0))
    else:
        fold_tasks = (partial(_predict_fold, cells, fold) for fold in metrics["folds"])
        predicted = reduce(
            DataFrame.union, run_in_parallel(clean.sparkSession, *fold_tasks)
        )
    predictions, mse = materialize_with_metrics(
        predicted.selectExpr(
            *CELL_KEYS,
            "fold",
            "observations",
            "prediction AS predicted",
            "label - prediction AS residual",
        ),
        model="avg(residual * residual)",
        mean_only="var_pop(predicted + residual)",
    )
    scores = mse["model"], mse["mean_only"]
    return EvaluationResult(predictions, "mean squared error", *scores, fitted)


def _predict_fold(cells: DataFrame, fold: int) -> DataFrame:
    model = LinearRegression(solver="normal", regParam=0.001).fit(
        cells.filter(f"fold != {fold}")
    )
    return model.transform(cells.filter(f"fold = {fold}"))
