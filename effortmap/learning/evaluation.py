"""Model predictions and their evaluation scores."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions, with the held-out ``metric`` for the model and a naive baseline.

    The scores are None if there was no test data. If there was too little training data,
    ``fitted`` is false and the predictions are placeholders.
    """

    predictions: DataFrame
    metric: str
    score: float | None
    baseline: float | None
    fitted: bool = True

    def reported(self) -> DataFrame:
        """Log the scores and return the predictions."""
        if not self.fitted:
            log.warning("too few rows to fit a model; the predictions are placeholders")
        log.info(
            "held-out %s: %s (baseline: %s)", self.metric, self.score, self.baseline
        )
        return self.predictions
