"""Build the warehouse layer by layer, and resume interrupted builds."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from effortmap.models.marts import DIMENSIONS, preaggregate_dimensions
from effortmap.models.registry import MODELS, build_model, read_model
from effortmap.operators.parallel import run_in_parallel
from effortmap.sources.editions import VersionedStore
from effortmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each layer's steps run in order; models within a step are built in parallel. The fact table is
# built after its dimensions so that readers never see an orphaned foreign key.
LAYERS = {
    "bronze": [["bronze_build"]],
    "silver": [["silver_build"]],
    "staging": [["staging_view"]],
    "marts": [list(DIMENSIONS), ["fact_observations"]],
    "metrics": [["bias_metrics", "monthly_distribution"]],
}
LAYER_OF = {
    model: layer for layer, steps in LAYERS.items() for step in steps for model in step
}

RETRIES = 2

ModelHook = Callable[[str], None]


class BuildStopped(Exception):
    """Raised by a hook to abort a build immediately, without retries."""


def build_layer(
    warehouse: Warehouse,
    layer: str,
    raw: DataFrame | None = None,
    before_model: ModelHook | None = None,
) -> None:
    """Rebuild one layer's models from the stored upstream layers. Bronze requires ``raw``."""
    if layer == "bronze" and raw is None:
        raise ValueError("the bronze layer is built from raw records")
    for step in LAYERS[layer]:
        if step == list(DIMENSIONS):
            build_dimensions(warehouse, before_model)
        else:
            _build_in_parallel(warehouse, step, {"bronze_build": raw}, before_model)


def build_dimensions(
    warehouse: Warehouse, before_model: ModelHook | None = None
) -> None:
    """Rebuild the three dimension tables from a single scan of the staging view."""
    aggregates = preaggregate_dimensions(read_model(warehouse, "staging_view"))
    _build_in_parallel(warehouse, list(aggregates), aggregates, before_model)


def _build_in_parallel(
    warehouse: Warehouse,
    model_names: Sequence[str],
    inputs: Mapping[str, DataFrame | None],
    before_model: ModelHook | None,
) -> None:
    """Build models in parallel from ``inputs``, falling back to their stored upstream models."""

    def build(name: str) -> None:
        if before_model:
            before_model(name)
        build_model(warehouse, name, *([inputs[name]] if name in inputs else []))
        log.info("built %s", name)

    run_in_parallel(warehouse.spark, *(partial(build, name) for name in model_names))


class ResumableBuild:
    """A full warehouse build that persists its progress after each layer.

    Rerunning with the same ``build_id`` skips completed layers and rebuilds the rest.
    A different id starts again from bronze.
    """

    def __init__(
        self, warehouse: Warehouse, build_id: str, retry_delay_seconds: float = 0
    ):
        self.warehouse = warehouse
        self.build_id = build_id
        self.retry_delay_seconds = retry_delay_seconds
        self._recorded = VersionedStore(warehouse.spark, f"{warehouse.root}/_progress")

    def finished_layers(self) -> dict[str, int]:
        """Map each layer that needs no rebuild to the number of the run that built it."""
        recorded = self._progress()["layers"]
        finished = {}
        for layer in LAYERS:
            tables = (
                MODELS[model].table for model in LAYER_OF if LAYER_OF[model] == layer
            )
            if layer not in recorded or not all(map(self.warehouse.has, tables)):
                break
            finished[layer] = recorded[layer]
        return finished

    def run(self, raw: DataFrame, before_model: ModelHook | None = None) -> None:
        """Build the unfinished layers in order. The run fails if a layer exhausts its retries."""
        run_number = self._progress()["runs"] + 1
        finished = self.finished_layers()
        self._record(run_number, finished)
        for layer in LAYERS:
            if layer not in finished:
                self._with_retries(
                    partial(build_layer, self.warehouse, layer, raw, before_model)
                )
                finished[layer] = run_number
                self._record(run_number, finished)

    def _with_retries(self, build: Callable[[], None]) -> None:
        for retries_left in range(RETRIES, -1, -1):
            try:
                return build()
            except Exception as error:
                if isinstance(error, BuildStopped) or not retries_left:
                    raise
                log.warning("a layer failed and is tried again: %s", error)
                time.sleep(self.retry_delay_seconds)

    def _progress(self) -> dict:
        progress = self._recorded.notes()
        if progress.get("build_id") != self.build_id:
            return {"runs": 0, "layers": {}}
        return progress

    def _record(self, run_count: int, layers: dict[str, int]) -> None:
        self._recorded.note(build_id=self.build_id, runs=run_count, layers=layers)
