"""Streaming jobs that update reports and emit alerts as records arrive.

Each job deduplicates by occurrence ID or by cell and species, keeping the first message. Seeded
and previously seen keys live in Spark's state store, so batch cost does not grow with either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.categories import FIXED_THRESHOLDS, bias_category
from effortmap.models.cleaning import silver, filter_valid_records
from effortmap.operators.dedup import rank_top_n_per_key
from effortmap.operators.distribution import with_distribution_stats
from effortmap.operators.parallel import run_in_parallel
from effortmap.operators.tallies import merge_counts
from effortmap.sources.warehouse import Warehouse
from effortmap.streaming.arrivals import ARRIVAL_ORDER
from effortmap.streaming.job import DeduplicatingStreamJob

_CELL_SPECIES_KEYS = ("grid_cell", "species")


class BiasReporter(DeduplicatingStreamJob):
    """Rebuild the per-cell bias report from running counts after every micro-batch.

    Occurrences are deduplicated by ID, keeping the first valid message.
    """

    name = "bias_report"
    key_schema = "occurrence_id string"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.tallies = self._snapshot(
            "tallies", "grid_cell string, species string, count bigint"
        )
        self.report = self._snapshot(
            "report",
            "grid_cell string, total_observations bigint, unique_species bigint,"
            " sampling_zscore double, undersampled_rank bigint, bias_category string",
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return _extract_sightings(stream)

    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        batch_counts = deduped_df.groupBy(*_CELL_SPECIES_KEYS).count()
        self.tallies.write(
            batch_id, merge_counts(self.tallies.read_before(batch_id), batch_counts)
        )
        cell_counts = (
            self.tallies.read()
            .groupBy("grid_cell")
            .agg(
                F.expr("sum(count) AS total_observations"),
                F.expr("count(*) AS unique_species"),
            )
        )
        columns = ["sampling_zscore", "undersampled_rank", "bias_category"]
        self.report.write(
            batch_id,
            with_distribution_stats(cell_counts, "total_observations", columns),
        )

    def result(self) -> DataFrame:
        return self.report.read()


class ThresholdAlerter(DeduplicatingStreamJob):
    """Emit an alert for each message that takes a cell's count past a category's upper bound.

    Occurrences are deduplicated by ID, keeping the first valid message. Seeded IDs are skipped.
    """

    name = "threshold_alerts"
    key_schema = "occurrence_id string"

    def __init__(self, warehouse: Warehouse, cuts: Sequence[int] = FIXED_THRESHOLDS):
        super().__init__(warehouse)
        self.cuts = tuple(cuts)
        self.counts = self._snapshot("counts", "grid_cell string, count bigint")
        self.alerts = self._log(
            "alerts",
            "grid_cell string, threshold int, new_category string, message_id bigint,"
            " received_at timestamp",
        )

    def seed(self, occurrences: DataFrame) -> None:
        """Initialize cell counts from the cleaned records and mark all stored IDs as seen."""
        run_in_parallel(
            self.spark,
            lambda: self.known_keys.write(
                0, occurrences.select("occurrence_id").distinct()
            ),
            lambda: self.counts.write(
                0, silver(occurrences).groupBy("grid_cell").count()
            ),
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return _extract_sightings(stream).drop("species")

    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        prev_counts = self.counts.read_before(batch_id)
        run_in_parallel(
            self.spark,
            lambda: self.alerts.write(
                batch_id, self._crossings(prev_counts, deduped_df)
            ),
            lambda: self.counts.write(
                batch_id,
                merge_counts(prev_counts, deduped_df.groupBy("grid_cell").count()),
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")

    def _crossings(self, prev_counts: DataFrame, deduped_df: DataFrame) -> DataFrame:
        # Limit the ranking per cell: any later message in the batch is past every threshold.
        ranked_df = rank_top_n_per_key(
            deduped_df, ["grid_cell"], ARRIVAL_ORDER, max(self.cuts) + 1, "place"
        )
        return (
            ranked_df.join(prev_counts, "grid_cell", "left")
            .withColumn("reached", F.expr("coalesce(count, 0) + place"))
            .filter(F.col("reached").isin([threshold + 1 for threshold in self.cuts]))
            .select(
                "grid_cell",
                F.expr("int(reached - 1) AS threshold"),
                bias_category("reached", self.cuts).alias("new_category"),
                "message_id",
                "received_at",
            )
        )


class FirstSightingAnnouncer(DeduplicatingStreamJob):
    """Emit one event the first time a species is reported in a cell with no prior record of it."""

    name = "first_sightings"
    key_schema = "grid_cell string, species string"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.known_cells = self._snapshot("known_cells", "grid_cell string")
        self.announced = self._log(
            "announced",
            "grid_cell string, species string, message_id bigint, occurrence_id string,"
            " received_at timestamp, new_cell boolean",
        )

    def seed(self, occurrences: DataFrame) -> None:
        """Initialize the known cells and (cell, species) pairs from the cleaned records."""
        self.known_keys.write(
            0, silver(occurrences).select(*_CELL_SPECIES_KEYS).distinct()
        )
        self.known_cells.write(0, self.known_keys.read().select("grid_cell").distinct())

    def select(self, stream: DataFrame) -> DataFrame:
        return _extract_sightings(stream)

    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        known_cells = self.known_cells.read().withColumn("new_cell", F.lit(False))
        self.announced.write(
            batch_id,
            deduped_df.join(known_cells, "grid_cell", "left").fillna(
                {"new_cell": True}
            ),
        )

    def result(self) -> DataFrame:
        return self.announced.read().drop("batch")


def _extract_sightings(stream: DataFrame) -> DataFrame:
    """Select the cell, species, occurrence ID and arrival columns from valid messages."""
    return filter_valid_records(stream).select(
        *_CELL_SPECIES_KEYS, "occurrence_id", *ARRIVAL_ORDER
    )
