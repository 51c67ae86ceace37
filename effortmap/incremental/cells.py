"""Incremental per-cell metrics that re-aggregate only the cells affected by changed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.incremental.versions import VersionedTable, messages_to_versions
from effortmap.models.cleaning import VERSION_SQL, enrich_where_valid
from effortmap.operators.distribution import with_distribution_stats
from effortmap.operators.lineage import checkpoint
from effortmap.operators.tallies import merge_counts
from effortmap.reports.cells import count_observations_and_species
from effortmap.sources.batches import Snapshot
from effortmap.sources.warehouse import Warehouse


class CellMetrics:
    """Maintain per-cell metrics in three tables, each updated incrementally from the previous one.

    ``records`` maps each id to the cell and species it is counted under, if any.
    ``tallies`` stores row counts per cell and species, which, unlike distinct counts, can be
    decremented. ``metrics`` stores one row per sampled cell.
    """

    def __init__(self, warehouse: Warehouse):
        self.records = VersionedTable(
            warehouse,
            "current.counted",
            "occurrence_id string, grid_cell string, species string",
            tracked=["grid_cell", "species"],
        )
        self.tallies = Snapshot(
            warehouse.spark,
            warehouse.home("current.cell_tallies"),
            "grid_cell string, species string, count bigint",
        )
        self.metrics = Snapshot(
            warehouse.spark,
            warehouse.home("current.cell_metrics"),
            "grid_cell string, total_observations bigint, unique_species bigint,"
            " bias_category string",
        )

    def seed(self, occurrences: DataFrame) -> None:
        """Seed the counts from valid rows.

        Each id's version timestamp comes from its latest row, even if that row is invalid.
        """
        self.records.seed(
            enrich_where_valid(occurrences)
            .groupBy("occurrence_id")
            .agg(
                F.expr(
                    "max_by(struct(grid_cell, species),"
                    f" if(grid_cell IS NULL, NULL, {VERSION_SQL})) AS clean"
                ),
                F.expr("max(ingested_at) AS version_at"),
            )
            .select("occurrence_id", "clean.*", "version_at")
        )
        if self.metrics.last_batch() is None:
            self._recount(
                0, self.records.read().selectExpr("grid_cell", "species", "1 AS change")
            )

    def apply(self, feed: DataFrame) -> None:
        """Apply messages newer than the stored records, and complete any unfinished batches."""
        change_log = self.records.changes
        self.records.merge(
            change_log.next_batch(), enrich_where_valid(messages_to_versions(feed))
        )
        last_applied_batch = self.metrics.last_batch() or 0
        for batch_id in change_log.batches():
            if batch_id > last_applied_batch:
                deltas = change_log.read([batch_id]).selectExpr(
                    "stack(2, grid_cell, species, 1, previous.grid_cell, previous.species, -1)"
                    " AS (grid_cell, species, change)"
                )
                self._recount(batch_id, deltas)

    def _recount(self, batch_id: int, deltas: DataFrame) -> None:
        """Apply signed count deltas to ``tallies`` and re-aggregate the affected cells."""
        net_deltas = checkpoint(
            deltas.filter("grid_cell IS NOT NULL")
            .groupBy("grid_cell", "species")
            .agg(F.expr("sum(change) AS count"))
        )
        self.tallies.write(
            batch_id,
            merge_counts(self.tallies.read_before(batch_id), net_deltas).filter(
                "count > 0"
            ),
        )

        affected_cells = net_deltas.select("grid_cell").distinct()
        updated_metrics = count_observations_and_species(
            self.tallies.read().join(affected_cells, "grid_cell", "semi"),
            "grid_cell",
            weight="count",
        )
        unaffected_metrics = self.metrics.read_before(batch_id).join(
            affected_cells, "grid_cell", "anti"
        )
        cells = checkpoint(
            updated_metrics.unionByName(unaffected_metrics.drop("bias_category"))
        )
        self.metrics.write(
            batch_id,
            with_distribution_stats(cells, "total_observations", ["bias_category"]),
        )
