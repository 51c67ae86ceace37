"""Backfill additional years into a year-partitioned silver table without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame

from effortmap.models.cleaning import silver
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import materialize_with_metrics, spill
from effortmap.session import YearRange
from effortmap.sources.editions import CommittedVersion, VersionedStore
from effortmap.sources.warehouse import TableNotBuilt, Warehouse


class YearlySilver:
    """A silver table partitioned by observation year."""

    def __init__(self, warehouse: Warehouse, table: str = "lake.silver_by_year"):
        self.warehouse = warehouse
        self.table = table

    def is_built(self) -> bool:
        """Return whether a build of the table has completed."""
        try:
            return bool(self._state())
        except TableNotBuilt:
            return False

    def read(self) -> DataFrame:
        """Read the table from the warehouse."""
        return self.warehouse.read(self.table)

    def build(self, records: DataFrame, years: YearRange) -> None:
        """Build the full table, replacing any existing data."""
        self.warehouse.replace(self.table, silver(records, years), partition_by="year")
        self._states().note(years=years)

    def widen(self, records: DataFrame, years: YearRange) -> list[int]:
        """Backfill more years from the same source records and return the rewritten years.

        Only records from the added years are cleaned. If one of their ids already exists under an
        earlier year, it moves to the later partition. All changed partitions are staged before any
        is overwritten, so the next call can complete an interrupted backfill.
        """
        recovered_years = self._finish_pending()
        stored_years = YearRange(*self._state().notes["years"])
        if years.first > stored_years.first or years.last < stored_years.last:
            raise ValueError(
                f"{years} does not include the stored {stored_years}; build the table anew"
            )

        existing = self.read()
        incoming = spill(
            silver(
                records.filter(
                    f"year < {stored_years.first} OR year > {stored_years.last}"
                ),
                years,
            )
        )
        matched = join_lookup(
            existing, incoming.select("occurrence_id"), ["occurrence_id"], "semi"
        )
        previous_years = matched.selectExpr("occurrence_id", "year AS former")
        upserts, metrics = materialize_with_metrics(
            incoming.join(previous_years, "occurrence_id", "left").filter(
                "former IS NULL OR former < year"
            ),
            spill,
            years="array_union(collect_set(year), collect_set(former))",
        )
        if metrics["years"]:
            affected = existing.filter(existing["year"].isin(list(metrics["years"])))
            superseded_ids = upserts.filter("former IS NOT NULL").select(
                "occurrence_id"
            )
            unchanged = join_lookup(affected, superseded_ids, ["occurrence_id"], "anti")
            writer = unchanged.unionByName(upserts.drop("former")).write.mode(
                "overwrite"
            )
            self._states().publish(
                writer.parquet, years=years, pending=list(metrics["years"])
            )
        else:
            self._states().note(years=years)
        return sorted({*recovered_years, *self._finish_pending()})

    def _finish_pending(self) -> list[int]:
        state = self._state()
        if pending_years := state.notes.get("pending", []):
            staged = self.warehouse.spark.read.schema(self.read().schema).parquet(
                state.folder
            )
            self.warehouse.replace_partitions(self.table, staged, pending_years)
            self._states().note(years=state.notes["years"])
            # Republish the same state with no rows to reclaim the storage used by the staged data.
            empty_writer = self.read().limit(0).write.mode("overwrite")
            self._states().publish(empty_writer.parquet, years=state.notes["years"])
        return pending_years

    def _state(self) -> CommittedVersion:
        state = self._states().latest()
        if state is None:
            raise TableNotBuilt(
                f"{self.table} is not built under {self.warehouse.root}"
            )
        return state

    def _states(self) -> VersionedStore:
        """Return the state store for the current build's year range and staged partitions."""
        state_dir = f"{self.warehouse.edition(self.table).folder}/_years"
        return VersionedStore(self.warehouse.spark, state_dir)
