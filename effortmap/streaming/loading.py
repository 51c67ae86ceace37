"""Streaming jobs that keep the raw store and the silver table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from effortmap.incremental.versions import VersionedTable, messages_to_versions
from effortmap.ingest.store import RawStore
from effortmap.models.cleaning import enrich_where_valid
from effortmap.sources.documents import DEFAULT_ID_FIELD
from effortmap.sources.editions import VersionedStore
from effortmap.sources.pages import page_ids
from effortmap.sources.schemas import RECORD_COLUMNS
from effortmap.sources.scratch import WorkingCopy
from effortmap.sources.warehouse import Warehouse
from effortmap.streaming.arrivals import detect_seen_keys
from effortmap.streaming.job import StreamJob
from effortmap.streaming.landing import PAGES

SILVER_TABLE = "streams.silver"
SILVER_DELETIONS_TABLE = "streams.silver_deletions"


class PageLoader(StreamJob):
    """Load pages as they land, inserting each id once no matter how late a duplicate arrives.

    Seen ids are tracked in streaming state, so a micro-batch does not scan the store. Ids written
    by other jobs are loaded into the state once, when the stream next starts.
    """

    name = "load_pages"
    landing = PAGES

    def __init__(self, warehouse: Warehouse, id_field: str = DEFAULT_ID_FIELD):
        super().__init__(warehouse)
        self.store = RawStore(warehouse, id_field)
        self.known_keys = self._log("known_keys", "occurrence_id string")
        self._reached = VersionedStore(self.spark, f"{self.root}/reached")

    def seed(self, occurrences: DataFrame) -> None:
        self.store.seed(occurrences)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        next_batch = self.store.next_batch()
        last_sync_batch = max(self.known_keys.batches(), default=0)
        if self.store.batches():
            self.known_keys.write(next_batch, self.store.ids_since(last_sync_batch))
        self._reached.note(0, next_batch=next_batch)
        return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # With a plain explode, the optimiser would add a non-empty check that parses the ids again.
        page_ids_df = page_ids(stream, self.store.id_field)
        ids = page_ids_df.selectExpr("explode_outer(ids) AS occurrence_id")
        seen_keys = detect_seen_keys(ids.dropna(), self.known_keys.stream())
        return stream.unionByName(seen_keys, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load new records, skipping ids stored since the previous batch so replays are idempotent."""
        recent_ids = self.store.ids_since(
            self._reached.latest(before=batch_id).notes["next_batch"]
        )
        # Mixed with the many id files, the few page files would be packed into too few tasks.
        with WorkingCopy(batch_df, "is_returning") as staged_df:
            known_ids = (
                staged_df.filter("is_returning")
                .select("occurrence_id")
                .union(recent_ids)
            )
            pages = staged_df.filter("is_returning IS NULL").drop(
                "is_returning", "occurrence_id"
            )
            self.store.load(pages, known_ids)
        self._reached.note(batch_id, next_batch=self.store.next_batch())

    def result(self) -> DataFrame:
        return self.store.read_loaded().selectExpr(*RECORD_COLUMNS, "page_id")


class SilverUpserter(StreamJob):
    """Upsert each occurrence's latest message into ``streams.silver`` if that message is valid.

    An invalid message moves its id to ``streams.silver_deletions`` as a tombstone, which prevents
    an older valid message that arrives late from restoring the row. Both are registered in the
    catalog and reflect each batch as soon as it is written.
    """

    name = "silver_upsert"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.warehouse = warehouse
        self.table = VersionedTable(
            warehouse,
            "streams.message_versions",
            "occurrence_id string, species string, latitude double, longitude double, year int,"
            " month int, grid_cell string, country_clean string, hemisphere string,"
            " observer_key string",
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self.warehouse.has(SILVER_TABLE):
            self._publish()
        return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return enrich_where_valid(messages_to_versions(stream)).select(
            *self.table.columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, batch_df)
        self._publish()

    def result(self) -> DataFrame:
        return self.warehouse.read(SILVER_TABLE)

    def _publish(self) -> None:
        version_columns = "occurrence_id, message_id, version_at"
        silver_columns = f"occurrence_id, message_id, * EXCEPT ({version_columns})"
        self.table.publish(SILVER_DELETIONS_TABLE, version_columns, "grid_cell IS NULL")
        self.table.publish(SILVER_TABLE, silver_columns, "grid_cell IS NOT NULL")
