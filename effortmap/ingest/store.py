"""The append-only raw store. Loads insert only records whose id is not already stored."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.ingest.harvests import lost_pages
from effortmap.operators.dedup import select_rows_to_insert, top_n_per_key
from effortmap.operators.joins import join_lookup, prefilter_by_keys
from effortmap.operators.lineage import materialize_with_metrics
from effortmap.operators.parallel import run_in_parallel
from effortmap.sources.batches import BatchLog
from effortmap.sources.documents import DEFAULT_ID_FIELD
from effortmap.sources.pages import RECORD_ORDER, page_records
from effortmap.sources.schemas import PAGE_REQUEST_SCHEMA, RECORD_COLUMNS, TABLE_SCHEMAS
from effortmap.sources.scratch import WorkingCopy
from effortmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The search service does not serve requests at or beyond this offset.
OFFSET_LIMIT = 100_000

_ID = ["occurrence_id"]


@dataclass(frozen=True)
class LoadCounts:
    """Record counts for a load. ``failed`` counts records without an id and those on lost pages."""

    batch: int
    inserted: int
    skipped: int
    failed: int


class RawStore:
    """Raw records with their ingestion time, source page and batch number.

    Each load writes one atomic batch to an append-only table, so stored rows are immutable and an
    interrupted load leaves no partial data. Feed messages that replace an id's rows are appended
    to a second such table and take precedence on read. Assumes a single writer at a time.
    """

    def __init__(self, warehouse: Warehouse, id_field: str = DEFAULT_ID_FIELD):
        self.spark = warehouse.spark
        self.id_field = id_field
        schema = f"{TABLE_SCHEMAS['occurrences']}, page_id bigint"
        self.records = BatchLog(self.spark, warehouse.home("raw.records"), schema)
        self.replacements = BatchLog(
            self.spark,
            warehouse.home("raw.replacements"),
            f"{schema}, message_id bigint",
        )
        self._bad_pages = BatchLog(
            self.spark, warehouse.home("raw.bad_pages"), PAGE_REQUEST_SCHEMA
        )
        self._next: int | None = None

    def seed(self, occurrences: DataFrame) -> None:
        """Initialise the store as batch 0 from existing records. It can only be seeded once."""
        self.records.write(0, occurrences)

    def batches(self) -> list[int]:
        """Return the batch numbers of all completed loads and replacements."""
        return sorted(self.records.batches() + self.replacements.batches())

    def next_batch(self) -> int:
        """Return the next load or replacement batch number. Only the first call lists the store."""
        self._next = self._next or max(self.batches(), default=0) + 1
        while self.records.has(self._next) or self.replacements.has(self._next):
            self._next += 1
        return self._next

    def read(self) -> DataFrame:
        """Return all stored records with replacements applied."""
        if not self.replacements.batches():
            return self.records.read()
        latest = self.replacements_since(0).drop("message_id")
        unchanged = join_lookup(self.records.read(), latest.select(*_ID), _ID, "anti")
        return unchanged.unionByName(latest)

    def ids_since(self, batch: int) -> DataFrame:
        """Return the ids from ``batch`` onwards. The result may contain duplicates."""
        loaded = self._since(self.records, batch)
        replaced = self._since(self.replacements, batch)
        return loaded.select(*_ID).union(replaced.select(*_ID))

    def replacements_since(self, batch: int) -> DataFrame:
        """Return the latest replacement for each id from ``batch`` onwards."""
        batches = list(filter(self.replacements.has, range(batch, self.next_batch())))
        rows = self.replacements.read(batches)
        # Ids are unique within a batch, so a single batch needs no deduplication.
        return rows if len(batches) == 1 else top_n_per_key(rows, _ID, ["batch DESC"])

    def replace_by_newer(self, messages: DataFrame) -> int:
        """Upsert the latest message for each id and return the number of rows written.

        A message replaces all rows for its id, unless a stored version is at least as new. The
        message's ``last_interpreted`` becomes the row's ``ingested_at``.
        """
        incoming = messages.selectExpr(
            *RECORD_COLUMNS, "last_interpreted AS ingested_at", "message_id"
        )
        stored = self.records.read().unionByName(
            self.replacements.read(), allowMissingColumns=True
        )
        versions = stored.select(*_ID, "ingested_at", "message_id", "batch")
        existing = prefilter_by_keys(versions, incoming, _ID)
        order = ["ingested_at DESC", "message_id DESC NULLS FIRST", "batch NULLS LAST"]
        latest = top_n_per_key(
            incoming.unionByName(existing, allowMissingColumns=True), _ID, order
        )
        upserts = latest.filter("batch IS NULL").drop("batch")
        return self.replacements.write(self.next_batch(), upserts)

    def read_loaded(self) -> DataFrame:
        """Return the records inserted by loads, excluding the seed batch."""
        return self.records.read(batch for batch in self.records.batches() if batch > 0)

    def read_bad_pages(self) -> DataFrame:
        """Return the page requests quarantined for refetching."""
        return self._bad_pages.read().drop("batch").distinct()

    def load_range(
        self, pages: DataFrame, total: int = OFFSET_LIMIT, resume_from: int = 0
    ) -> LoadCounts:
        """Load the pages from offset ``resume_from`` (inclusive) to ``total`` (exclusive)."""
        end = min(total, OFFSET_LIMIT)
        return self.load(
            pages.filter(f"page_offset >= {resume_from} AND page_offset < {end}")
        )

    def load(
        self, pages: DataFrame, existing_ids: DataFrame | None = None
    ) -> LoadCounts:
        """Insert the first record for each new id, and quarantine bad pages for refetching.

        If the caller knows which of the pages' ids are already stored, passing them as
        ``existing_ids`` avoids a full scan of the store.
        """
        batch = self.next_batch()
        existing_ids = self.ids_since(0) if existing_ids is None else existing_ids
        parsed, metrics = materialize_with_metrics(
            page_records(pages, self.id_field),
            WorkingCopy,
            records="count(position)",
            with_id="count(occurrence_id)",
        )
        with parsed as records:
            requests = records.filter("coalesce(position, 0) = 0").drop(
                "position", *RECORD_COLUMNS
            )
            num_inserted, num_lost = run_in_parallel(
                self.spark,
                lambda: self._insert(batch, records, existing_ids),
                lambda: self._set_aside(requests),
            )
        num_failed = metrics["records"] - metrics["with_id"] + num_lost
        counts = LoadCounts(
            batch, num_inserted, metrics["with_id"] - num_inserted, num_failed
        )
        log.info("%s", counts)
        return counts

    def _insert(self, batch: int, records: DataFrame, existing_ids: DataFrame) -> int:
        """Append the new records and return the number inserted."""
        records_with_id = records.filter("occurrence_id IS NOT NULL")
        inserts = select_rows_to_insert(
            records_with_id, existing_ids, _ID, RECORD_ORDER
        )
        rows = inserts.selectExpr(
            *RECORD_COLUMNS, "current_timestamp() AS ingested_at", "page_id"
        )
        return self.records.write(batch, rows)

    def _set_aside(self, requests: DataFrame) -> int:
        """Quarantine the bad pages and return the number of records on lost pages."""
        bad_pages = requests.filter("NOT good").drop("good")
        self._bad_pages.write(self._bad_pages.next_batch(), bad_pages)
        return (
            lost_pages(requests).agg(F.expr("coalesce(sum(page_limit), 0)")).first()[0]
        )

    def _since(self, batch_log: BatchLog, start_batch: int) -> DataFrame:
        return batch_log.read(
            filter(batch_log.has, range(start_batch, self.next_batch()))
        )
