"""A table that supports upserts and exposes the latest version of each occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from effortmap.sources.batches import BatchLog
from effortmap.sources.tables import empty_table
from effortmap.sources.warehouse import Warehouse

_ID = ["occurrence_id"]

# Version precedence: latest timestamp, then seed rows (null message_id), then highest message_id.
_VERSION_ORDER_EXPRS = ("version_at", "message_id IS NULL", "message_id")
_VERSION = "named_struct('at', {}, 'starting', {}, 'message', {})".format(
    *_VERSION_ORDER_EXPRS
)


class VersionedTable:
    """One row per ``occurrence_id``, versioned by ``version_at`` and ``message_id``.

    The table is merge-on-read: a batch's ids are spread across all files, so copy-on-write would
    rewrite everything. A merge writes only the inserted and updated rows, and readers apply them
    on top of the base table. After ``compact_after`` merges they are compacted into a new base.
    The base is bucketed by id, so neither merging nor reading shuffles it.

    Each change stores the ``tracked`` columns of the row it replaced in ``previous``, which is
    null for inserts.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        schema: str,
        tracked: Sequence[str] = ("version_at",),
        compact_after: int = 16,
    ):
        self._schema = f"{schema}, version_at timestamp, message_id bigint"
        fields = StructType.fromDDL(self._schema)
        previous_type = StructType([fields[name] for name in tracked]).simpleString()
        self.columns = fields.names
        self.tracked = tuple(tracked)
        self.compact_after = compact_after
        self.changes = BatchLog(
            warehouse.spark,
            warehouse.home(f"{table}_changes"),
            f"{self._schema}, previous {previous_type}",
        )
        self._warehouse = warehouse
        self._base = f"{table}_base"

    def seed(self, rows: DataFrame) -> None:
        """Initialise the table as batch 0 from one row per id. It can only be seeded once."""
        self._write_base(0, rows.withColumn("message_id", F.lit(None).cast("bigint")))

    def read(self) -> DataFrame:
        """Return the latest version of each id."""
        base, changes = self._parts()
        query = self._latest_sql("{changes}")
        return self._warehouse.spark.sql(query, source=base, changes=changes)

    def publish(self, view: str, columns: str = "*", condition: str = "true") -> None:
        """Create a catalog view of the latest versions, as of now, that match ``condition``."""
        if not self._warehouse.has(self._base):
            self._write_base(0, empty_table(self._warehouse.spark, self._schema))
        latest = "SELECT * FROM {source}"
        if pending := self._pending():
            batch_glob = (
                f"{self.changes.path}/batch={{{{{','.join(map(str, pending))}}}}}"
            )
            latest = self._latest_sql(f"parquet.`{batch_glob}`")
        query = f"SELECT {columns} FROM ({latest}) WHERE {condition}"
        self._warehouse.replace_view(view, query, self._base)

    def versions_of(self, keys: DataFrame) -> DataFrame:
        """Return the id, version and tracked columns of stored rows whose id is in ``keys``."""
        base, changes = self._parts()
        columns = dict.fromkeys([*_ID, "version_at", "message_id", *self.tracked])
        stored = base.unionByName(changes).select(*columns)
        return stored.join(keys.select(*_ID).distinct(), _ID, "semi")

    def superseding(
        self, versions: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Return the changes that merging ``versions`` would make.

        If :meth:`versions_of` has already been computed for their ids, pass it as ``existing``.
        """
        existing = self.versions_of(versions) if existing is None else existing
        stored = existing.selectExpr(
            *_ID,
            f"{_VERSION} AS version",
            f"struct({', '.join(self.tracked)}) AS previous",
        )
        incoming = versions.selectExpr(
            *_ID,
            f"{_VERSION} AS version",
            f"struct({', '.join(self.columns)}) AS incoming",
        )
        return (
            incoming.unionByName(stored, allowMissingColumns=True)
            .groupBy(*_ID)
            .agg(
                F.expr("max_by(incoming, struct(version, incoming IS NULL)) AS winner"),
                F.expr(
                    "max_by(previous, if(incoming IS NULL, version, NULL)) AS previous"
                ),
            )
            .filter("winner IS NOT NULL")
            .select("winner.*", "previous")
        )

    def merge(
        self, batch: int, versions: DataFrame, existing: DataFrame | None = None
    ) -> int:
        """Upsert ``versions`` and return the number of rows inserted or updated.

        Stale versions and redeliveries are ignored, and reusing a batch number changes nothing.
        """
        changed_count = self.changes.write(batch, self.superseding(versions, existing))
        if len(self._pending()) >= self.compact_after:
            self.compact()
        return changed_count

    def compact(self) -> None:
        """Write the current rows as the new base table. Compacted changes are no longer read."""
        if pending := self._pending():
            self._write_base(pending[-1], self.read())

    def _latest_sql(self, changes: str) -> str:
        """Build the query that applies the latest ``changes`` to the base table, ``{source}``."""
        columns = ", ".join(self.columns)
        newest_first = ", ".join(f"{expr} DESC" for expr in _VERSION_ORDER_EXPRS)
        return f"""
            SELECT {columns}
            FROM (SELECT *, row_number() OVER (PARTITION BY occurrence_id ORDER BY {newest_first})
                         AS place
                  FROM {changes})
            WHERE place = 1
            UNION ALL
            SELECT {columns} FROM {{source}} ANTI JOIN {changes} USING (occurrence_id)"""

    def _write_base(self, batch: int, rows: DataFrame) -> None:
        projected = rows.selectExpr(*self.columns)
        self._warehouse.replace(
            self._base, projected, bucket_by="occurrence_id", edition=batch
        )

    def _pending(self) -> list[int]:
        """Return the batch numbers not yet compacted into the base table."""
        has_base = self._warehouse.has(self._base)
        last_compacted = self._warehouse.edition(self._base).number if has_base else 0
        return [batch for batch in self.changes.batches() if batch > last_compacted]

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        changes = self.changes.read(self._pending()).drop("previous", "batch")
        if not self._warehouse.has(self._base):
            return empty_table(self._warehouse.spark, self._schema), changes
        return self._warehouse.read(self._base), changes


def messages_to_versions(feed: DataFrame) -> DataFrame:
    """Convert feed messages to versions, using ``last_interpreted`` as the version timestamp."""
    return feed.withColumnRenamed("last_interpreted", "version_at")
