"""Named tables and views under one storage root."""

from __future__ import annotations

import threading
import uuid
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from effortmap.session import (
    limit_input_partition_size,
    shuffle_partitions,
    scale_shuffle_partitions,
)
from effortmap.sources import files
from effortmap.sources.editions import CommittedVersion, VersionedStore
from effortmap.sources.scratch import ScratchFolder

# Rebucket a table once its target bucket count reaches this multiple of its current count.
_REBUCKET_FACTOR = 4
_ROW_GROUP_BYTES = 16 << 20


class TableNotBuilt(LookupError):
    """Raised when a table has no committed version."""


class TableNameConflict(RuntimeError):
    """Raised when a catalog name is taken by a table that this warehouse does not own."""


class Warehouse:
    """Catalog tables named ``<namespace>.<table>`` and stored under ``root``.

    ``marts.dim_date`` is stored under ``<root>/marts/dim_date`` and registered in Spark as
    ``<name>_marts.dim_date``; use one name per root. Replacing a table writes a new version
    (edition) alongside the current one and updates the catalog after the commit. Storage is the
    source of truth for the current version, so tables are recoverable without a persistent catalog.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "effortmap"):
        if not name.isidentifier():
            raise ValueError(f"not a valid warehouse name: {name!r}")
        self.spark = spark
        self.root = files.qualified(spark, root)
        self.name = name
        self._registering = threading.Lock()

    @classmethod
    def private(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Create a uniquely named warehouse; by default it lasts as long as the application."""
        root = root or ScratchFolder(spark, "warehouse").path
        return cls(spark, root, f"w{uuid.uuid4().hex[:12]}")

    def catalog_name(self, table: str) -> str:
        """Return the table's qualified name for use in SQL."""
        return f"{self.name}_{table}"

    def home(self, table: str) -> str:
        """Return the table's base directory."""
        return f"{self.root}/{table.replace('.', '/')}"

    def edition(self, table: str) -> CommittedVersion:
        """Return the table's latest committed version."""
        version = self._editions(table).latest()
        if version is None:
            raise TableNotBuilt(f"{table} is not built under {self.root}")
        return version

    def has(self, table: str) -> bool:
        """Return whether a table or view has a committed version."""
        return self._editions(table).latest() is not None

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table or view."""
        return self._open(table, self.edition(table))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        bucket_by: str | None = None,
        partition_by: str | None = None,
        edition: int | None = None,
        carried: DataFrame | None = None,
    ) -> DataFrame:
        """Replace a table's rows and schema, and return the stored table.

        With ``bucket_by``, the session's shuffle partitions are first scaled up to the input size.
        The bucket count matches the shuffle partition count, so rows already partitioned on that
        column are not shuffled again. With ``partition_by``, large partitions are split across
        tasks and small ones are coalesced. With ``edition``, the write is skipped if the table has
        already reached that version number.

        ``carried`` holds existing rows of the table to retain alongside ``rows``. They keep their
        buckets, avoiding a shuffle, until the table reaches the rebucketing threshold.
        """
        if bucket_by:
            scale_shuffle_partitions(rows if carried is None else carried)
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(shuffle_partitions(self.spark), max_buckets)
        reuse_buckets = False
        if carried is not None:
            current_buckets = (
                self.edition(table).notes.get("buckets", {}).get(bucket_by, 0)
            )
            if reuse_buckets := num_buckets < _REBUCKET_FACTOR * current_buckets:
                num_buckets, rows = current_buckets, rows.repartition(
                    current_buckets, bucket_by
                )
            rows = carried.unionByName(rows)
        ddl_clauses = [f"({rows.schema.toNullable().toDDL()}) USING parquet"]
        if partition_by:
            rows = rows.hint("rebalance", partition_by)
            ddl_clauses.append(f"PARTITIONED BY ({partition_by})")
        if bucket_by:
            rows = rows if reuse_buckets else rows.repartition(num_buckets, bucket_by)
            ddl_clauses.append(f"CLUSTERED BY ({bucket_by}) INTO {num_buckets} BUCKETS")

        def write(path: str) -> None:
            writer = rows.write.options(path=path, partitionOverwriteMode="static")
            writer.option("compression", "zstd").option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            if not bucket_by:
                return writer.save(None, "parquet", "overwrite", partition_by)
            # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
            staging_table = f"{self.catalog_name(table)}_{uuid.uuid4().hex[:12]}"
            self._create_namespace(table)
            with limit_input_partition_size(self.spark):
                writer.bucketBy(num_buckets, bucket_by).saveAsTable(
                    staging_table, "parquet", "overwrite", partition_by
                )
            self.spark.sql(f"DROP TABLE {staging_table}")

        metadata = {"layout": " ".join(ddl_clauses), "partition_by": partition_by}
        if bucket_by:
            metadata["buckets"] = {bucket_by: num_buckets}
        return self._open(
            table, self._editions(table).publish(write, edition, **metadata)
        )

    def replace_partitions(
        self, table: str, rows: DataFrame, values: Sequence[int]
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows`` in place, leaving others unchanged."""
        version = self.edition(table)
        column = version.notes["partition_by"]
        name = self.catalog_name(table)
        writer = rows.hint("rebalance", column).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(version.folder, "overwrite", column)
        written_values = {
            row[column] for row in rows.select(column).distinct().collect()
        }
        for value in set(values) - written_values:
            self.spark.sql(
                f"INSERT OVERWRITE {name} PARTITION ({column} = {value:d}) SELECT * FROM {{none}}",
                none=rows.drop(column).limit(0),
            )
        self.spark.catalog.recoverPartitions(name)

    def replace_view(self, view: str, query: str, source: str) -> DataFrame:
        """Create or replace a view; ``{source}`` in the query refers to the table ``source``."""

        def validate_query(_path: str) -> None:
            self.spark.sql(query, source=self.read(source))

        return self._open(
            view,
            self._editions(view).publish(validate_query, query=query, source=source),
        )

    def _editions(self, table: str) -> VersionedStore:
        return VersionedStore(self.spark, self.home(table))

    def _open(self, table: str, edition: CommittedVersion) -> DataFrame:
        """Read a version through the catalog, whose table comment tracks the registered version."""
        if "source" in edition.notes:
            self.read(edition.notes["source"])
        name = self.catalog_name(table)
        layout_prefix = (
            f"layout {zlib.crc32(edition.notes.get('layout', '').encode()):08x},"
        )
        expected_comment = (
            f"{layout_prefix} edition {edition.number} of {self.home(table)}"
        )
        with self._registering:
            exists = self.spark.catalog.tableExists(name)
            comment = (
                (self.spark.catalog.getTable(name).description or "") if exists else ""
            )
            if exists and not comment.endswith(f" of {self.home(table)}"):
                raise TableNameConflict(
                    f"{name} exists and does not belong to the warehouse {self.root}"
                )
            if comment != expected_comment:
                self._register(
                    table,
                    edition,
                    expected_comment,
                    same_layout=comment.startswith(layout_prefix),
                )
        return self.spark.table(name)

    def _register(
        self, table: str, edition: CommittedVersion, comment: str, same_layout: bool
    ) -> None:
        """Register a version in the catalog.

        A table that is partitioned or has a new layout is recreated, so it is briefly unavailable.
        """
        self._create_namespace(table)
        name = self.catalog_name(table)
        metadata = edition.notes
        if "query" in metadata:
            query = metadata["query"].format(
                source=self.catalog_name(metadata["source"])
            )
            escaped_query = query.replace("{", "{{").replace("}", "}}")
            statement = (
                f"CREATE OR REPLACE VIEW {name} COMMENT {{text}} AS {escaped_query}"
            )
            self.spark.sql(statement, text=comment)
            return
        if same_layout and not metadata["partition_by"]:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=edition.folder
            )
            self.spark.sql(f"COMMENT ON TABLE {name} IS {{text}}", text=comment)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} {metadata['layout']} COMMENT {{text}} LOCATION {{folder}}",
            text=comment,
            folder=edition.folder,
        )
        if metadata["partition_by"]:
            self.spark.catalog.recoverPartitions(name)

    def _create_namespace(self, table: str) -> None:
        namespace = table.partition(".")[0]
        if not self.spark.catalog.databaseExists(self.catalog_name(namespace)):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.catalog_name(namespace)} LOCATION {{folder}}",
                folder=f"{self.root}/{namespace}",
            )
