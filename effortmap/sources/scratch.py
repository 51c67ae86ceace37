"""Scratch directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from effortmap.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back on a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root_dir = tempfile.mkdtemp(prefix="effortmap-")
        file_system, hadoop_path = files.resolve_hadoop_path(spark, root_dir)
        file_system.deleteOnExit(hadoop_path)
    if checkpoint_dir is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/effortmap/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary directory under the scratch root.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = new_scratch_path(spark, prefix)
        self._file_system, self._made = files.resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info: object) -> None:
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


class WorkingCopy:
    """A DataFrame written as Parquet to its own :class:`ScratchFolder` and exposed as ``rows``."""

    def __init__(self, df: DataFrame, *partition_by: str):
        self._folder = ScratchFolder(df.sparkSession, "spill")
        df.write.parquet(
            self._folder.path, "append", list(partition_by), compression="zstd"
        )
        self.rows = df.sparkSession.read.schema(df.schema).parquet(self._folder.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self._folder.__exit__(*exc_info)
