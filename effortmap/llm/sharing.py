"""Share large, read-only NumPy arrays with tasks without copying them to each Python worker."""

from __future__ import annotations

import io
import pickle
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from effortmap.sources import files

Value = TypeVar("Value")

_CELLS_PER_WRITE = 1 << 20


class LazyElementwiseArray:
    """An array that deserializes in tasks as ``ufunc(array)``, with the same shape and dtype.

    The sharing process never materializes the full result in memory.
    """

    def __init__(self, ufunc: np.ufunc, array: np.ndarray):
        self._function, self._array = ufunc, array

    def __reduce__(self) -> tuple:
        return self._function, (self._array,)

    def stored(self, path: Path) -> tuple:
        """Write the result to ``path`` and return a pickle reduce tuple that memory-maps it."""
        flat = self._array.reshape(-1)
        with path.open("wb") as file:
            for start in range(0, len(flat), _CELLS_PER_WRITE):
                file.write(self._function(flat[start : start + _CELLS_PER_WRITE]))
        return _open_memmap, (path, self._array.dtype, self._array.shape)


class MemoryMappedValue(Generic[Value]):
    """A value whose arrays are memory-mapped, so all tasks on a machine share the same pages."""

    def __init__(self, value: Value, folder: str):
        self._paths: list[Path] = []

        def write_buffer(buffer: pickle.PickleBuffer) -> None:
            self._paths.append(Path(folder, f"array-{len(self._paths)}"))
            self._paths[-1].write_bytes(buffer.raw())

        class Pickler(cloudpickle.Pickler):
            def reducer_override(self, obj: object) -> object:
                if isinstance(obj, LazyElementwiseArray):
                    return obj.stored(Path(folder, f"result-{id(obj)}"))
                return super().reducer_override(obj)

        stream = io.BytesIO()
        Pickler(stream, protocol=5, buffer_callback=write_buffer).dump(value)
        self._outline = stream.getvalue()

    @property
    def value(self) -> Value:
        arrays = (
            np.memmap(path, mode="r") if path.stat().st_size else b""
            for path in self._paths
        )
        return pickle.loads(self._outline, buffers=arrays)

    def destroy(self) -> None:
        """No-op: the only resources are the backing files, which are deleted with their folder."""


def share(
    spark: SparkSession, value: Value, folder: str
) -> MemoryMappedValue[Value] | Broadcast[Value]:
    """Memory-map the value via an empty shared folder if locally mounted, else broadcast it."""
    file_system, path = files.resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(path).toUri()
    if uri.getScheme() == "file":
        return MemoryMappedValue(value, uri.getPath())
    return spark.sparkContext.broadcast(value)


def _open_memmap(path: Path, dtype: np.dtype, shape: tuple[int, ...]) -> np.ndarray:
    return np.asarray(np.memmap(path, dtype, "r", shape=shape))
