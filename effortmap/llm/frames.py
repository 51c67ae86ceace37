"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def row_key(docs: DataFrame) -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated.

    The key uses the nullable type read back from Parquet, as a cast in a join would add a shuffle.
    """
    stored_type = (
        StructType().add("doc_id", docs.schema["doc_id"].dataType).add("digest", "long")
    )
    return F.struct("doc_id", F.xxhash64(text_bytes())).cast(stored_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Yield binary values in lists of about ``chunk_bytes`` to limit memory use per chunk."""
    chunk, size = [], 0
    for value in values:
        chunk.append(value.as_py())
        size += len(chunk[-1])
        if size >= chunk_bytes or len(chunk) == CHUNK_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def with_text_results(
    docs: DataFrame,
    schema: str,
    analyse: Callable[[list[bytes]], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``analyse`` to each chunk of texts and add its results as the columns in ``schema``.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def analyse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in chunks(batch, chunk_bytes):
                columns = zip(analyse(texts), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    analyse_udf = F.arrow_udf(analyse_texts, struct).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    return (
        docs.withColumn(result_col, analyse_udf(text_bytes()))
        .withColumns({name: F.col(result_col)[name] for name in struct.names})
        .drop(result_col)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` rows into sorted ``spans`` per ``key``."""
    span_window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select("key", "start", "stop")
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(span_window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def spans_length(spans: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
