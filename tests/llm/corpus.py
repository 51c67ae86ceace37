"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from effortmap.llm.tables import TABLE_SCHEMAS

SYLLABLES = {
    "en": "th er an ing ou st wh ly".split(),
    "de": "sch ung keit ü pf tz ach ß".split(),
    "fr": "eau é oi que ment è aux ç".split(),
    "ru": "ст но ов ра ий жи ко ща".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "TWO\twords",
    "12 345 !!!",
    "nul\x00inside and\x1cseparator",
    "İstanbul ǅ STRAßE \N{KELVIN SIGN} no\xa0break\N{LINE SEPARATOR}here\x85too",
    "😀 日本語 😀😀 e\N{COMBINING ACUTE ACCENT}",
    "same " * 40,
    "x" * 3000,
]


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate deterministic synthetic text from a language's syllables."""
    rng = random.Random(f"{seed} {lang}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows, padding short rows with trailing nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from rows, coalesced to at most two partitions."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_dataframe(spark, enumerate(texts), "doc_id long, text string")


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all text tables to ``folder`` and return its path. Tables not in ``rows`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a table from a data directory."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over a data directory's text tables and any additional ``tables``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    position_set = set(positions)
    starts = sorted(p for p in position_set if p - 1 not in position_set)
    return list(
        zip(starts, sorted(p + 1 for p in position_set if p + 1 not in position_set))
    )
