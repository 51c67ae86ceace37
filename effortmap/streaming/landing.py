"""Landing directories for incoming pages and feed messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from effortmap.sources.pages import land_pages, stream_landed_pages
from effortmap.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class LandingSource:
    """The writer and streaming reader for the landing directory of an input ``table``."""

    table: str
    arrival_column: str
    land: Callable[[DataFrame, str], None]
    stream: Callable[[SparkSession, str], DataFrame]


def _land_messages(messages: DataFrame, folder: str) -> None:
    messages.write.parquet(folder, mode="append")


def _stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(TABLE_SCHEMAS["occurrence_feed"]).parquet(folder)


FEED = LandingSource("occurrence_feed", "received_at", _land_messages, _stream_messages)
PAGES = LandingSource("harvest_pages", "fetched_at", land_pages, stream_landed_pages)
