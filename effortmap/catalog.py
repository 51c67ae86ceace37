"""Registry of streaming jobs and queries. A query is a public function in a ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from effortmap.streaming import activity, loading, monitoring

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "models",
    "plans",
    "quality",
    "reports",
    "spatial",
    "taxonomy",
    "sketches",
    "learning",
    "incremental",
    "streaming",
)

STREAM_JOBS = {
    job.name: job
    for job in (
        loading.PageLoader,
        loading.SilverUpserter,
        monitoring.BiasReporter,
        monitoring.FirstSightingAnnouncer,
        monitoring.ThresholdAlerter,
        activity.WindowCounter,
        activity.Sessioniser,
    )
}


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return a topic's queries by name, in definition order."""
    module = importlib.import_module(f"effortmap.{topic}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and data directory and returns a DataFrame."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
