"""Streaming jobs that aggregate recording activity by event time: sliding windows and sessions.

The event time is ``last_interpreted``, which may be months old or in the future. No watermark is
used because it would drop messages. Results are stored in tables that any later message can
update, so they do not depend on arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effortmap.functions.dates import DAY_MICROS, HOUR_MICROS, to_utc_date
from effortmap.functions.grid import continent
from effortmap.models.cleaning import filter_valid_records
from effortmap.operators.joins import join_lookup
from effortmap.operators.parallel import run_in_parallel
from effortmap.operators.tallies import merge_counts
from effortmap.sources.schemas import TABLE_SCHEMAS
from effortmap.sources.warehouse import Warehouse
from effortmap.streaming.arrivals import ARRIVAL_ORDER
from effortmap.streaming.job import DeduplicatingStreamJob

ALLOWED_DELAY_HOURS = 72

_CELL_DAY_KEYS = ("grid_cell", "day")


def is_late() -> Column:
    """Return whether a message arrived more than the allowed delay after its event time."""
    delay_sql = "unix_micros(received_at) - unix_micros(last_interpreted)"
    return F.expr(f"{delay_sql} > {ALLOWED_DELAY_HOURS * HOUR_MICROS}")


class WindowCounter(DeduplicatingStreamJob):
    """Count valid messages per continent in seven-day windows that slide by one day.

    Late messages are counted separately and stored in full in ``late_messages``.
    """

    name = "window_shares"
    key_schema = "message_id bigint"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.late_messages = self._log("late", TABLE_SCHEMAS["occurrence_feed"])
        self.counts = self._snapshot(
            "counts",
            "window_start timestamp, continent string, is_late boolean, count bigint",
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return filter_valid_records(stream).select(
            *ARRIVAL_ORDER,
            "last_interpreted",
            continent().alias("continent"),
            F.when(is_late(), F.struct(*stream.columns)).alias("late_message"),
        )

    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        late_df = deduped_df.filter("late_message IS NOT NULL").select("late_message.*")
        batch_counts = (
            deduped_df.withColumn(
                "week", F.window("last_interpreted", "7 days", "1 day")
            )
            .groupBy(
                F.expr("week.start AS window_start"),
                "continent",
                F.expr("late_message IS NOT NULL AS is_late"),
            )
            .count()
        )
        run_in_parallel(
            self.spark,
            lambda: self.late_messages.write(batch_id, late_df),
            lambda: self.counts.write(
                batch_id, merge_counts(self.counts.read_before(batch_id), batch_counts)
            ),
        )

    def result(self) -> DataFrame:
        share_sql = "try_divide(on_time, sum(on_time) OVER (PARTITION BY window_start))"
        return (
            self.counts.read()
            .groupBy("window_start", "continent")
            .agg(
                F.expr("sum(if(is_late, 0, count)) AS on_time"),
                F.expr("sum(if(is_late, count, 0)) AS late"),
            )
            .withColumn("share", F.expr(share_sql))
        )


class Sessioniser(DeduplicatingStreamJob):
    """Group each cell's on-time messages into sessions, split at gaps of more than 24 hours.

    Messages with the same cell and day always share a session. ``days`` holds one row per cell and
    day, which bounds its size and avoids sorting a hot cell's messages. Observed species go to the
    append-only ``sightings`` log. Sessions are never finalised.
    """

    name = "cell_sessions"
    key_schema = "message_id bigint"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sightings = self._log(
            "sightings", "grid_cell string, day date, species string"
        )
        self.days = self._snapshot(
            "days",
            "grid_cell string, day date, start timestamp, end timestamp, messages bigint,"
            " session_start timestamp",
        )

    def select(self, stream: DataFrame) -> DataFrame:
        day = to_utc_date("last_interpreted").alias("day")
        on_time_df = filter_valid_records(stream).filter(~is_late())
        return on_time_df.select(
            *ARRIVAL_ORDER, "grid_cell", day, "species", "last_interpreted"
        )

    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        self.sightings.write(
            batch_id, deduped_df.select(*_CELL_DAY_KEYS, "species").distinct()
        )
        batch_activity = deduped_df.selectExpr(
            *_CELL_DAY_KEYS,
            "last_interpreted AS start",
            "last_interpreted AS end",
            "1L AS messages",
        )
        daily_activity = (
            batch_activity.unionByName(
                self.days.read_before(batch_id).drop("session_start")
            )
            .groupBy(*_CELL_DAY_KEYS)
            .agg(
                F.expr("min(start) AS start"),
                F.expr("max(end) AS end"),
                F.expr("sum(messages) AS messages"),
            )
        )
        self.days.write(batch_id, _with_session_start(daily_activity))

    def result(self) -> DataFrame:
        session_keys = ["grid_cell", "session_start"]
        daily_activity = self.days.read()
        committed_sightings = self.sightings.read_before(
            (self.days.last_batch() or 0) + 1
        )
        species_counts = (
            join_lookup(
                committed_sightings,
                daily_activity.select(*session_keys, "day"),
                _CELL_DAY_KEYS,
            )
            .groupBy(*session_keys)
            .agg(F.expr("count(DISTINCT species) AS unique_species"))
        )
        sessions = daily_activity.groupBy(*session_keys).agg(
            F.expr("max(end) AS session_end"), F.expr("sum(messages) AS messages")
        )
        return sessions.join(species_counts, session_keys)


def _with_session_start(daily_activity: DataFrame) -> DataFrame:
    """Add the ``session_start`` timestamp for each cell and day."""
    cell_window = Window.partitionBy("grid_cell").orderBy("day")
    same_session_sql = f"unix_micros(start) - unix_micros(reached) <= {DAY_MICROS}"
    return (
        daily_activity.withColumn("reached", F.lag("end").over(cell_window))
        .withColumn(
            "session_start",
            F.expr(f"max(if({same_session_sql}, NULL, start))").over(cell_window),
        )
        .drop("reached")
    )
