"""Validate each record's ``event_date`` string against its year, month and day columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.text import publisher

# An ISO year, month, date or date-time, or an interval between two of them.
_PERIOD_PATTERN = r"\d{4}(-(0[1-9]|1[0-2])(-(0[1-9]|[12]\d|3[01])(T[^/]*)?)?)?"
_EVENT_DATE_PATTERN = rf"\A{_PERIOD_PATTERN}(/{_PERIOD_PATTERN})?\z"

_VERDICT_SQL = """CASE
    WHEN day NOT BETWEEN 1 AND day(last_day(make_date(year, month, 1))) THEN 'impossible_day'
    WHEN event_date IS NULL THEN 'no_text'
    WHEN text_from IS NULL THEN 'unreadable'
    WHEN month_number + coalesce(day, 0) <= text_to
     AND month_number + coalesce(day, 99) >= text_from THEN 'agrees'
    WHEN day <= 12 AND year * 10000 + day * 100 + month BETWEEN text_from AND text_to
        THEN 'day_and_month_swapped'
    ELSE 'conflict' END"""


def count_date_conflicts(clean: DataFrame) -> DataFrame:
    """Return the row count and share of each ``event_date`` validation result per publisher.

    The warehouse uses only the numeric columns, so a publisher with many conflicts silently
    distorts the monthly tables. Both dates are treated as day ranges, which agree if they overlap.
    """
    is_parseable = F.col("event_date").rlike(_EVENT_DATE_PATTERN)
    date_ranges = clean.withColumns(
        {
            "text_from": F.when(
                is_parseable, F.expr(_date_bound_sql(end=1, filler="0"))
            ),
            "text_to": F.when(
                is_parseable, F.expr(_date_bound_sql(end=-1, filler="9"))
            ),
            "month_number": F.expr("year * 10000 + month * 100"),
        }
    )
    return (
        date_ranges.groupBy(publisher(), F.expr(f"{_VERDICT_SQL} AS verdict"))
        .agg(F.expr("count(*) AS observations"))
        .selectExpr(
            "*",
            "observations / sum(observations) OVER (PARTITION BY institution_code) AS share",
        )
    )


def _date_bound_sql(end: int, filler: str) -> str:
    """Build SQL for one bound of ``event_date`` as YYYYMMDD, right-padded with ``filler``."""
    date_sql = f"substring_index(substring_index(event_date, '/', {end}), 'T', 1)"
    return f"int(rpad(replace({date_sql}, '-'), 8, '{filler}'))"
