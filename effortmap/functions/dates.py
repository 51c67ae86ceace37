"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Northern Hemisphere meteorological seasons: three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def month_name() -> Column:
    """Return the full English name of ``month``."""
    return F.expr("date_format(make_date(2000, month, 15), 'MMMM')")


def season() -> Column:
    """Return the Northern Hemisphere season for ``month``."""
    return F.expr(f"array{SEASONS}[month % 12 div 3]")


def decade() -> Column:
    """Round ``year`` down to the start of its decade."""
    return F.expr("floor(year / 10) * 10")


def _epoch_day_sql(timestamp_col: str) -> str:
    micros = f"unix_micros({timestamp_col})"
    return f"CAST(({micros} - pmod({micros}, {DAY_MICROS})) div {DAY_MICROS} AS INT)"


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.expr(f"date_from_unix_date({_epoch_day_sql(timestamp_col)})")


def week_start(timestamp_col: str) -> Column:
    """Return the start date (Sunday) of the UTC week containing a timestamp."""
    epoch_day = _epoch_day_sql(timestamp_col)
    return F.expr(f"date_from_unix_date({epoch_day} - pmod({epoch_day} + 4, 7))")


def parse_iso_date(column: str) -> Column:
    """Parse an ISO date or datetime as a date. Ranges, partial dates and bad input yield null."""
    return F.expr(rf"""if({column} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d(T[^/]*)?\z',
                try_cast(left({column}, 10) AS DATE), NULL)""")
