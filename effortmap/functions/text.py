"""String normalisation and surrogate key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
ANONYMOUS = "anonymous"


def coalesce_unknown(column: str) -> Column:
    """Replace nulls in a string column with ``UNKNOWN``."""
    return F.expr(f"coalesce({column}, '{UNKNOWN}')")


def publisher() -> Column:
    """Return ``institution_code``, or ``UNKNOWN`` if it is null."""
    return coalesce_unknown("institution_code").alias("institution_code")


def country_code() -> Column:
    """Trim and uppercase ``country_code``, preserving nulls."""
    return F.expr("upper(trim(country_code))")


def country_clean() -> Column:
    """Return the normalised country code, or ``UNKNOWN`` if it is null."""
    return F.coalesce(country_code(), F.lit(UNKNOWN))


def observer_key() -> Column:
    """Trim and lowercase ``recorded_by``, replacing nulls with ``anonymous``."""
    return F.expr(f"coalesce(lower(trim(recorded_by)), '{ANONYMOUS}')")


def has_named_observer() -> Column:
    """Check whether ``observer_key`` is neither anonymous nor empty."""
    return F.expr(f"observer_key NOT IN ('{ANONYMOUS}', '')")


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns joined by ``-``, using a placeholder for nulls."""
    parts = ", ".join(
        f"coalesce(CAST({column} AS STRING), '<null>')" for column in columns
    )
    return F.expr(f"md5(concat_ws('-', {parts}))")
