"""Lenient number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
_INTEGER_PATTERN = r"\A\s*([+-]?\d+)\s*\z"


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.expr(f"nanvl({column}, NULL)")


def json_double(variant: str) -> Column:
    """Parse a JSON number or decimal string as a finite double. Anything else yields null."""
    value = f"try_cast(regexp_extract(CAST({variant} AS STRING), r'{_DECIMAL_PATTERN}') AS DOUBLE)"
    return F.expr(f"nullif(nullif({value}, double('inf')), double('-inf'))")


def json_int(variant: str) -> Column:
    """Parse a JSON number (truncated toward zero) or integer string as an int, otherwise null."""
    return F.expr(f"""CASE schema_of_variant({variant})
            WHEN 'STRING'
                THEN try_cast(regexp_extract(CAST({variant} AS STRING), r'{_INTEGER_PATTERN}') AS INT)
            WHEN 'BOOLEAN' THEN NULL
            ELSE try_cast({variant} AS INT) END""")


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the ratio of two counts rounded half up, or null if the denominator is zero.

    Uses integer arithmetic because floating-point error could round ties in either direction.
    """
    scale_factor = 10**decimals
    return F.expr(
        f"((CAST({numerator} AS DECIMAL(25, 0)) * {2 * scale_factor} + {denominator})"
        f" div nullif(2 * {denominator}, 0)) / {scale_factor}D"
    )
