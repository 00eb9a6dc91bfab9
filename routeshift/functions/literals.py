"""Helpers for rendering Python values as Spark SQL literals."""

from collections.abc import Iterable
from datetime import date
from fractions import Fraction

Value = str | int | float | date

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Value) -> str:
    """Render ``value`` as a SQL literal. Strings are escaped, so they may contain any character."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def is_in(column: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate for ``column``; false if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def as_ratio(threshold: float) -> Fraction:
    """Convert a threshold to a ratio of small integers, such as 17/20 for 0.85, for exact comparison in SQL."""
    return Fraction(threshold).limit_denominator(10**6)
