"""Reusable column expressions. All are built-in Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a NULL key part is replaced with before hashing, matching the warehouse's surrogate-key macro.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', a NULL part written as the sentinel."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def money(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Exact decimal from a stored double; the cast rounds half away from zero."""
    return col_(c).cast(f"decimal({precision},{scale})")


def discounted_amount(price: str | Column, pct: str | Column, scale: int = 2) -> Column:
    """The negative discount of a line: -(price * pct) rounded half away from zero to ``scale`` places."""
    return (-(col_(price) * col_(pct))).cast(f"decimal(16,{scale})")


def nan_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def first_match(rules: list[tuple[Column, object]], default: object) -> Column:
    """First-match-wins label chain; a NULL condition counts as false."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL (no ANSI division error)."""
    return F.try_divide(col_(a), col_(b))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` with fractions; clock changes of the session's time zone don't count."""
    span = col_(end) - col_(start)
    units = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(u), span).cast("double") * n for u, n in units.items()), F.lit(0.0))


def none_text(c: str | Column) -> Column:
    """Text of a value, with NULL written as 'None' the way the reporting layer prints it."""
    return F.coalesce(col_(c).cast("string"), F.lit("None"))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from the start of 1970 to a timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)
