"""Column expressions that turn vendor text into typed values.

All parsers are lenient by default: text that does not parse gives null and
never fails the job. ``strict=True`` wraps the same expression so that the
first non-null text that gives null raises inside the task (JVM side, via
``raise_error``), which fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote dates are written month/day/year with two-digit month and day.
DATE_FORMAT = "MM/dd/yyyy"
DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# A decimal number: optional sign, digits, optional fraction.
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_symbol(c) -> Column:
    """Symbol with surrounding spaces (U+0020) removed and letters upper-cased.

    Spark's ``trim`` removes only the space character U+0020.
    """
    return F.upper(F.trim(_col(c)))


def parse_date(c, strict: bool = False) -> Column:
    """``MM/dd/yyyy`` text to a date; anything else (unpadded, ISO, impossible) is null."""
    text = _col(c)
    parsed = F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, DATE_FORMAT))
    if strict:
        return F.when(
            text.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparsable date: "), text)),
        ).otherwise(parsed)
    return parsed


def parse_number(c, strict: bool = False) -> Column:
    """Comma-grouped decimal text to double; the text ``NaN`` gives NaN, other text null."""
    text = _col(c)
    bare = F.translate(text, ",", "")
    parsed = F.when(text == F.lit("NaN"), F.lit(float("nan"))).when(
        bare.rlike(DECIMAL_SHAPE), bare.cast("double")
    )
    if strict:
        return F.when(
            text.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparsable number: "), text)),
        ).otherwise(parsed)
    return parsed


def parse_percent(c) -> Column:
    """Change text such as ``-0.23%``: surrounding spaces and one trailing ``%`` removed."""
    bare = F.regexp_replace(F.trim(_col(c)), "%$", "")
    return F.when(bare.rlike(DECIMAL_SHAPE), bare.cast("double"))


def usable(c) -> Column:
    """The value itself when it is neither null nor NaN, else null."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def is_usable(c) -> Column:
    """True when the value is neither null nor NaN (never null itself)."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def is_missing(c) -> Column:
    """True when the value is null or NaN (never null itself)."""
    return ~is_usable(c)
