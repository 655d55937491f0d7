"""Text-to-type parsing and code standardisation used by the silver layer.

Every parser is total: text that does not have exactly the declared shape
becomes NULL instead of raising, because the extracts carry junk values and
Spark runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"
DAY_FIRST_FORMAT = "dd-MM-yyyy HH:mm"

# Exact shapes accepted before the strict datetime parser runs.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}\z"
# Decimal text: optional sign, digits, optional fraction.
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Whole number: optional minus sign and digits.
INTEGER_SHAPE = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_code(c: str | Column) -> Column:
    """Strip outer spaces (only U+0020; tabs stay) and upper-case by Unicode rules."""
    return F.upper(F.trim(_col(c)))


def trim_text(c: str | Column) -> Column:
    """Strip outer spaces, keep case."""
    return F.trim(_col(c))


def strip_label(c: str | Column) -> Column:
    """Lower-case with all outer white space removed, for case-blind comparisons."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` naming a real date becomes that date; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, ISO_DATE_FORMAT))


def parse_day_first_date(c: str | Column) -> Column:
    """``dd-MM-yyyy HH:mm`` naming a real date and time becomes its date; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_SHAPE),
                  F.try_to_timestamp(c, F.lit(DAY_FIRST_FORMAT)).cast("date"))


def parse_money(c: str | Column) -> Column:
    """Decimal text, outer spaces ignored, rounded half-up to cents; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("decimal(18,2)"))


def parse_int(c: str | Column) -> Column:
    """Optional minus sign and digits, outer spaces ignored; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("int"))
