"""Calendar attributes and demographic bands derived in the gold layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the patient dimension and the facts, bounds inclusive. Anything
# that is not below 65 and not inside a band -- including an unknown age --
# falls into the last band.
AGE_BANDS = (("Under 18", None, 17), ("18-34", 18, 34), ("35-49", 35, 49), ("50-64", 50, 64))
OLDEST_BAND = "65+"


def age_group(age: str | Column) -> Column:
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age <= high if low is None else age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OLDEST_BAND)


def calendar_columns(date_col: str, prefix: str) -> dict[str, Column]:
    """``<prefix>_year``, ``_month``, ``_month_name`` (English) and ``_quarter``."""
    d = F.col(date_col)
    return {
        f"{prefix}_year": F.year(d),
        f"{prefix}_month": F.month(d),
        f"{prefix}_month_name": F.date_format(d, "MMMM"),
        f"{prefix}_quarter": F.quarter(d),
    }


def day_of_week_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def weekend_flag(d: Column) -> Column:
    """'Yes' on Saturday and Sunday, else 'No'."""
    return F.when(F.dayofweek(d).isin(1, 7), "Yes").otherwise("No")
