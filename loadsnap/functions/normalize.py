"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# Turkish letters and the Latin base letters they fold to, position by position.
TURKISH_LETTERS = "İıŞşÇçĞğÖöÜü"
LATIN_BASE_LETTERS = "IiSsCcGgOoUu"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_code(c: str | Column) -> Column:
    """Trim and upper-case a code such as a currency or unit ('try', ' TRY' -> 'TRY')."""
    return F.upper(F.trim(col_of(c)))


def folded_text(c: str | Column) -> Column:
    """Trim, fold Turkish letters to their Latin base letters and upper-case."""
    return F.upper(F.translate(F.trim(col_of(c)), TURKISH_LETTERS, LATIN_BASE_LETTERS))


def travel_direction(c: str | Column) -> Column:
    """Unify arrival/departure spellings ('GİRİŞ', 'Giris', 'ÇIKIŞ ', 'CIKIS' ...)."""
    folded = folded_text(c)
    return (
        F.when(folded == F.lit("GIRIS"), F.lit("arrival"))
        .when(folded == F.lit("CIKIS"), F.lit("departure"))
        .otherwise(F.lit("unknown"))
    )


def date_from_id(c: str | Column) -> Column:
    """Read a ``yyyyMMdd`` integer as a date; NULL when it is not a valid calendar day."""
    return F.try_to_date(F.lpad(col_of(c).cast("string"), 8, "0"), "yyyyMMdd")


def id_from_date(c: str | Column) -> Column:
    """Write a date as a ``yyyyMMdd`` integer."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_id(c: str | Column) -> Column:
    """``yyyyMM`` of a date, as an integer."""
    d = col_of(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def iso_weekday(c: str | Column) -> Column:
    """ISO weekday of a date: 1 Monday .. 7 Sunday."""
    return (F.weekday(col_of(c)) + 1).cast("int")


def week_start(c: str | Column) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_trunc("week", col_of(c)).cast("date")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Time from one timestamp without time zone to another in days of 24 hours, with fractions."""
    seconds = (col_of(end) - col_of(start)).cast("interval second").cast("decimal(20,6)")
    return seconds.cast("double") / 86400


def comparable_text(field: StructField) -> Column:
    """A column's values as text, one text per value: floats are normalised first so that
    -0.0 and 0.0 count as one value (NaN already has one text)."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        c = c + F.lit(0.0)
    return c.cast("string")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the divisor is 0."""
    n = col_of(numerator).cast("double")
    d = col_of(denominator).cast("double")
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(n / d)


def change_ratio(current: str | Column, previous: str | Column) -> Column:
    """current / previous - 1 as a double; NULL when either is NULL or previous is 0."""
    return ratio(current, previous) - F.lit(1.0)


def null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    """AND of ``l <=> r`` over column pairs (NULL equals NULL)."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
