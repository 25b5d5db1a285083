"""Column expressions for typing raw text and for the report arithmetic.

Everything here returns a `Column`, so it stays inside whole-stage codegen:
no Python runs per row.

Money stays decimal from parsing to output. Ratios are computed on decimals
cast to a precision that leaves Spark 18 fractional digits in the quotient, so
rounding half up to one or two places is exact for any sum that fits in
sixteen integer digits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money as exported: at most two decimals; sums of it get ten more digits.
MONEY = DecimalType(12, 2)
SUM_MONEY = DecimalType(22, 2)
PCT = DecimalType(10, 1)

# Text accepted as money once trimmed and stripped of thousands commas:
# digits with an optional dot and at most two decimals. Credit notes are negative.
_MONEY_TEXT = r"^-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"

# Dates in their usual form. `$` would let a line end follow.
_DATE_TEXT = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"

# Operand types for quotients: Spark keeps 18 fractional digits for
# decimal(20, s) / decimal(18, s).
_NUM = DecimalType(20, 2)
_DEN = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """Money text trimmed and without thousands commas."""
    return F.replace(F.trim(_col(c)), F.lit(","), F.lit(""))


def parse_money(c: Column | str) -> Column:
    """Money text (' 3,941.97 ') to decimal(12,2); anything unreadable is null."""
    t = money_text(c)
    return F.when(t.rlike(_MONEY_TEXT), t.try_cast(MONEY))


def parse_date(c: Column | str) -> Column:
    """Date text, trimmed and read as yyyy-MM-dd; anything else is null.

    A plain cast reads the usual form several times faster than a pattern does.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_DATE_TEXT), t.try_cast("date")).otherwise(F.try_to_date(t, "yyyy-MM-dd"))


def is_blank(c: Column | str) -> Column:
    """True for null text or text that is empty once trimmed."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def is_chosen(c: Column | str, values: Iterable) -> Column:
    """True where a value is among those chosen; None among them chooses blanks."""
    c, values = _col(c), list(values)
    known = c.isin([v for v in values if v is not None])
    return known | c.isNull() if None in values else known


def month_key(d: Column | str) -> Column:
    """Sortable month label of a date, as 2023-08."""
    return F.date_format(_col(d), "yyyy-MM")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def count_status(status: Column | str, value: str) -> Column:
    """Number of rows whose status text equals `value` exactly."""
    return F.count_if(_col(status) == F.lit(value))


def sum_if_status(
    amount: Column | str, status: Column | str, value: str, zero: bool = True
) -> Column:
    """Sum of amounts of rows whose status equals `value` exactly.

    With `zero`, a group without such an amount gives 0 instead of null.
    """
    s = F.sum(F.when(_col(status) == F.lit(value), _col(amount)))
    return F.coalesce(s, F.lit(0).cast(SUM_MONEY)) if zero else s


def round_ratio(
    num: Column, den: Column, digits: int, out: DecimalType, scale: int = 1
) -> Column:
    """round(num * scale / den, digits), half up, as `out`; null if den is 0 or null."""
    n = num * F.lit(scale) if scale != 1 else num
    q = F.try_divide(n.cast(_NUM), den.cast(_DEN))
    return F.round(q, digits).cast(out)


def pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """Percentage part * 100 / whole rounded half up, as decimal(10,1)."""
    return round_ratio(part, whole, digits, PCT, scale=100)


def avg_money(total: Column, n: Column) -> Column:
    """total / n rounded half up to cents, as decimal(22,2); null when n is 0."""
    return round_ratio(total, n, 2, SUM_MONEY)


def ratio(num: Column, den: Column, scale: int = 100) -> Column:
    """Unrounded num * scale / den as a double; 0 when den is 0 or null."""
    n = num * F.lit(scale) if scale != 1 else num
    q = F.try_divide(n.cast(_NUM), den.cast(_DEN))
    return F.coalesce(q.cast("double"), F.lit(0.0))
