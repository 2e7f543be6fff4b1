"""Exact numeric parsing and rounding.

Spark 4 runs in ANSI mode: casting ``'7.6'`` to an integer raises, decimal to
integer truncates, and dividing by zero raises. The helpers here parse text
through DECIMAL, round half away from zero, and return NULL instead of raising
where the input cannot be read or a divisor is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crustflow.functions.text import ColumnLike, _col

# A plain decimal number: optional sign, digits with an optional fraction.
# Thousands separators, decimal commas, exponents and words are not numbers here.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Enough fraction digits that parsing never rounds real-world measures, and
# twenty integer digits, more than any kilometre or minute count needs.
_PARSE_TYPE = "decimal(38,18)"


def parse_number(text: ColumnLike, scale: int = 0) -> Column:
    """Read plain decimal text and round it half away from zero to ``scale`` places.

    Returns a DECIMAL column; text that is not a plain decimal number, or that
    overflows, gives NULL.
    """
    t = _col(text)
    readable = t.rlike(DECIMAL_TEXT_PATTERN)
    value = F.when(readable, t.try_cast(_PARSE_TYPE))
    return F.round(value, scale)


def round_half_away(c: ColumnLike, scale: int = 2) -> Column:
    """Round half away from zero and return DOUBLE.

    For DECIMAL input the rounding is exact. For DOUBLE input Spark rounds the
    shortest decimal text of the value, so ``1.005`` becomes ``1.01``.
    """
    return F.round(_col(c), scale).cast("double")


def exact_ratio(numerator: ColumnLike, denominator: ColumnLike, scale: int = 2) -> Column:
    """Round ``numerator / denominator`` half away from zero, computed in DECIMAL.

    Both inputs are integers (counts, sums of whole minutes, scaled kilometres).
    The quotient is formed with 18 fraction digits before rounding, so the
    result equals rounding the exact rational value. A zero or NULL
    denominator gives NULL rather than an error.
    """
    n = _col(numerator).cast("decimal(20,0)")
    d = _col(denominator).cast("decimal(18,0)")
    q = F.when(d != 0, n / d)
    return F.round(q, scale).cast("double")


def decimal_mean(c: ColumnLike, scale: int = 10) -> Column:
    """Mean of a DOUBLE column to ``scale`` decimals, summed in DECIMAL so that row order has no effect.

    Values enter with 16 decimals, all that a double of this size holds. The
    mean is rounded to fewer, which restores ratios that the doubles cut off:
    three thirds count as one, and a mean on a rounding tie stays on it.
    """
    return F.round(F.avg(_col(c).cast("decimal(30,16)")), scale)
