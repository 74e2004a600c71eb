"""Lenient number parsing and the money arithmetic of the order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent syntax in ASCII digits. Spark's own casts would also accept
# "NaN", "Infinity", suffixes such as "10d", digits of other scripts, and tabs or
# newlines around the number.
_PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _plain(text: Column, kind: str) -> Column:
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(kind))


def clean_amount(c: Column) -> Column:
    """Remove every ``$`` and ``,``, trim, read as decimal(12,2) rounded half-up.

    Any other text (other currency signs, ``n/a``, more than 10 integer
    digits) gives NULL. A decimal comma is therefore misread, on purpose.
    """
    return _plain(F.trim(F.translate(c, "$,", "")), "decimal(12,2)")


def parse_whole_number(c: Column) -> Column:
    """Decimal text rounded half-up to a whole number, as a long; else NULL."""
    return _plain(F.trim(c), "decimal(38,0)").try_cast("long")


def parse_double(c: Column) -> Column:
    """Plain decimal or exponent text read as a double; anything else gives NULL."""
    return _plain(F.trim(c), "double")


def clean_quantity(c: Column) -> Column:
    """Whole-number quantity; zero or unreadable gives NULL, negatives stay."""
    q = parse_whole_number(c)
    return F.when(q != 0, q)


def clean_discount(c: Column, limit: float = 60.0) -> Column:
    """Discount percent; above ``limit`` gives NULL (not the limit), negatives stay."""
    d = parse_double(c)
    return F.when(d <= F.lit(limit), d)


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """Exact ``quantity * unit_price`` as decimal(33,2); NULL if either is NULL."""
    return quantity.cast("decimal(20,0)") * unit_price


def safe_net_amount(gross: Column, discount_pct: Column) -> Column:
    """``gross * (1 - discount / 100)`` as a double, a NULL discount counting as 0."""
    return gross.cast("double") * (F.lit(1.0) - F.coalesce(discount_pct, F.lit(0.0)) / F.lit(100.0))


def margin_pct(list_price: Column, cost_price: Column) -> Column:
    """``(list - cost) / list * 100`` to 2 places; NULL when list is 0 or NULL."""
    return F.round(F.try_divide(list_price - cost_price, F.when(list_price != 0, list_price)) * 100.0, 2)


def money6(c: Column) -> Column:
    """A double amount rounded half-up to 6 places as an exact decimal.

    Summing exact decimals instead of doubles makes totals independent of
    row order, so ranks and reports are reproducible on any cluster layout.
    """
    return c.try_cast("decimal(38,6)")


def rounded_ratio(num: Column, den: Column, times: int = 1, places: int = 2) -> Column:
    """``num / den * times`` rounded half-up to ``places``; NULL when ``den`` is 0 or NULL.

    Computed in exact decimals with at least 16 fractional digits before the
    final rounding, so the result is a true half-up rounding of the ratio.
    Numerators from 10^18 on leave room for 6 fractional digits.
    """
    d = F.when(den != 0, den).cast("decimal(20,0)")

    def ratio(kind: str) -> Column:
        n = num.try_cast(kind)
        if times != 1:
            n = F.try_multiply(n, F.lit(times).cast("decimal(6,0)"))
        return F.round(F.try_divide(n, d), places).try_cast(f"decimal(38,{places})")

    return F.coalesce(ratio("decimal(24,6)"), ratio("decimal(38,6)"))
