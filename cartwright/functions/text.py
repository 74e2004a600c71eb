"""Text normalisation rules: trimming, case, codes, phone numbers, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after whitespace or after ASCII punctuation other than the
# apostrophe, the backtick and the equals sign ("o'neil" -> "O'neil",
# "stoke-on-trent" -> "Stoke-On-Trent").
_WORD_BREAK = r"(?<=[\s\p{Punct}&&[^'`=]])"

# Text values that count as true when a flag is given as text.
TRUTHY = ("1", "yes", "true", "y")


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and newlines stay)."""
    return F.trim(c)


def lower_trim(c: Column) -> Column:
    return F.lower(F.trim(c))


def upper_trim(c: Column) -> Column:
    return F.upper(F.trim(c))


def title_case(c: Column, trim: bool = False) -> Column:
    """Lower-case the text, then upper-case the first character of every word.

    The text is split just after each word break, every piece gets its first
    character upper-cased, and the pieces are joined again. Unicode letters
    change case by Unicode rules.
    """
    base = F.lower(F.trim(c) if trim else c)
    pieces = F.split(base, _WORD_BREAK)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(base.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def snake_code(c: Column, trim: bool = True) -> Column:
    """Lower-case and turn each space into an underscore (``' Mobile App '`` -> ``mobile_app``)."""
    return F.lower(F.translate(F.trim(c) if trim else c, " ", "_"))


def digits_tail(c: Column, keep: int = 10) -> Column:
    """Keep only the digits 0-9, then the last ``keep`` of them (shorter stays as is)."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) > keep, F.substring(digits, -keep, keep)).otherwise(digits)


def flag_from_text(c: Column, truthy: tuple[str, ...] = TRUTHY) -> Column:
    """Trimmed, lower-cased text in ``truthy`` is true; anything else, NULL included, is false."""
    return F.coalesce(F.lower(F.trim(c)).isin(*truthy), F.lit(False))


def mask_name(customer_id: Column) -> Column:
    """Masked customer name outside production: ``Customer_<id>``, NULL when the id is NULL."""
    return F.concat(F.lit("Customer_"), customer_id)
