"""Column-expression builders for cleaning raw retail values.

Every function here takes and returns a :class:`pyspark.sql.Column`, so the
rules run inside Spark's generated code over whole tables; no value ever
enters Python.
"""

from cartwright.functions.dates import ntz_literal, parse_day_first_timestamp, parse_flexible_date
from cartwright.functions.keys import row_key, surrogate_key
from cartwright.functions.numbers import (
    clean_amount,
    clean_discount,
    clean_quantity,
    gross_amount,
    margin_pct,
    money6,
    parse_double,
    parse_whole_number,
    rounded_ratio,
    safe_net_amount,
)
from cartwright.functions.text import (
    digits_tail,
    flag_from_text,
    lower_trim,
    mask_name,
    snake_code,
    title_case,
    trim_spaces,
    upper_trim,
)

__all__ = [
    "clean_amount",
    "clean_discount",
    "clean_quantity",
    "digits_tail",
    "flag_from_text",
    "gross_amount",
    "lower_trim",
    "margin_pct",
    "mask_name",
    "money6",
    "ntz_literal",
    "parse_day_first_timestamp",
    "parse_double",
    "parse_flexible_date",
    "parse_whole_number",
    "rounded_ratio",
    "row_key",
    "safe_net_amount",
    "snake_code",
    "surrogate_key",
    "title_case",
    "trim_spaces",
    "upper_trim",
]
