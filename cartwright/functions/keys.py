"""Deterministic hash keys built from several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part in the fact table's line key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _hash_parts(parts: list[Column], sep: str, null_as: str) -> Column:
    # concat_ws skips NULLs, so each part is made non-NULL first to keep positions.
    texts = [F.coalesce(p.cast("string"), F.lit(null_as)) for p in parts]
    return F.md5(F.concat_ws(sep, *texts))


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``, a NULL part written as a fixed token."""
    return _hash_parts(list(parts), "-", SURROGATE_NULL)


def row_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``, a NULL part written as the empty string."""
    return _hash_parts(list(parts), "|", "")
