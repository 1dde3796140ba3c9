"""Small text expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that trailing-whitespace stripping removes (as a Python str.strip() would).
TRAILING_SPACE = r"[\s\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+$"


def rstrip_space(col: Column) -> Column:
    return F.regexp_replace(col, TRAILING_SPACE, "")


def url_quote(col: Column) -> Column:
    """Percent-encode UTF-8 bytes except A-Z a-z 0-9 '_' '.' '-' '/'; space becomes %20, '+' becomes %2B."""
    encoded = F.url_encode(col)
    return F.replace(F.replace(F.replace(encoded, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
                     F.lit("%2F"), F.lit("/"))


def plain_decimal(col: Column, precision: int = 12, scale: int = 2) -> Column:
    """Text that is a plain decimal number as ``decimal(p, s)``; anything else (``''``, ``'ask'``) is NULL."""
    return F.when(col.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), col.try_cast(f"decimal({precision},{scale})"))
