"""Strict integer parsing and parity routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only, anchored at both ends of the
# whole string (\A and \z, so a trailing line break is not forgiven).
STRICT_INT_PATTERN = "\\A[+-]?[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_int(c: Column | str) -> Column:
    """True when the text is a signed 32-bit integer in strict form.

    Leading zeros are allowed; spaces, decimal points, other digits and values
    outside the 32-bit range are not. Null text gives false.
    """
    c = _col(c)
    return F.coalesce(c.rlike(STRICT_INT_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def parse_int(c: Column | str) -> Column:
    """Parse strict 32-bit integer text; malformed text gives null.

    A bare cast would accept surrounding spaces, so the text is checked against
    :data:`STRICT_INT_PATTERN` before ``try_cast``.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def parity(n: Column | str) -> Column:
    """``'even'`` when divisible by two (zero and negatives included), else ``'odd'``."""
    n = _col(n)
    return F.when(n % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
