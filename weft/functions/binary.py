"""Binary payloads as hexadecimal text and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string pattern of well-formed hex text: pairs of hex digits, any case.
HEX_PATTERN = "\\A(?:[0-9a-fA-F]{2})*\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_hex(c: Column | str) -> Column:
    """Lower-case hex, two digits per byte; null stays null, empty gives ''."""
    return F.lower(F.hex(_col(c)))


def is_hex(c: Column | str) -> Column:
    """True for well-formed hex text (even length, digits 0-9, a-f, A-F only)."""
    return _col(c).rlike(HEX_PATTERN)


def from_hex(c: Column | str) -> Column:
    """Bytes of well-formed hex text; malformed or null text gives null.

    Spark's ``unhex`` would pad odd-length text and guess, so the text is
    checked against :data:`HEX_PATTERN` first.
    """
    c = _col(c)
    return F.when(is_hex(c), F.unhex(c))
