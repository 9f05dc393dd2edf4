"""String splitting and rendering with the rules of line-oriented text jobs.

All functions build native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words in whitespace tokenisation: space, tab,
# line feed, carriage return and form feed. Vertical tab and Unicode spaces
# are part of words.
WORD_SEPARATORS = " \t\n\r\f"
_WORD_SPLIT_REGEX = "[ \\t\\n\\r\\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``, dropping trailing empty fields.

    Inner and leading empty fields are kept. An empty string gives ``[""]`` and
    a string made only of separators gives ``[]``. Spark's own ``split`` keeps
    trailing empties.
    """
    c = _col(c)
    quoted = re.escape(sep)
    if len(sep) > 1:
        # Separators can overlap at the end, so the text is split from its start first.
        parts = F.split(c, quoted, -1)
        filled = F.array_position(F.transform(F.reverse(parts), lambda part: part != ""), True)
        kept = F.when(filled > 0, F.size(parts) - filled.cast("int") + 1).otherwise(0)
        return F.when(c == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, kept))
    stripped = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def tokenize(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.array_remove(F.split(_col(c), _WORD_SPLIT_REGEX, -1), "")


def first_field(c: Column | str, sep: str = ",") -> Column:
    """Text before the first ``sep``, or the whole string when there is none."""
    return F.substring_index(_col(c), sep, 1)


def render_list(arr: Column | str) -> Column:
    """Format an array of strings as ``[a, b, c]``."""
    return F.concat(F.lit("["), F.array_join(_col(arr), ", "), F.lit("]"))


def render_pair(left: Column | str, right: Column | str) -> Column:
    """Format two values as ``(left,right)``."""
    return F.concat(F.lit("("), _col(left).cast("string"), F.lit(","),
                    _col(right).cast("string"), F.lit(")"))


def join_fields(sep: str, *cols: Column | str) -> Column:
    """Join values with ``sep``; a null value makes the whole line null.

    ``concat_ws`` silently skips nulls, which would shift fields, so plain
    ``concat`` is used instead.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


# Unicode White_Space characters other than the no-break spaces U+00A0,
# U+2007 and U+202F, as a regular-expression character class.
BLANK_CHARS = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{1680}\\x{2000}-\\x{2006}"
               "\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only strings.

    White space is Unicode white space except the no-break spaces (see
    :data:`BLANK_CHARS`); tabs and other separators count, so a plain
    ``trim`` would not do.
    """
    c = _col(c)
    return c.isNull() | c.rlike(f"\\A{BLANK_CHARS}*\\z")
