"""Text normalizations used on personnel and retail records.

All functions return Spark ``Column`` expressions built from JVM built-ins, so
they run inside whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c) -> Column:
    """Missing sheet cells are the empty string, never NULL."""
    return F.coalesce(col_or_name(c), F.lit(""))


def strip_ws(c) -> Column:
    """Remove white space at both ends (spaces, tabs, carriage returns, ...)."""
    return F.regexp_replace(col_or_name(c), r"^\s+|\s+$", "")


def squash_ws(c) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def match_key(c) -> Column:
    """Case- and spacing-insensitive key: trimmed, runs collapsed, lower-cased."""
    return F.lower(squash_ws(c))


def email_key(c) -> Column:
    """Email address as a join key: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


@functools.lru_cache(maxsize=1)
def unicode_digit_class() -> str:
    """Regex class body of every character Python's ``str.isdigit`` accepts.

    That is Unicode numeric type Decimal or Digit: ASCII and other scripts'
    decimal digits plus superscripts, circled digits and the like.  The class
    is derived from the running interpreter's Unicode tables.
    """
    ranges = []
    start = prev = None
    for cp in range(0x110000):
        if chr(cp).isdigit():
            if start is None:
                start = cp
            elif cp != prev + 1:
                ranges.append((start, prev))
                start = cp
            prev = cp
    ranges.append((start, prev))
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


def phone_digits(c) -> Column:
    """Keep only digits; when the value starts with '+', keep every '+' as well.

    ``'+1-202-555-0102'`` gives ``'+12025550102'``, ``'+1+2'`` stays and
    ``' +12'`` gives ``'12'`` (the first character is a space).
    """
    c = col_or_name(c)
    digits = unicode_digit_class()
    return (F.when(c.startswith("+"), F.regexp_replace(c, f"[^+{digits}]", ""))
            .otherwise(F.regexp_replace(c, f"[^{digits}]", "")))


def strip_hyphens(c) -> Column:
    """Social security number without hyphens; nothing else changes."""
    return F.translate(col_or_name(c), "-", "")


def zero_fill(c, width: int = 2) -> Column:
    """Left-pad with '0' to ``width``, after a leading sign; never truncates."""
    c = col_or_name(c)
    signed = c.startswith("-") | c.startswith("+")
    return (F.when(F.length(c) >= width, c)
            .when(signed, F.concat(F.substring(c, 1, 1),
                                   F.lpad(F.substring(c, 2, width), width - 1, "0")))
            .otherwise(F.lpad(c, width, "0")))


def compact_date(c) -> Column:
    """``m/d/y`` becomes ``mmddy``; any other shape passes through unchanged.

    Month and day are zero-filled to two characters, the year is kept as is,
    and nothing is validated: ``'13/45/1990'`` gives ``'13451990'``.
    """
    c = col_or_name(c)
    parts = F.split(c, "/", -1)
    compact = F.concat(zero_fill(F.get(parts, 0)), zero_fill(F.get(parts, 1)), F.get(parts, 2))
    return F.when(c.contains("/") & (F.size(parts) == 3), compact).otherwise(c)


def fdf_escape(c) -> Column:
    """Put a backslash before every backslash and parenthesis (one pass)."""
    return F.regexp_replace(col_or_name(c), r"([\\()])", r"\\$1")


def underscore_spaces(c) -> Column:
    return F.translate(col_or_name(c), " ", "_")


def form_file_name(first="first_name", last="last_name") -> Column:
    """Output name of a form: ``i-9_<first>_<last>.pdf`` with spaces as underscores."""
    return F.concat(F.lit("i-9_"), underscore_spaces(blank_if_null(first)), F.lit("_"),
                    underscore_spaces(blank_if_null(last)), F.lit(".pdf"))
