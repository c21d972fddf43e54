"""Reusable column expressions.

All helpers return native Spark expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def as_of_time(as_of: str | _dt.datetime = DEFAULT_AS_OF) -> _dt.datetime:
    """``as_of`` with its time zone; without one it is a UTC wall-clock time."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=_dt.timezone.utc)


def as_of_literal(as_of: str | _dt.datetime = DEFAULT_AS_OF) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session time zone."""
    return F.lit(as_of_time(as_of))


def as_of_date(as_of: str | _dt.datetime = DEFAULT_AS_OF) -> _dt.date:
    """The UTC calendar date of ``as_of``."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(_dt.timezone.utc)
    return as_of.date()


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def truthy_text(col: Column | str) -> Column:
    """Not NULL and not the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)


def truthy_array(col: Column | str) -> Column:
    """Not NULL and holding at least one element."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.size(c) > 0)


def empty_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def empty_array_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.array().cast("array<string>"))


# Whitespace as Python's ``str.split`` and ``str.strip`` see it: ASCII whitespace, the information
# separators, next line, no-break space and the Unicode space, line and paragraph separators.
WHITESPACE_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
TOKEN_PATTERN = r"[^\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def unicode_strip(col: Column | str) -> Column:
    """Strip leading and trailing whitespace, Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, F.lit(f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"), F.lit(""))


def whitespace_tokens(col: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def title_case(col: Column | str) -> Column:
    """Title case: each maximal run of letters gets an upper-case first letter and a lower-case rest; other
    characters are unchanged (``usb-c 4k`` becomes ``Usb-C 4K``).

    The text is split into alternating letter and non-letter runs, letter runs are re-cased and the runs
    are joined again.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def xml_escape(col: Column | str) -> Column:
    """Escape text for an XML element body: ``&`` first, then ``<`` and ``>``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def money_text(col: Column | str) -> Column:
    """A decimal amount printed with exactly two places and no exponent or grouping."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(38,2)").cast("string")
