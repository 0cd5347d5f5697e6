"""Text cleaning used when conforming values to table columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII whitespace, the information
# separators 0x1c-0x1f, NEL, and Unicode space separators.
_BLANK = r"^[\s\x{1c}-\x{1f}\x{85}\p{Z}]*$"


def is_blank(c: Column) -> Column:
    """Empty or whitespace-only text (tabs and Unicode spaces included)."""
    return c.rlike(_BLANK)


def blank_to_null(c: Column) -> Column:
    return F.when(~is_blank(c), c)


def cut_utf8(c: Column, max_bytes: int | Column) -> Column:
    """Cut text to at most `max_bytes` UTF-8 bytes, at a whole character.

    The byte prefix is repaired with make_valid_utf8. When the cut fell on a
    character boundary the repaired prefix is a prefix of the original;
    otherwise the cut-off character became replacement characters at the end,
    which are removed.
    """
    r = F.make_valid_utf8(F.substring(F.encode(c, "UTF-8"), 1, max_bytes).cast("string"))
    clean_cut = (F.octet_length(r) <= max_bytes) & (F.left(c, F.char_length(r)) == r)
    return (F.when(F.octet_length(c) <= max_bytes, c)
            .when(clean_cut, r)
            .otherwise(F.regexp_replace(r, "\uFFFD+$", "")))


def clean_texts(values: list[Column], widths: list[int | None]) -> Column:
    """Blank-to-null and width cuts for many columns at once, as one array.

    One lambda over an array keeps the generated code small when a table has
    dozens of text columns; element i of the result belongs to values[i].
    A width of None means no limit.
    """
    big = 1 << 30
    arr = F.array(*[v.cast("string") for v in values])
    w = F.array(*[F.lit(big if x is None else x) for x in widths])
    return F.zip_with(arr, w, lambda x, n: cut_utf8(blank_to_null(x), n))


def clean_text(c: Column, max_bytes: int | None) -> Column:
    """Blank to null, then cut to the column width in bytes."""
    c = blank_to_null(c)
    return c if max_bytes is None else cut_utf8(c, max_bytes)


# Word boundaries: an uppercase letter after a lowercase letter or digit, and
# the last capital of an acronym that starts a capitalised word.
_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def camel_to_snake(name: str) -> str:
    """camelCase to snake_case, keeping acronyms whole; an existing '_' is kept as is.

    'studentId' -> 'student_id', 'HTTPStatusCode' -> 'http_status_code',
    'meetingTime_id' -> 'meeting_time_id'.
    """
    return _WORD_BOUNDARY.sub("_", name).lower()
