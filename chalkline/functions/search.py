"""Case-insensitive literal substring matching for name searches in the report forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that a search form submits for an empty field.
NO_FILTER_VALUES = ("", "0")
# Trimmed from a teacher search: space, tab, line feed, carriage return, vertical tab and NUL.
TRIM_CHARS = " \t\n\r\v\0"


def is_filter(text: str | None) -> bool:
    """Check whether the search text should be applied as a filter."""
    return text is not None and text not in NO_FILTER_VALUES


def name_matches(name: Column | str, text: Column, *, trim: bool = False) -> Column:
    """Check whether a name contains the search text. ``%`` and ``_`` are not wildcards.

    If the text is null or in ``NO_FILTER_VALUES``, every name matches; otherwise null names never
    match. This is checked before trimming, so whitespace-only text with ``trim`` matches exactly
    the non-null names.
    """
    substring = F.btrim(text, F.lit(TRIM_CHARS)) if trim else text
    return (
        text.isNull()
        | text.isin(*NO_FILTER_VALUES)
        | F.lower(name).contains(F.lower(substring))
    )
