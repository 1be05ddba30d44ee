"""Expressions that shape summary values into published field values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A list item is kept when it holds a character that is neither a pipe nor
# whitespace (tab to carriage return, Unicode space separators, U+2028,
# U+2029 and U+FEFF).
CONTENT_PATTERN = r"[^|\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

_ITEM_SEPARATOR = ",\n  "


def zero_to_null(c: Column) -> Column:
    """Publish 0 (and NULL) as NULL; other values unchanged."""
    return F.when(c != F.lit(0), c)


def clean_values(arr: Column) -> Column:
    """Drop NULL items and items made only of pipes and whitespace.

    Kept items are not trimmed.  A NULL array stays NULL.
    """
    return F.filter(arr, lambda x: x.isNotNull() & x.rlike(CONTENT_PATTERN))


def json_list(arr: Column) -> Column:
    """Serialize an array of strings as two-space-indented JSON text.

    ``["a", "b"]`` becomes ``[\\n  "a",\\n  "b"\\n]``; an empty or NULL array
    gives NULL.  Items are JSON-quoted one by one (quotes, backslashes and
    control characters escaped, non-ASCII kept as is).
    """
    quoted = F.transform(arr, _quote)
    body = F.array_join(quoted, _ITEM_SEPARATOR)
    return F.when(
        F.size(arr) > 0,
        F.concat(F.lit("[\n  "), body, F.lit("\n]")),
    )


def _quote(x: Column) -> Column:
    """One string as a JSON string literal: ``to_json`` of a one-item array
    with the enclosing brackets removed."""
    wrapped = F.to_json(F.array(x))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def clean_json_list(arr: Column) -> Column:
    """:func:`clean_values` then :func:`json_list`."""
    return json_list(clean_values(arr))


def json_list_length(text: Column) -> Column:
    """Number of items in a published JSON list (0 for NULL)."""
    return F.coalesce(F.json_array_length(text), F.lit(0)).cast("long")
