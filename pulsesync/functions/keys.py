"""Identity keys derived from raw columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTALLATION_SEPARATOR = "|"


def composite_key(*cols: Column | str, sep: str = INSTALLATION_SEPARATOR) -> Column:
    """Join parts with ``sep``; a NULL part is written as empty, never NULL.

    Parts are not escaped, so different tuples can produce the same key.
    """
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def installation_key(
    editor: Column | str = "editor",
    operating_system: Column | str = "operating_system",
    machine: Column | str = "machine",
) -> Column:
    """An installation: editor, operating system and machine joined by a pipe."""
    return composite_key(editor, operating_system, machine)


def present(c: Column | str) -> Column:
    """True when a key is usable: neither NULL nor the empty string."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != F.lit(""))


def email_key(email: Column | str) -> Column:
    """Loose form of an email: spaces and tabs trimmed at both ends, ASCII
    letters lower-cased; NULL when nothing is left."""
    col = F.col(email) if isinstance(email, str) else email
    trimmed = F.trim(col, F.lit(" \t"))
    folded = F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(folded != F.lit(""), folded)
