"""Surrogate keys and name joining."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*parts: str | Column) -> Column:
    """Deterministic surrogate key: lower-case hex SHA-256 of the non-NULL parts joined with '|'.

    Each part is cast to text first (integers in decimal). NULL parts are skipped, so the key
    is never NULL; when every part is NULL the empty text is hashed.
    """
    text = F.concat_ws(KEY_SEPARATOR, *[_col(p).cast("string") for p in parts])
    return F.sha2(text, 256)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space, skipping NULL parts ('' when both are NULL)."""
    return F.concat_ws(" ", _col(first), _col(last))
