"""Encoding rows as compact JSON record values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(*cols: str) -> Column:
    """A JSON object of ``cols`` in the given order.

    NULL fields are written as JSON ``null``, no whitespace separates tokens, and non-ASCII
    characters stay as UTF-8 text.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
