"""A portable key hash: the first 8 hex digits of the lowercase MD5 of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """Integer value of the first 8 hexadecimal digits of md5(text) (UTF-8 bytes)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_bucket(text: Column, buckets: int) -> Column:
    """``pmod(h, buckets)`` for the MD5 prefix hash ``h``."""
    return F.pmod(md5_prefix_int(text), F.lit(buckets))
