"""A fixed-size filter that keeps rows out of a shuffle when their id cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


def only_likely(rows: DataFrame, ids: DataFrame, row_id: str, id_col: str, slots: int = SLOTS) -> DataFrame:
    """The ``rows`` whose id may be among ``ids``; no matching row is lost.

    Ids are hashed to ``slots`` bits (2 MB), so what is broadcast never grows with the data. Where
    ids outnumber the slots the filter lets more rows pass, which costs time, not results.
    """
    slot = lambda column: F.pmod(F.xxhash64(F.col(column)), F.lit(slots))
    bits = ids.select(slot(id_col).alias("s")).groupBy(F.bitmap_bucket_number("s").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("_bits"))
    position = F.bitmap_bit_position(slot(row_id))
    keyed = rows.withColumn("_bucket", F.bitmap_bucket_number(slot(row_id)))
    return keyed.join(F.broadcast(bits), "_bucket").where(_bit(F.col("_bits"), position)).select(*rows.columns)


def _bit(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1
