"""Joins that stay even when one group holds a third of the rows, and small when few rows have a match."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 32


def part_of(id_column: str) -> Column:
    """The part of its group that a row belongs to."""
    return F.pmod(F.xxhash64(id_column), F.lit(PARTS)).cast("int")


def parts_of(copies: str, only_id: str) -> Column:
    """The parts that a group needs a row for: all, or the one of its only member."""
    return F.explode(F.when(F.col(copies) > 1, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(part_of(only_id))))


def likely_rows(rows: DataFrame, id_column: str, ids: DataFrame, bits: int = 26) -> DataFrame:
    """All ``rows`` whose id is in ``ids`` (one column), and a few others; none is shuffled.

    The ids mark places in a bitmap of ``2 ** bits`` bits, which is broadcast. The more ids there
    are, the more other rows stay, so this only makes a following join smaller.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << bits))
    marked = ids.select(place(ids.columns[0]).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bitmap"))
    at = F.bitmap_bit_position(place(id_column)).cast("int")
    byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(marked), F.bitmap_bucket_number(place(id_column)) == F.col("_bucket"))
    return found.where(F.getbit(byte, at.bitwiseAND(F.lit(7))) == 1).select(*rows.columns)
