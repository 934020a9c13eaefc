"""Find rows whose key may be among many others, without a shuffle of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27
#: Bits of one row of the bitmap, as ``bitmap_construct_agg`` makes them.
PART_BITS = 15


def split_by_members(rows: DataFrame, key: Column, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in the only column of ``members``, and those whose key surely is not.

    Keys are long hashes; a null counts as no member.  All members and few others are in the first part, so a join
    that settles it moves few rows.  What travels to the rows is a bitmap of 2^27 bits, in 4096 rows of 4 KB, whatever
    the number of members.
    """
    slot = F.col(members.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1)
    bits = members.select(F.shiftright(slot, PART_BITS).alias("part"), slot.bitwiseAND((1 << PART_BITS) - 1).alias("bit"))
    bitmap = bits.where("part is not null").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))

    own = key.bitwiseAND((1 << FILTER_BITS) - 1)
    place = F.shiftright(own.bitwiseAND((1 << PART_BITS) - 1), 3).cast("int") + 1
    byte = F.conv(F.hex(F.substring(bitmap["bits"], place, F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), own.bitwiseAND(7).cast("int") + 1)
    is_set = F.coalesce(byte.bitwiseAND(mask) != 0, F.lit(False))
    joined = rows.join(F.broadcast(bitmap), F.shiftright(own, PART_BITS) == bitmap["part"], "left")
    columns = [rows[c] for c in rows.columns]
    return joined.where(is_set).select(*columns), joined.where(~is_set).select(*columns)
