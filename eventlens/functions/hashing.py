"""The one-hash visitor bitmap offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_offset(user_id: Column, bits: int = 29, multiplier: int = 61) -> Column:
    """Offset of a user in a 2^bits visitor bitmap: over the decimal text of the id (a leading '-' for
    negatives), h = (multiplier * h + character code) mod 2^bits, starting from 0."""
    text = user_id.cast("string")
    modulus = F.lit(1 << bits).cast("long")
    positions = F.sequence(F.lit(1), F.length(text))
    return F.aggregate(positions, F.lit(0).cast("long"),
                       lambda h, i: F.pmod(h * multiplier + F.ascii(F.substring(text, i, 1)).cast("long"), modulus))
