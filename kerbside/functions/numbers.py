"""Numeric binning and parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BIN = 2**31 - 1


def distance_bin(distance: Column) -> Column:
    """Round a positive distance half-up to whole miles; return null on ``int`` overflow.

    Counting half miles is exact in binary floating point, and avoids the decimal conversion
    that ``round`` performs for every row.
    """
    rounded = F.shiftright(F.floor(distance * 2) + 1, 1)
    return F.when(distance < MAX_BIN + 0.5, rounded.try_cast("int"))


def parse_bigint(text: Column) -> Column:
    """Parse optionally signed digits as a ``bigint``. Spaces, decimals and overflow yield null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
