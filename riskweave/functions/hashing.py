"""Keyed uniform numbers for repeatable sampling and splitting.

Native ``sample`` and ``randomSplit`` draw per partition, so one seed picks
different rows under a different layout. A number derived from the row key
picks the same rows on any layout, in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(salt: str, key: str | Column) -> Column:
    """A number in [0, 1) from the row key.

    The first 8 hex digits of ``md5(salt || decimal key)`` read as an
    unsigned 32-bit integer, divided by 2**32. Copies of a key get the same
    number, so copies are kept or dropped together.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
