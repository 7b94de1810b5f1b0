"""Seeded hashes that order and sample rows the same way in every engine.

``order_key(seed, a, b, ...)`` is the lowercase hex md5 of ``'seed:a:b:...'``.
Sorting by it gives a reproducible pseudo-random order that does not depend
on partitioning.  ``unit_draw`` reads its first 8 hex digits as an integer in
[0, 2^32) and scales it to [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _part(x) -> Column:
    if isinstance(x, Column):
        return x.cast("string")
    return F.lit(str(x))


def order_key(seed, *parts) -> Column:
    """md5 hex of the parts joined by ':' (seed first)."""
    return F.md5(F.concat_ws(":", _part(seed), *[_part(p) for p in parts]))


def hash32(seed, *parts) -> Column:
    """First 8 hex digits of ``order_key`` as a bigint in [0, 2^32)."""
    return F.conv(F.substring(order_key(seed, *parts), 1, 8), 16, 10).cast("bigint")


def unit_draw(seed, *parts) -> Column:
    """A seeded uniform draw in [0, 1)."""
    return hash32(seed, *parts) / F.lit(TWO_POW_32)


def hex_bucket(hex_col: Column, digits: int = 3) -> Column:
    """Monotone bucket of a hex string by its first digits (16**digits buckets)."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("int")
