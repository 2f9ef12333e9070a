"""Seeded, partition-independent randomness.

A row's random number is a hash of (seed, purpose, key), so it does not depend
on partitioning, task order or retries: a recomputed partition after an
executor loss draws the same numbers. ``purpose`` keeps independent draws
(capping, splitting, shuffling) from being correlated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)


def hash52(seed: int, purpose: str, *keys: Column) -> Column:
    """First 52 bits of md5("seed:purpose:key..."), as a non-negative long."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose),
                          *[k.cast("string") for k in keys]))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("long")


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform number in [0, 1) derived from ``hash52``."""
    return hash52(seed, purpose, *keys) / F.lit(TWO_52)
