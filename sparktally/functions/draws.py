"""Repeatable pseudo-random draws computed from a seed string.

Draw ``i`` of seed ``S`` is the integer value of the first 15 hex digits of
SHA-1(``S:i``). It depends on nothing but ``S`` and ``i``, so the same draws
come out on any cluster, in any partitioning, in batch or in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_seed(seed: str) -> str:
    """Seeds compare after trimming and lower-casing."""
    return seed.strip().lower()


def draw_hash(seed: str, draw: Column) -> Column:
    """60-bit non-negative hash of ``seed + ':' + draw`` as bigint."""
    text = F.concat(F.lit(normalize_seed(seed) + ":"), draw.cast("string"))
    return F.conv(F.substring(F.sha1(F.encode(text, "UTF-8")), 1, 15), 16, 10).cast("bigint")


def draw_row(seed: str, draw: Column, row_count: Column | int) -> Column:
    """Row number in ``[0, row_count)`` picked by ``draw``."""
    count = row_count if isinstance(row_count, Column) else F.lit(row_count)
    return F.pmod(draw_hash(seed, draw), count.cast("bigint"))
