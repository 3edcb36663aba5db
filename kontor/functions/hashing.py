"""Repeatable pseudo-random draws that do not depend on partitioning or row order.

``h(tag, key)`` is the first eight hex digits of the MD5 of the UTF-8 text ``'<seed>|<tag>|<key>'`` read as
an unsigned 32-bit integer; ``u(tag, key) = h / 2^32`` lies in [0, 1).  A separate tag is used for each
decision so that draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def _as_col(key) -> Column:
    return key if isinstance(key, Column) else F.col(key)


def h(tag: str, key, seed: int = 42) -> Column:
    text = F.concat(F.lit(f"{seed}|{tag}|"), _as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def u(tag: str, key, seed: int = 42) -> Column:
    return h(tag, key, seed) / F.lit(TWO_POW_32)
