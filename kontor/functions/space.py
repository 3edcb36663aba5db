"""Surrounding white space of any kind: tabs, line ends and no-break spaces as well as plain spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters.
ASCII_SPACES = " \t\n\v\f\r"
ALL_SPACES = ASCII_SPACES + "\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_space(col: Column) -> Column:
    """Looks at the ends of the value only, which a pattern would search from start to end."""
    return F.btrim(col.cast("string"), F.lit(ALL_SPACES))
