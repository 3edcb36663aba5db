"""Date parsing and formatting.

Day-first text such as ``07.03.1981`` or ``7.3.1981`` and ISO text ``1981-03-07``.  Parsing is strict by
default: a non-NULL value that is not a real calendar date of the expected shape fails the job, like a typed
view in a relational database.  ``on_error="null"`` gives NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DMY_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _parse(col: Column, shape: str, fmt: str, on_error: str, what: str) -> Column:
    parsed = F.when(col.rlike(shape), F.try_to_date(col, fmt))
    if on_error == "null":
        return parsed
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'null'")
    failed = F.raise_error(F.concat(F.lit(f"invalid {what} date: "), col)).cast("date")
    return F.coalesce(parsed, F.when(col.isNotNull(), failed))


def parse_date_dmy(col: Column, on_error: str = "fail") -> Column:
    """``d.M.yyyy`` with one- or two-digit day and month and a four-digit year."""
    return _parse(col, DMY_SHAPE, "d.M.yyyy", on_error, "day-first")


def parse_date_iso(col: Column, on_error: str = "fail") -> Column:
    """``yyyy-MM-dd``."""
    return _parse(col, ISO_SHAPE, "yyyy-MM-dd", on_error, "ISO")


def is_valid_dmy(col: Column) -> Column:
    return parse_date_dmy(col, on_error="null").isNotNull()


def is_valid_iso(col: Column) -> Column:
    return parse_date_iso(col, on_error="null").isNotNull()


def format_date_dmy(col: Column) -> Column:
    """Date -> ``dd.MM.yyyy``."""
    return F.date_format(col, "dd.MM.yyyy")
