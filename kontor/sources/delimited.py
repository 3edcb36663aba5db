"""Semicolon-separated text: reading delivered file contents and writing exports.

Reading works on the file text held in a column, entirely with built-in expressions: the text is cut into
records with a quote-aware pattern (a quoted field may hold ``;`` and line breaks), each record into fields,
and fields are unquoted (``""`` is one quote).  The first record of a file is its header; values are mapped
to columns by header name, so files with different column orders union correctly.  One file is one row, so
files are parsed in parallel and a file never has to be re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.nulls import CSV_NULL_TOKENS

# A field is quoted only if it starts with a quote; a quote elsewhere is a plain character.  Quoted text may hold ';' and
# line breaks, and what follows its end up to the next ';' still belongs to the field.
QUOTED = r'"(?:[^"]++|"")*+"?'
RECORD_PATTERN = rf'(?:{QUOTED})?+[^;\n]*+(?:;(?:{QUOTED})?+[^;\n]*+)*+'
FIELD_PATTERN = rf'(?<=^|;)((?:{QUOTED})?+[^;]*+)'
BOM = "﻿"


def _unquote(field: F.Column) -> F.Column:
    parts = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'
    inner = F.replace(F.regexp_extract(field, parts, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, parts, 2))).otherwise(field)


def split_fields(record: F.Column) -> F.Column:
    """A record's fields, unquoted, as ``array<string>``."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1), _unquote)


def split_records(content: F.Column) -> F.Column:
    """A file's non-empty records (byte-order mark dropped, CR of CRLF removed) as ``array<string>``."""
    text = F.regexp_replace(content, "^" + BOM, "")
    records = F.transform(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0),
                          lambda r: F.regexp_replace(r, "\r\\z", ""))
    return F.filter(records, lambda r: r != "")


def explode_records(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per data record: ``(*keep, header, record_no, line, fields)``; record_no is 1-based."""
    keep = keep or ["object_key", "delivered_at"]
    with_records = files.select(*keep, split_records(F.col("content")).alias("_records"))
    with_header = with_records.select(
        *keep, split_fields(F.element_at("_records", 1)).alias("header"),
        F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"))
    exploded = with_header.select(*keep, "header", F.posexplode("_data").alias("_pos", "line"))
    return exploded.select(*keep, "header", (F.col("_pos") + 1).cast("bigint").alias("record_no"), "line",
                           split_fields(F.col("line")).alias("fields"))


def field_by_name(header: F.Column, fields: F.Column, name: str) -> F.Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def guarded_fields(header: F.Column, fields: F.Column, columns: list[str]) -> F.Column:
    """``fields``, failing the job when the header names a column outside ``columns``.

    The check is part of the values themselves, so the optimizer cannot prune it away.
    """
    unknown = F.array_except(header, F.array(*[F.lit(c) for c in columns]))
    error = F.raise_error(F.concat(F.lit("unknown column in delivered file: "), F.array_join(unknown, ",")))
    return F.when(F.size(unknown) > 0, error.cast("array<string>")).otherwise(fields)


def read_delimited(files: DataFrame, columns: list[str], null_tokens: list[str] = CSV_NULL_TOKENS,
                   keep: list[str] | None = None, strict_columns: bool = True) -> DataFrame:
    """Rows of ``columns`` (all text) from files ``(object_key, delivered_at, content)``.

    After unquoting, values equal to a null token become NULL; others stay verbatim.  With
    ``strict_columns`` a header naming a column outside ``columns`` fails the job.
    """
    keep = keep if keep is not None else ["object_key", "delivered_at"]
    records = explode_records(files, keep)
    if strict_columns:
        records = records.withColumn("fields", guarded_fields(F.col("header"), F.col("fields"), columns))
    cols = []
    for name in columns:
        value = field_by_name(F.col("header"), F.col("fields"), name)
        cols.append(F.when(~value.isin(null_tokens), value).alias(name))
    return records.select(*keep, "record_no", "line", *cols)


def write_delimited(df: DataFrame, path: str, columns: list[str] | None = None, sep: str = ";") -> None:
    """Write ``;``-separated UTF-8 files with a header, NULL as the empty field, quoting only when needed.

    Values holding the separator, a quote or a line break are quoted with inner quotes doubled; nothing is
    trimmed.  An empty string is quoted (``""``) so that it is told apart from NULL.
    """
    cols = columns or df.columns
    (df.select(*cols).write.mode("errorifexists")
     .option("sep", sep).option("header", True).option("quote", '"').option("escape", '"')
     .option("escapeQuotes", True).option("quoteAll", False)
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").option("lineSep", "\n")
     .csv(path))
