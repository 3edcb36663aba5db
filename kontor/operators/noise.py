"""Labelled noise for scoring record matchers.

Each operator corrupts a chosen share of any table's values.  Whether a row is hit is decided by the keyed
draw ``u(tag, key)`` (see ``kontor.functions.hashing``), so the result does not depend on partitioning or
row order, and reruns give identical output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.hashing import u
from kontor.functions.text import to_mojibake

# Letter substitutions of a typing error: e<->a and i<->y.
TYPO_FROM, TYPO_TO = "eaiy", "aeyi"


def typo(col: F.Column, pos_draw: F.Column) -> F.Column:
    """One edit at an interior position: swap e/a or i/y, otherwise transpose with the next character.

    Values under four characters are unchanged; the position ``p`` (0-based) lies in ``[1, L-2]``.
    """
    n = F.char_length(col)
    p = F.least(F.lit(1) + F.floor(pos_draw * (n - 2)).cast("int"), n - 2)
    at = F.substring(col, p + 1, 1)
    nxt = F.substring(col, p + 2, 1)
    head = F.substring(col, 1, p)
    substituted = F.concat(head, F.translate(at, TYPO_FROM, TYPO_TO), F.substring(col, p + 2, 1_000_000_000))
    swapped = F.concat(head, nxt, at, F.substring(col, p + 3, 1_000_000_000))
    return F.when(n < 4, col).when(at.isin(*TYPO_FROM), substituted).otherwise(swapped)


def inject_typos(df: DataFrame, key: str, column: str, rate: float, seed: int = 42) -> DataFrame:
    """Typos in ``column`` for rows with ``u('typo', key) < rate``; adds ``changed``."""
    chosen = u("typo", key, seed) < rate
    new = F.when(chosen, typo(F.col(column), u("typo_pos", key, seed))).otherwise(F.col(column))
    return (df.withColumn("_old", F.col(column)).withColumn(column, new)
            .withColumn("changed", ~F.col(column).eqNullSafe(F.col("_old"))).drop("_old"))


def inject_mojibake(df: DataFrame, key: str, columns: list[str], rate: float, seed: int = 42) -> DataFrame:
    """For rows with ``u('moji', key) < rate`` every column in ``columns`` is read as Latin-1 (one draw)."""
    chosen = u("moji", key, seed) < rate
    return df.select(*[(F.when(chosen, to_mojibake(F.col(c))).otherwise(F.col(c)) if c in columns else F.col(c)).alias(c)
                       for c in df.columns])


def inject_missing(df: DataFrame, key: str, column: str, rate: float, token: str | None = None,
                   tag: str | None = None, seed: int = 42) -> DataFrame:
    """Values with ``u(tag, key) < rate`` become ``token`` (NULL when ``token`` is None)."""
    chosen = u(tag or f"missing_{column}", key, seed) < rate
    filler = F.lit(token) if token is not None else F.lit(None).cast(df.schema[column].dataType)
    return df.withColumn(column, F.when(chosen, filler).otherwise(F.col(column)))


def inject_case_noise(df: DataFrame, key: str, column: str, rate: float, seed: int = 42) -> DataFrame:
    chosen = u("case", key, seed) < rate
    return df.withColumn(column, F.when(chosen, F.lower(F.col(column))).otherwise(F.col(column)))


# Spellings of the street suffix, chosen a third each.
STREET_SUFFIXES = ["straße", "str.", "strasse"]
STREET_SUFFIXES_CAPITAL = ["Straße", "Str.", "Strasse"]


def vary_street_suffix(df: DataFrame, key: str, column: str, seed: int = 42) -> DataFrame:
    v = F.floor(u("street", key, seed) * 3).cast("int")
    c = F.col(column)
    out = c
    for suffixes in (STREET_SUFFIXES, STREET_SUFFIXES_CAPITAL):
        base = F.substring(c, 1, F.char_length(c) - len(suffixes[0]))
        choice = F.element_at(F.array(*[F.lit(s) for s in suffixes]), v + 1)
        out = F.when(c.endswith(suffixes[0]), F.concat(base, choice)).otherwise(out)
    return df.withColumn(column, out)
