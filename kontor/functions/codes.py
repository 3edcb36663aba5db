"""Contract category and status codes of the three sources and their canonical values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.functions.space import strip_space

CANONICAL_CATEGORIES = ["Typ A", "Typ B", "Typ C"]
CANONICAL_STATUSES = ["active", "cancelled"]

# Per source: lower-cased raw code -> canonical value.
CATEGORY_CODES = {
    "source_a": {"typ a": "Typ A", "typ b": "Typ B", "typ c": "Typ C"},
    "source_b": {"typa": "Typ A", "typb": "Typ B", "typc": "Typ C"},
    "source_c": {"type_a": "Typ A", "type_b": "Typ B", "type_c": "Typ C"},
}
STATUS_CODES = {
    "source_a": {"aktiv": "active", "gekuendigt": "cancelled"},
    "source_b": {"active": "active", "cancelled": "cancelled"},
    "source_c": {"1": "active", "0": "cancelled"},
}

# Canonical value -> the code each source writes in its exports.
EXPORT_CATEGORY_CODES = {
    "source_a": {"Typ A": "Typ A", "Typ B": "Typ B", "Typ C": "Typ C"},
    "source_b": {"Typ A": "TYPA", "Typ B": "TYPB", "Typ C": "TYPC"},
    "source_c": {"Typ A": "type_a", "Typ B": "type_b", "Typ C": "type_c"},
}
EXPORT_STATUS_CODES = {
    "source_a": {"active": "aktiv", "cancelled": "gekuendigt"},
    "source_b": {"active": "active", "cancelled": "cancelled"},
    "source_c": {"active": "1", "cancelled": "0"},
}


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])


def lookup_code(col: Column, mapping: dict[str, str]) -> Column:
    """Trim, lower-case and look up; unknown codes, NULL, '' and 'n/a' give NULL."""
    return F.try_element_at(_literal_map(mapping), F.lower(strip_space(col)))


def normalize_category(col: Column, source: str | None = None) -> Column:
    """Canonical category; with ``source`` only that source's spelling is accepted."""
    mapping = CATEGORY_CODES[source] if source else {k: v for m in CATEGORY_CODES.values() for k, v in m.items()}
    return lookup_code(col, mapping)


def normalize_status(col: Column, source: str | None = None) -> Column:
    mapping = STATUS_CODES[source] if source else {k: v for m in STATUS_CODES.values() for k, v in m.items()}
    return lookup_code(col, mapping)


def recode_values(col: Column, mapping: dict[str, str], what: str = "code") -> Column:
    """Exact lookup for exports; NULL stays NULL and an unknown value fails the job."""
    looked = F.try_element_at(_literal_map(mapping), col)
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(looked.isNotNull(), looked)
            .otherwise(F.raise_error(F.concat(F.lit(f"unknown {what}: "), col)).cast("string")))
