"""Loaders for the six raw tables from delivered files and extracted partner table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources.deliveries import current_versions, require_files
from kontor.sources.delimited import read_delimited, split_fields, split_records
from kontor.sources.json_envelope import read_json_envelope
from kontor.sources.partner_pages import (CONTRACT_FILE_PREFIX, CONTRACT_LABELS, CUSTOMER_FILE_PREFIX,
                                          CUSTOMER_LABELS, stitch_page_tables)
from kontor.sources.raw_tables import replace_table

RAW_COLUMNS = {
    "raw_customers_a": ["kundennr", "nachname", "vorname", "geburtsdatum", "plz", "ort", "strasse"],
    "raw_contracts_a": ["vertragsnr", "kundennr", "beginn", "typ", "betrag", "status"],
    "raw_customers_b": ["customer_id", "full_name", "date_of_birth", "postal_code", "city", "email"],
    "raw_contracts_b": ["contract_id", "customer_id", "start_date", "category", "amount", "status"],
    "raw_customers_c": ["cust_no", "name", "geb_dat", "adresse", "source_file"],
    "raw_contracts_c": ["vertr_nr", "cust_no", "beginn", "typ", "betrag", "status", "source_file"],
}

# Delivered file families: key prefix, base-name prefix, format, and envelope key for JSON.
DELIVERED_FEEDS = {
    "raw_customers_a": ("source_a/", "kunden_export_", "csv", None),
    "raw_contracts_a": ("source_a/", "vertraege_export_", "csv", None),
    "raw_customers_b": ("source_b/", "customers_", "json", "customers"),
    "raw_contracts_b": ("source_b/", "contracts_", "json", "contracts"),
}
PAGE_FEEDS = {
    "raw_customers_c": (CUSTOMER_FILE_PREFIX, CUSTOMER_LABELS),
    "raw_contracts_c": (CONTRACT_FILE_PREFIX, CONTRACT_LABELS),
}

JSON_SCHEMAS = {
    "raw_customers_b": "customer_id STRING, full_name STRING, date_of_birth STRING, postal_code STRING, "
                       "city STRING, email STRING",
    "raw_contracts_b": "contract_id STRING, customer_id STRING, start_date STRING, category STRING, "
                       "amount DOUBLE, status STRING",
}
# The date field of each delivered feed, checked when validating and quarantining.
DATE_FIELDS = {"raw_customers_a": "geburtsdatum", "raw_contracts_a": "beginn",
               "raw_customers_b": "date_of_birth", "raw_contracts_b": "start_date"}
PAGE_DATE_FIELDS = {"raw_customers_c": "geb_dat", "raw_contracts_c": "beginn"}


def feed_files(deliveries: DataFrame, table: str) -> DataFrame:
    prefix, name_prefix, _, _ = DELIVERED_FEEDS[table]
    return current_versions(deliveries, prefix, name_prefix)


def is_readable(table: str) -> Column:
    """Whether a file's ``content`` has the structure of the feed: the exact header, or the array under its key."""
    _, _, fmt, key = DELIVERED_FEEDS[table]
    if fmt == "json":
        return F.from_json("content", f"`{key}` ARRAY<STRING>")[key].isNotNull()
    header = split_fields(F.element_at(split_records(F.col("content")), 1))
    return F.coalesce(header == F.array(*[F.lit(c) for c in RAW_COLUMNS[table]]), F.lit(False))


def parse_feed(files: DataFrame, table: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of a delivered feed with ``keep`` columns, ``record_no`` and ``line``/``record`` plus the raw columns."""
    _, _, fmt, key = DELIVERED_FEEDS[table]
    keep = keep if keep is not None else ["object_key", "delivered_at"]
    if fmt == "csv":
        return read_delimited(files, RAW_COLUMNS[table], keep=keep).withColumnRenamed("line", "record")
    return read_json_envelope(files, key, JSON_SCHEMAS[table], keep=keep)


def load_delivered(deliveries: DataFrame, table: str) -> DataFrame:
    """New content of a delivered raw table; fails when no file matches."""
    files = require_files(feed_files(deliveries, table), DELIVERED_FEEDS[table][0] + DELIVERED_FEEDS[table][1])
    return parse_feed(files, table).select(*RAW_COLUMNS[table])


def load_pages(pages: DataFrame, table: str) -> DataFrame:
    prefix, labels = PAGE_FEEDS[table]
    require_files(pages.filter(F.col("file_name").startswith(prefix)).select("file_name").limit(1), prefix)
    return stitch_page_tables(pages, prefix, labels).select(*RAW_COLUMNS[table])


def refresh_table(spark: SparkSession, table: str, deliveries: DataFrame | None = None,
                  pages: DataFrame | None = None) -> int:
    """Reload one raw table atomically; returns its new row count."""
    rows = load_delivered(deliveries, table) if table in DELIVERED_FEEDS else load_pages(pages, table)
    return replace_table(spark, rows, table)
