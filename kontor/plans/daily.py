"""The daily run: apply all deliveries, resolve people anew and refresh the consolidated customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import read_raw_contracts, read_raw_customers, read_table, table_path
from kontor.functions.dates import is_valid_dmy, is_valid_iso
from kontor.operators import consolidation
from kontor.operators.history import latest_state
from kontor.operators.staging import distinct_contracts, stage_all_contracts, union_customers
from kontor.plans.ingest import merge_deliveries
from kontor.plans.resolution import resolved_members
from kontor.session import work_dir
from kontor.sources.deliveries import key_export_date
from kontor.sources.loaders import DELIVERED_FEEDS, PAGE_FEEDS, RAW_COLUMNS
from kontor.sources.partner_pages import data_rows, map_cells
from kontor.sources.pdf_tables import read_pdf_tables
from kontor.sources.raw_tables import replace_table

BIRTH_DATES = {"source_a": ("geburtsdatum", is_valid_dmy), "source_b": ("date_of_birth", is_valid_iso),
               "source_c": ("geb_dat", is_valid_dmy)}


def write_current_tables(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """The six raw tables with all delivered rows applied, the latest for each id, below ``out_dir``."""
    deliveries = read_table(spark, base_dir, "deliveries")
    read_pdf_tables(read_table(spark, base_dir, "partner_pdfs")).write.parquet(table_path(out_dir, "pdf_tables"))
    columns = ["file_name", "page", "row_no", "cells"]
    pages = read_table(spark, base_dir, "partner_pages").select(*columns).unionByName(read_table(spark, out_dir, "pdf_tables").select(*columns))
    for table, fields in RAW_COLUMNS.items():
        base = read_table(spark, base_dir, table)
        if table in DELIVERED_FEEDS:
            current = merge_deliveries(base, deliveries, table, fields[0])
        else:
            start, labels = PAGE_FEEDS[table]
            printed = data_rows(pages.filter(F.col("file_name").startswith(start)), drop_repeated_headers=True)
            rows = map_cells(printed, labels, keep=["file_name", "page", "row_no"]).withColumn("day", key_export_date(F.col("file_name")))
            current = latest_state(base, rows, fields[0], fields, ["day", "file_name", "page", "row_no"])
        current.write.parquet(table_path(out_dir, table))


def consolidate(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The consolidated customers of the raw tables in ``base_dir``, where impossible dates count as missing."""
    raw = {s: df.withColumn(BIRTH_DATES[s][0], F.when(BIRTH_DATES[s][1](F.col(BIRTH_DATES[s][0])), F.col(BIRTH_DATES[s][0])))
           for s, df in read_raw_customers(spark, base_dir).items()}
    members = resolved_members(union_customers(raw))
    contracts = distinct_contracts(stage_all_contracts(read_raw_contracts(spark, base_dir), on_bad_date="null"))
    people = consolidation.customer_360(consolidation.consolidate(members),
                                        consolidation.contracts_by_entity(contracts, consolidation.member_ids(members)))
    people.write.parquet(f"{out_dir}/people")
    return spark.read.parquet(f"{out_dir}/people")


def update_customer_360(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the table ``customer_360`` with all deliveries; returns each person with what happened to them.

    ``change`` is ``added``, ``removed`` (as when two people turn out to be one), ``changed`` or ``unchanged``.  The table is
    replaced as a whole once everything is worked out, so a failed run leaves the old one.
    """
    out_dir = out_dir or work_dir(spark, "daily-run")
    write_current_tables(spark, base_dir, f"{out_dir}/current")
    before = consolidate(spark, base_dir, f"{out_dir}/before")
    after = consolidate(spark, f"{out_dir}/current", f"{out_dir}/after")
    replace_table(spark, after, "customer_360")

    columns = [c for c in after.columns if c != "entity_id"]
    both = (before.select("entity_id", F.struct(*columns).alias("old"))
            .join(after.select("entity_id", F.struct(*columns).alias("new")), "entity_id", "full_outer"))
    change = (F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added")
              .when(F.col("old") == F.col("new"), "unchanged").otherwise("changed"))
    return both.select("entity_id", change.alias("change"), "new.*")
