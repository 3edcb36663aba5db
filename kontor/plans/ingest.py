"""Ingestion jobs: landing delivered files, reloading raw tables, validating and merging deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import CUSTOMER_ID_COLUMN, RAW_CUSTOMER_TABLES, read_table
from kontor.functions.amounts import is_amount_de
from kontor.functions.dates import is_valid_dmy, is_valid_iso
from kontor.functions.nulls import CSV_NULL_TOKENS
from kontor.operators.history import state_history
from kontor.operators.monitoring import daily_quality, with_alarms
from kontor.operators.ranking import global_rank
from kontor.plans.staging import publish_views
from kontor.session import work_dir
from kontor.sources import deliveries as dl
from kontor.sources import loaders, pdf_tables
from kontor.sources.delimited import write_delimited
from kontor.sources.json_envelope import write_json_envelope
from kontor.sources.partner_pages import stitch_page_tables
from kontor.sources.raw_tables import replace_table


def land_raw_files(spark: SparkSession, base_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land every delivered file once per content version; returns the current version per key."""
    landing_dir = landing_dir or dl.new_landing_dir(spark)
    return dl.land_raw_files(spark, read_table(spark, base_dir, "deliveries"), landing_dir)


def list_landed_files(spark: SparkSession, base_dir: str, prefix: str = "source_a/") -> DataFrame:
    """Delivered keys under a prefix in name order; fails when none match."""
    return dl.list_landed_files(read_table(spark, base_dir, "deliveries"), prefix)


def read_pdf_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table row that the partner PDF files print."""
    return pdf_tables.read_pdf_tables(read_table(spark, base_dir, "partner_pdfs"))


def _load(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    if table in loaders.DELIVERED_FEEDS:
        loaders.refresh_table(spark, table, deliveries=read_table(spark, base_dir, "deliveries"))
    else:
        loaders.refresh_table(spark, table, pages=read_table(spark, base_dir, "partner_pages"))
    return spark.table(table)


def load_customers_a(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload raw_customers_a from the delivered customer CSV exports of source A."""
    return _load(spark, base_dir, "raw_customers_a")


def load_contracts_a(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload raw_contracts_a from the delivered contract CSV exports of source A."""
    return _load(spark, base_dir, "raw_contracts_a")


def load_customers_b(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload raw_customers_b from the delivered JSON envelopes of source B."""
    return _load(spark, base_dir, "raw_customers_b")


def load_contracts_b(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload raw_contracts_b from the delivered JSON envelopes of source B."""
    return _load(spark, base_dir, "raw_contracts_b")


def load_customers_c(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload raw_customers_c from the extracted table rows of partner customer PDFs."""
    return _load(spark, base_dir, "raw_customers_c")


def load_contracts_c(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload raw_contracts_c from the extracted table rows of partner contract PDFs."""
    return _load(spark, base_dir, "raw_contracts_c")


RAW_LOAD_ORDER = ["raw_customers_a", "raw_contracts_a", "raw_customers_b", "raw_contracts_b",
                  "raw_customers_c", "raw_contracts_c"]


def refresh_all_sources(spark: SparkSession, base_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land all deliveries, reload the six raw tables one by one, publish the staging views.

    Each table is replaced atomically; if a load fails, the job fails, tables replaced before keep their
    new rows and the failing table keeps its old ones.  Loads read the landed (latest) versions.
    """
    landing_dir = landing_dir or dl.new_landing_dir(spark)
    dl.land_raw_files(spark, read_table(spark, base_dir, "deliveries"), landing_dir)
    landed = dl.landed_contents(spark, landing_dir)
    pages = read_table(spark, base_dir, "partner_pages")
    counts = []
    for table in RAW_LOAD_ORDER:
        if table in loaders.DELIVERED_FEEDS:
            n = loaders.refresh_table(spark, table, deliveries=landed)
        else:
            n = loaders.refresh_table(spark, table, pages=pages)
        counts.append((table, n))
    publish_views(spark)
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def _date_check(table: str):
    return is_valid_iso if table.endswith("_b") else is_valid_dmy


def validate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery (all versions) of A and B: readable structure, record count, invalid dates.

    CSV records are exploded once and counted per file (a partial aggregate); JSON arrays are checked inside
    each file's row.  A file's header is parsed once per file, never once per record.
    """
    from kontor.sources.delimited import explode_records, field_by_name
    d = read_table(spark, base_dir, "deliveries")
    name = dl.key_file_name(F.col("object_key"))
    file_key = ["object_key", "delivered_at"]
    parts = []
    for table, (prefix, name_prefix, fmt, key) in loaders.DELIVERED_FEEDS.items():
        files = d.filter(F.col("object_key").startswith(prefix) & name.startswith(name_prefix))
        date_field = loaders.DATE_FIELDS[table]
        valid = _date_check(table)
        if fmt == "csv":
            records = explode_records(files, file_key)
            value = field_by_name(F.col("header"), F.col("fields"), date_field)
            bad = value.isNotNull() & ~value.isin(CSV_NULL_TOKENS) & ~valid(value)
            counts = records.groupBy(*file_key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(bad).alias("_bad"))
            checked = files.select(*file_key, loaders.is_readable(table).alias("_ok"))
            joined = checked.join(counts, file_key, "left")
            parts.append(joined.select(
                *file_key, F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
                F.when(F.col("_ok"), F.coalesce("_n", F.lit(0))).cast("bigint").alias("n_records"),
                F.when(F.col("_ok"), F.coalesce("_bad", F.lit(0))).cast("bigint").alias("n_bad_dates")))
        else:
            arr = F.from_json(F.col("content"), f"`{key}` ARRAY<STRUCT<`{date_field}`: STRING>>")[key]
            value = lambda r: r[date_field]
            bad = lambda r: value(r).isNotNull() & ~value(r).isin(CSV_NULL_TOKENS) & ~valid(value(r))
            parsed = files.select(*file_key, arr.alias("_arr"))
            parts.append(parsed.select(
                *file_key, F.when(F.col("_arr").isNotNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
                F.when(F.col("_arr").isNotNull(), F.size("_arr")).cast("bigint").alias("n_records"),
                F.when(F.col("_arr").isNotNull(), F.size(F.filter("_arr", bad))).cast("bigint").alias("n_bad_dates")))
    return reduce(DataFrame.unionByName, parts)


def monitor_delivery_quality(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bad values per delivered column and export day, with an alarm where their share jumps; all days and the alarms are written.

    Days are counted anew from the current files, so a late file corrects its own day and the days after it.
    """
    out_dir = out_dir or work_dir(spark, "delivery-quality")
    deliveries = read_table(spark, base_dir, "deliveries")
    days = []
    for table in loaders.DELIVERED_FEEDS:
        files = loaders.feed_files(deliveries, table).filter(loaders.is_readable(table))
        rows = loaders.parse_feed(files, table).withColumn("export_day", dl.key_export_date(F.col("object_key")))
        days.append(daily_quality(rows, table, loaders.RAW_COLUMNS[table], loaders.DATE_FIELDS[table], _date_check(table)))
    printed = read_table(spark, base_dir, "partner_pages").unionByName(read_pdf_tables(spark, base_dir))
    for table, (prefix, labels) in loaders.PAGE_FEEDS.items():
        rows = stitch_page_tables(printed, prefix, labels, drop_repeated_headers=True)
        rows = rows.withColumn("export_day", dl.key_export_date(F.col("source_file")))
        days.append(daily_quality(rows, table, loaders.RAW_COLUMNS[table][:-1], loaders.PAGE_DATE_FIELDS[table], _date_check(table)))
    with_alarms(reduce(DataFrame.unionByName, days)).write.mode("errorifexists").parquet(f"{out_dir}/days")
    result = spark.read.parquet(f"{out_dir}/days")
    result.filter("alarm").write.mode("errorifexists").parquet(f"{out_dir}/alarms")
    return result


QUARANTINE_COLUMNS = ["object_key", "record_no", "reason", "record"]


def quarantine_split(deliveries: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(bad records, good rows per raw table) over the current version of each A and B file."""
    bad_parts, good = [], {}
    for table in loaders.DELIVERED_FEEDS:
        rows = loaders.parse_feed(loaders.feed_files(deliveries, table), table)
        date_value = F.col(loaders.DATE_FIELDS[table])
        bad_date = date_value.isNotNull() & ~_date_check(table)(date_value)
        reason = F.when(bad_date, F.lit("bad_date"))
        if table == "raw_contracts_a":
            reason = reason.when(F.col("betrag").isNotNull() & ~is_amount_de(F.col("betrag")), F.lit("bad_amount"))
        flagged = rows.withColumn("reason", reason)
        bad_parts.append(flagged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))
        good[table] = flagged.filter(F.col("reason").isNull()).select(*loaders.RAW_COLUMNS[table])
    return reduce(DataFrame.unionByName, bad_parts), good


def quarantine_invalid_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write records that cannot be typed to a quarantine table and the rest to per-table folders."""
    out_dir = out_dir or work_dir(spark, "quarantine")
    bad, good = quarantine_split(read_table(spark, base_dir, "deliveries"))
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    for table, rows in good.items():
        rows.write.mode("errorifexists").parquet(f"{out_dir}/accepted/{table}")
    return spark.read.parquet(f"{out_dir}/quarantine")


def _export_day(key: F.Column, ext: str) -> F.Column:
    return F.regexp_extract(key, r"([0-9]{8})\." + ext + "$", 1)


def merge_deliveries(base: DataFrame, deliveries: DataFrame, table: str, key: str) -> DataFrame:
    """Upsert delivered rows into ``base``: per key the latest by (export day, delivered_at, position) wins.

    Base rows rank below every delivery; among base rows with one key the greatest row in column order is
    kept.  The winner is a ``max_by`` aggregate, so a key updated very often is combined map-side.
    """
    cols = loaders.RAW_COLUMNS[table]
    ext = "csv" if loaders.DELIVERED_FEEDS[table][2] == "csv" else "json"
    updates = loaders.parse_feed(loaders.feed_files(deliveries, table), table)
    upd = updates.select(F.struct(F.lit(1).alias("tier"), _export_day(F.col("object_key"), ext).alias("day"),
                                  F.col("delivered_at").alias("at"), F.col("record_no").alias("pos"),
                                  F.struct(*cols).alias("row")).alias("o"), F.col(key).alias("_k"),
                         F.struct(*cols).alias("row"))
    base_rows = base.select(F.struct(F.lit(0).alias("tier"), F.lit("").alias("day"), F.lit(None).cast("timestamp").alias("at"),
                                     F.lit(0).cast("bigint").alias("pos"), F.struct(*cols).alias("row")).alias("o"),
                            F.col(key).alias("_k"), F.struct(*cols).alias("row"))
    merged = base_rows.unionByName(upd).groupBy("_k").agg(F.max_by("row", "o").alias("row"))
    return merged.select("row.*")


def _merge_job(spark: SparkSession, base_dir: str, table: str, key: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, f"merged-{table}")
    merged = merge_deliveries(read_table(spark, base_dir, table), read_table(spark, base_dir, "deliveries"),
                              table, key)
    merged.write.mode("errorifexists").parquet(out_dir)  # an earlier state is never overwritten
    return spark.read.parquet(out_dir)


def merge_customer_deliveries_a(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current source A customer state after applying every delivered export in export order."""
    return _merge_job(spark, base_dir, "raw_customers_a", "kundennr", out_dir)


def merge_contract_deliveries_b(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current source B contract table after applying every delivered export in export order."""
    return _merge_job(spark, base_dir, "raw_contracts_b", "contract_id", out_dir)


def customer_history_a(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state of source A's customers with the period in which it held, written as a table.

    Files take their place by export day, so the history is the same in whatever order they arrive.
    """
    table = "raw_customers_a"
    out_dir = out_dir or work_dir(spark, "customer-history")
    files = loaders.feed_files(read_table(spark, base_dir, "deliveries"), table)
    updates = loaders.parse_feed(files, table).withColumn("day", dl.key_export_date(F.col("object_key")))
    history = state_history(read_table(spark, base_dir, table), updates, "kundennr", loaders.RAW_COLUMNS[table],
                            ["delivered_at", "record_no"])
    history.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def delivered_customers(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The last delivered state of every customer of sources A and B by source; an impossible birth date is NULL."""
    deliveries = read_table(spark, base_dir, "deliveries")
    out = {}
    for source in ("source_a", "source_b"):
        table, key = RAW_CUSTOMER_TABLES[source], CUSTOMER_ID_COLUMN[source]
        rows = merge_deliveries(read_table(spark, base_dir, table).limit(0), deliveries, table, key)
        date = loaders.DATE_FIELDS[table]
        out[source] = rows.filter(F.col(key).isNotNull()).withColumn(date, F.when(_date_check(table)(F.col(date)), F.col(date)))
    return out


def write_delimited_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw_customers_a as ';'-separated files with a header and read the files back."""
    out_dir = out_dir or work_dir(spark, "export-csv")
    cols = loaders.RAW_COLUMNS["raw_customers_a"]
    write_delimited(read_table(spark, base_dir, "raw_customers_a"), f"{out_dir}/files", cols)
    schema = ", ".join(f"{c} STRING" for c in cols)
    return (spark.read.schema(schema).option("sep", ";").option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("nullValue", "").option("emptyValue", None)
            .option("mode", "FAILFAST").csv(f"{out_dir}/files"))


def write_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw_customers_b as JSON envelope files and read the records back."""
    out_dir = out_dir or work_dir(spark, "export-json")
    table = "raw_customers_b"
    write_json_envelope(read_table(spark, base_dir, table), f"{out_dir}/files", "customers")
    text = spark.read.text(f"{out_dir}/files").select("value")
    arr = F.from_json("value", f"customers ARRAY<STRUCT<{loaders.JSON_SCHEMAS[table]}>>")["customers"]
    return text.select(F.explode(arr).alias("r")).select("r.*")


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the landing jobs.

LIST_LANDED_FILES_SQL = """
SELECT object_key, (row_number() OVER (ORDER BY object_key))::INT AS position
FROM (SELECT DISTINCT object_key FROM deliveries WHERE starts_with(object_key, 'source_a/'))
"""

LAND_RAW_FILES_SQL = """
WITH d AS (SELECT object_key, delivered_at, sha256(content) AS sha, octet_length(encode(content)) AS nb FROM deliveries),
cur AS (SELECT object_key, arg_max(sha, delivered_at) AS sha, arg_max(nb, delivered_at) AS nb FROM d GROUP BY ALL),
diff AS (SELECT d.object_key, max(d.delivered_at) FILTER (WHERE d.sha <> cur.sha) AS last_diff
         FROM d JOIN cur USING (object_key) GROUP BY ALL)
SELECT cur.object_key, split_part(cur.object_key, '/', 1) AS source, regexp_extract(cur.object_key, '[^/]*$') AS file_name,
       (SELECT min(d.delivered_at) FROM d WHERE d.object_key = cur.object_key
          AND (diff.last_diff IS NULL OR d.delivered_at > diff.last_diff)) AS landed_at,
       cur.sha AS sha256, cur.nb::BIGINT AS n_bytes
FROM cur JOIN diff USING (object_key)
"""
