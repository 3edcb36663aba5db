"""Staging jobs: typed, renamed views of the raw tables, and the cleaning steps after them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import CONTRACT_ID_COLUMN, RAW_CUSTOMER_TABLES, read_raw_contracts, read_raw_customers, read_table, table_path
from kontor.functions import amounts
from kontor.operators import cleaning, staging
from kontor.plans.common import STAGED_CONTRACTS_SQL, duck_amount_de, duck_dmy, duck_iso
from kontor.sources.raw_tables import create_or_replace_view, register_table


def stage_customers_a(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source A customers with English names and a typed birth date; no cleaning."""
    return staging.stage_customers_a(read_table(spark, base_dir, "raw_customers_a"))


def stage_customers_b(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source B customers with 'Last, First' split and the ISO birth date typed."""
    return staging.stage_customers_b(read_table(spark, base_dir, "raw_customers_b"))


def stage_customers_c(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source C customers with free-text name and address split into fields."""
    return staging.stage_customers_c(read_table(spark, base_dir, "raw_customers_c"))


def union_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three staged customer tables appended by column name with a source column."""
    return staging.union_customers(read_raw_customers(spark, base_dir))


def publish_staging_views(spark: SparkSession, base_dir: str, register_raw: bool = True) -> DataFrame:
    """Create the three staging views over the raw table names and count what each returns.

    With ``register_raw`` the raw tables are (re)pointed at ``base_dir`` first; the views are SQL over the
    table names, so a later refresh of a raw table shows in the view without redefinition.
    """
    if register_raw:
        for table in RAW_CUSTOMER_TABLES.values():
            register_table(spark, table, table_path(base_dir, table))
    return publish_views(spark)


def publish_views(spark: SparkSession) -> DataFrame:
    """The views belong to the catalog, so later sessions find them, too."""
    counts = []
    for source, table in RAW_CUSTOMER_TABLES.items():
        view = staging.STAGING_VIEWS[source]
        create_or_replace_view(spark, view, staging.STAGE_CUSTOMERS[source], table, temporary=False)
        counts.append((view, spark.table(view).count()))
    return spark.createDataFrame(counts, "view_name string, n_rows bigint")


def stage_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three contract feeds in one typed schema with canonical codes; duplicates kept."""
    return staging.stage_all_contracts(read_raw_contracts(spark, base_dir))


def normalize_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source C contracts with '' and 'n/a' (after trimming) turned into NULL."""
    return cleaning.normalize_nulls(read_table(spark, base_dir, "raw_contracts_c"))


def parse_amount_de(spark: SparkSession, base_dir: str) -> DataFrame:
    """German amount text of sources A and C read as decimals."""
    raw = read_raw_contracts(spark, base_dir)
    parts = [raw[src].select(F.lit(src).alias("source"), F.col(CONTRACT_ID_COLUMN[src]).alias("contract_id"),
                             F.col("betrag").alias("amount_text"), amounts.parse_amount_de(F.col("betrag")).alias("amount"))
             for src in ("source_a", "source_c")]
    return reduce(DataFrame.unionByName, parts)


def normalize_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source's category and status codes mapped to the canonical values."""
    return cleaning.normalize_codes(read_raw_contracts(spark, base_dir))


def repair_mojibake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source A name, city and street with UTF-8-read-as-Latin-1 damage undone."""
    raw = read_table(spark, base_dir, "raw_customers_a").select("kundennr", "nachname", "ort", "strasse")
    return cleaning.repair_columns(raw, ["nachname", "ort", "strasse"])


def normalize_match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-, umlaut-, accent- and suffix-folded comparison keys of all customer rows."""
    return cleaning.normalize_match_keys(read_raw_customers(spark, base_dir))


# Reference SQL (DuckDB) of the staging jobs.

# The words after the last but one that is not a name particle; no last name where the text ends with a space.
_DUCK_WORDS = "string_split(name, ' ')"
_DUCK_PROPER = (f"list_filter(range(1, len({_DUCK_WORDS}) + 1), lambda i: "
                f"{_DUCK_WORDS}[i] NOT IN ('von', 'van', 'de', 'der', 'zu', 'ter', 'vom'))")
_DUCK_LAST = (f"CASE WHEN right(name, 1) <> ' ' THEN "
              f"array_to_string({_DUCK_WORDS}[coalesce({_DUCK_PROPER}[-2], 0) + 1:], ' ') END")

STAGE_CUSTOMERS_A_SQL = f"""
SELECT kundennr AS customer_id, nachname AS last_name, vorname AS first_name,
       {duck_dmy('geburtsdatum')} AS date_of_birth, plz AS postal_code, ort AS city, strasse AS street
FROM raw_customers_a
"""

STAGE_CUSTOMERS_B_SQL = f"""
SELECT customer_id, split_part(full_name, ', ', 1) AS last_name, split_part(full_name, ', ', 2) AS first_name,
       {duck_iso('date_of_birth')} AS date_of_birth, postal_code, city, email
FROM raw_customers_b
"""

STAGE_CUSTOMERS_C_SQL = f"""
SELECT cust_no AS customer_id, trim(left(name, length(name) - length(ln))) AS first_name, ln AS last_name,
       {duck_dmy('geb_dat')} AS date_of_birth, split_part(adresse, ', ', 1) AS street,
       CASE WHEN regexp_matches(adresse, ', [0-9]{{5}} ') THEN regexp_extract(adresse, ', ([0-9]{{5}}) ', 1) END AS postal_code,
       CASE WHEN regexp_matches(adresse, ', [0-9]{{5}} ') THEN regexp_extract(adresse, '(?s)^.*?, [0-9]{{5}} (.*)$', 1) END AS city,
       source_file
FROM (SELECT *, {_DUCK_LAST} AS ln FROM raw_customers_c)
"""

UNION_CUSTOMERS_SQL = f"""
SELECT 'source_a' AS source, customer_id, first_name, last_name, date_of_birth, street, postal_code, city,
       NULL::VARCHAR AS email, NULL::VARCHAR AS source_file FROM ({STAGE_CUSTOMERS_A_SQL})
UNION ALL
SELECT 'source_b', customer_id, first_name, last_name, date_of_birth, NULL, postal_code, city, email, NULL
FROM ({STAGE_CUSTOMERS_B_SQL})
UNION ALL
SELECT 'source_c', customer_id, first_name, last_name, date_of_birth, street, postal_code, city, NULL, source_file
FROM ({STAGE_CUSTOMERS_C_SQL})
"""

STAGE_CONTRACTS_SQL = STAGED_CONTRACTS_SQL

NORMALIZE_NULLS_SQL = """
SELECT """ + ", ".join(
    f"CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') IN ('', 'n/a') THEN NULL ELSE {c} END AS {c}"
    for c in ["vertr_nr", "cust_no", "beginn", "typ", "betrag", "status", "source_file"]) + """
FROM raw_contracts_c
"""

PARSE_AMOUNT_DE_SQL = f"""
SELECT 'source_a' AS source, vertragsnr AS contract_id, betrag AS amount_text, {duck_amount_de('betrag')} AS amount
FROM raw_contracts_a
UNION ALL
SELECT 'source_c', vertr_nr, betrag, {duck_amount_de('betrag')} FROM raw_contracts_c
"""

NORMALIZE_CODES_SQL = """
SELECT 'source_a' AS source, vertragsnr AS contract_id,
       CASE lower(trim(typ)) WHEN 'typ a' THEN 'Typ A' WHEN 'typ b' THEN 'Typ B' WHEN 'typ c' THEN 'Typ C' END AS category,
       CASE lower(trim(status)) WHEN 'aktiv' THEN 'active' WHEN 'gekuendigt' THEN 'cancelled' END AS status
FROM raw_contracts_a
UNION ALL
SELECT 'source_b', contract_id,
       CASE lower(trim(category)) WHEN 'typa' THEN 'Typ A' WHEN 'typb' THEN 'Typ B' WHEN 'typc' THEN 'Typ C' END,
       CASE lower(trim(status)) WHEN 'active' THEN 'active' WHEN 'cancelled' THEN 'cancelled' END
FROM raw_contracts_b
UNION ALL
SELECT 'source_c', vertr_nr,
       CASE lower(trim(typ)) WHEN 'type_a' THEN 'Typ A' WHEN 'type_b' THEN 'Typ B' WHEN 'type_c' THEN 'Typ C' END,
       CASE lower(trim(status)) WHEN '1' THEN 'active' WHEN '0' THEN 'cancelled' END
FROM raw_contracts_c
"""
