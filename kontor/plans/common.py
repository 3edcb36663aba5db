"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import (CONTRACT_ID_COLUMN, CONTRACT_REF_COLUMN, CUSTOMER_ID_COLUMN, RAW_TABLES,
                            read_raw_contracts, read_raw_customers, read_table)
from kontor.operators.cleaning import match_keys
from kontor.operators.staging import distinct_contracts, stage_all_contracts, union_customers


def raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in RAW_TABLES}


def contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged contracts, one row per (source, contract_id)."""
    return distinct_contracts(stage_all_contracts(read_raw_contracts(spark, base_dir)))


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return union_customers(read_raw_customers(spark, base_dir))


def keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_keys(customers(spark, base_dir))


def keys_with_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparison keys plus the raw email, for pair features."""
    return match_keys(customers(spark, base_dir), keep=["email"])


def customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """(source, customer_id) of every raw customer row."""
    raw = read_raw_customers(spark, base_dir)
    parts = [df.select(F.lit(src).alias("source"), F.col(CUSTOMER_ID_COLUMN[src]).alias("customer_id"))
             for src, df in raw.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contract_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(source, contract_id, customer_id) of every raw contract row, as referenced."""
    raw = read_raw_contracts(spark, base_dir)
    parts = [df.select(F.lit(src).alias("source"), F.col(CONTRACT_ID_COLUMN[src]).alias("contract_id"),
                       F.col(CONTRACT_REF_COLUMN[src]).alias("customer_id"))
             for src, df in raw.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named like the input tables.  The tests compare the jobs with
# these statements; they restate each job's result declaratively and share the fragments below.


def duck_dmy(col: str) -> str:
    """Day-first text -> DATE in DuckDB (NULL for text of the wrong shape)."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
            f"THEN try_strptime({col}, '%d.%m.%Y')::DATE END)")


def duck_iso(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)")


def duck_amount_de(col: str) -> str:
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_full_match({t}, '-?([0-9]+|[0-9]{{1,3}}(\\.[0-9]{{3}})+),[0-9]{{2}}( EUR)?') "
            f"THEN TRY_CAST(replace(replace(regexp_replace({t}, ' EUR$', ''), '.', ''), ',', '.') AS DECIMAL(18,2)) END)")


def duck_u(tag: str, key: str, seed: int = 42) -> str:
    return f"(('0x' || substr(md5('{seed}|{tag}|' || ({key})), 1, 8))::BIGINT / 4294967296.0)"


def duck_h(tag: str, key: str, seed: int = 42) -> str:
    return f"(('0x' || substr(md5('{seed}|{tag}|' || ({key})), 1, 8))::BIGINT)"


DUCK_CATEGORY = ("CASE lower(trim({c})) WHEN 'typ a' THEN 'Typ A' WHEN 'typa' THEN 'Typ A' WHEN 'type_a' THEN 'Typ A' "
                 "WHEN 'typ b' THEN 'Typ B' WHEN 'typb' THEN 'Typ B' WHEN 'type_b' THEN 'Typ B' "
                 "WHEN 'typ c' THEN 'Typ C' WHEN 'typc' THEN 'Typ C' WHEN 'type_c' THEN 'Typ C' END")
DUCK_STATUS = ("CASE lower(trim({c})) WHEN 'aktiv' THEN 'active' WHEN 'active' THEN 'active' WHEN '1' THEN 'active' "
               "WHEN 'gekuendigt' THEN 'cancelled' WHEN 'cancelled' THEN 'cancelled' WHEN '0' THEN 'cancelled' END")

STAGED_CONTRACTS_SQL = f"""
SELECT 'source_a' AS source, vertragsnr AS contract_id, kundennr AS customer_id, {duck_dmy('beginn')} AS start_date,
       {DUCK_CATEGORY.format(c='typ')} AS category, {duck_amount_de('betrag')} AS amount,
       {DUCK_STATUS.format(c='status')} AS status
FROM raw_contracts_a
UNION ALL
SELECT 'source_b', contract_id, customer_id, {duck_iso('start_date')}, {DUCK_CATEGORY.format(c='category')},
       round(amount::DECIMAL(38,10), 2)::DECIMAL(18,2), {DUCK_STATUS.format(c='status')}
FROM raw_contracts_b
UNION ALL
SELECT 'source_c', vertr_nr, cust_no, {duck_dmy('beginn')}, {DUCK_CATEGORY.format(c='typ')},
       {duck_amount_de('betrag')}, {DUCK_STATUS.format(c='status')}
FROM raw_contracts_c
"""

DISTINCT_CONTRACTS_SQL = f"""
SELECT source, contract_id, customer_id, start_date, category, amount, status FROM (
  SELECT *, row_number() OVER (PARTITION BY source, contract_id
                               ORDER BY customer_id DESC NULLS LAST, start_date DESC NULLS LAST,
                                        category DESC NULLS LAST, amount DESC NULLS LAST,
                                        status DESC NULLS LAST) AS rn
  FROM ({STAGED_CONTRACTS_SQL}) s) WHERE rn = 1
"""

CUSTOMER_IDS_SQL = """
SELECT 'source_a' AS source, kundennr AS customer_id FROM raw_customers_a
UNION ALL SELECT 'source_b', customer_id FROM raw_customers_b
UNION ALL SELECT 'source_c', cust_no FROM raw_customers_c
"""

CONTRACT_REFS_SQL = """
SELECT 'source_a' AS source, vertragsnr AS contract_id, kundennr AS customer_id FROM raw_contracts_a
UNION ALL SELECT 'source_b', contract_id, customer_id FROM raw_contracts_b
UNION ALL SELECT 'source_c', vertr_nr, cust_no FROM raw_contracts_c
"""
