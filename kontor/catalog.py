"""Names and readers of the input tables.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_CUSTOMER_TABLES = {"source_a": "raw_customers_a", "source_b": "raw_customers_b", "source_c": "raw_customers_c"}
RAW_CONTRACT_TABLES = {"source_a": "raw_contracts_a", "source_b": "raw_contracts_b", "source_c": "raw_contracts_c"}
RAW_TABLES = ["raw_customers_a", "raw_contracts_a", "raw_customers_b", "raw_contracts_b",
              "raw_customers_c", "raw_contracts_c"]

# Source-native id and reference columns of each raw table.
CUSTOMER_ID_COLUMN = {"source_a": "kundennr", "source_b": "customer_id", "source_c": "cust_no"}
CONTRACT_ID_COLUMN = {"source_a": "vertragsnr", "source_b": "contract_id", "source_c": "vertr_nr"}
CONTRACT_REF_COLUMN = {"source_a": "kundennr", "source_b": "customer_id", "source_c": "cust_no"}

SOURCES = ["source_a", "source_b", "source_c"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_customers(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {src: read_table(spark, base_dir, t) for src, t in RAW_CUSTOMER_TABLES.items()}


def read_raw_contracts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {src: read_table(spark, base_dir, t) for src, t in RAW_CONTRACT_TABLES.items()}
