"""Reporting, profiling and quality jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import RAW_TABLES, read_table
from kontor.operators import analytics, profiling, quality, truth
from kontor.plans.common import (CONTRACT_REFS_SQL, CUSTOMER_IDS_SQL, DISTINCT_CONTRACTS_SQL, contract_refs,
                                 contracts, customer_ids, duck_amount_de, duck_dmy, duck_iso, keys, raw_tables)


def contract_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract counts and amounts by source, category, start year and status."""
    return analytics.contract_portfolio(contracts(spark, base_dir))


def top_customers_by_contract_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten customer references by contract value per source."""
    return analytics.top_customers_by_value(contracts(spark, base_dir), 10)


def contract_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per source and category."""
    return analytics.contract_amount_quantiles(contracts(spark, base_dir))


def contracts_per_customer_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per number of contracts held, per source."""
    return analytics.contracts_per_customer_histogram(customer_ids(spark, base_dir), contract_refs(spark, base_dir))


def delivery_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late and repeated file deliveries per source and file kind."""
    return analytics.delivery_lateness(read_table(spark, base_dir, "deliveries"))


def customers_without_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers no contract of their own source refers to."""
    return quality.customers_without_contracts(customer_ids(spark, base_dir), contract_refs(spark, base_dir))


def orphan_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts whose customer reference matches no customer of the same source."""
    return quality.orphan_contracts(contract_refs(spark, base_dir), customer_ids(spark, base_dir))


def repeated_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeats per raw table."""
    from functools import reduce
    return reduce(DataFrame.unionByName,
                  [quality.repeated_rows(read_table(spark, base_dir, t), t) for t in RAW_TABLES])


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null share, exact cardinality and detected type of every raw column."""
    return profiling.profile_columns(raw_tables(spark, base_dir))


def approx_profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column profile with a HyperLogLog++ distinct count."""
    return profiling.profile_columns(raw_tables(spark, base_dir), approx=True)


def check_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based quality report over the raw tables."""
    return quality.check_quality(raw_tables(spark, base_dir))


def build_match_truth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: record ids by source and duplicate flags."""
    return truth.build_match_truth(read_table(spark, base_dir, "match_links"))


def match_truth_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, multi-source people, duplicated people and records of the match labels."""
    return truth.match_truth_summary(read_table(spark, base_dir, "match_links"))


def approx_distinct_people(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate number of distinct (first name, last name, birth date) keys over all sources."""
    k = keys(spark, base_dir).filter((F.col("first_key") != "") & (F.col("last_key") != "")
                                     & F.col("date_of_birth").isNotNull())
    person = F.concat_ws("\u0001", "first_key", "last_key", F.col("date_of_birth").cast("string"))
    return k.agg(F.approx_count_distinct(person, rsd).cast("bigint").alias("approx_people"))


def intra_source_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of ids inside one source that share normalised first name, last name and birth date."""
    k = (keys(spark, base_dir)
         .filter((F.col("first_key") != "") & (F.col("last_key") != "") & F.col("date_of_birth").isNotNull())
         .select("source", "first_key", "last_key", "date_of_birth", "customer_id").distinct())
    group_key = ["source", "first_key", "last_key", "date_of_birth"]
    groups = (k.groupBy(*group_key)
              .agg(F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return (k.join(groups, group_key).select("source", "customer_id", "group_id",
                                             F.col("group_size").cast("bigint")).distinct())


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the report jobs.

CONTRACT_PORTFOLIO_SQL = f"""
SELECT source, category, year(start_date)::INT AS start_year, status, count(*) AS n_contracts,
       COALESCE(sum(amount), 0)::DECIMAL(38,2) AS total_amount
FROM ({DISTINCT_CONTRACTS_SQL}) GROUP BY ALL
"""

TOP_CUSTOMERS_BY_CONTRACT_VALUE_SQL = f"""
SELECT source, rank::INT AS rank, customer_id, total_amount, n_contracts FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY total_amount DESC, customer_id ASC) AS rank FROM (
    SELECT source, customer_id, sum(amount)::DECIMAL(38,2) AS total_amount, count(*) AS n_contracts
    FROM ({DISTINCT_CONTRACTS_SQL}) WHERE customer_id IS NOT NULL GROUP BY source, customer_id)
  WHERE total_amount IS NOT NULL)
WHERE rank <= 10
"""

CONTRACTS_PER_CUSTOMER_HISTOGRAM_SQL = f"""
WITH ids AS (SELECT DISTINCT source, customer_id FROM ({CUSTOMER_IDS_SQL}) WHERE customer_id IS NOT NULL),
     k AS (SELECT source, customer_id, count(DISTINCT contract_id) AS k FROM ({CONTRACT_REFS_SQL})
           WHERE customer_id IS NOT NULL AND contract_id IS NOT NULL GROUP BY ALL)
SELECT ids.source, COALESCE(k.k, 0)::BIGINT AS n_contracts, count(*) AS n_customers
FROM ids LEFT JOIN k USING (source, customer_id) GROUP BY ALL
"""

CUSTOMERS_WITHOUT_CONTRACTS_SQL = f"""
SELECT DISTINCT source, customer_id FROM ({CUSTOMER_IDS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({CONTRACT_REFS_SQL}) r WHERE r.source = c.source AND r.customer_id = c.customer_id)
"""

ORPHAN_CONTRACTS_SQL = f"""
SELECT DISTINCT source, contract_id, customer_id FROM ({CONTRACT_REFS_SQL}) r
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({CUSTOMER_IDS_SQL}) c WHERE c.source = r.source AND c.customer_id = r.customer_id)
"""

REPEATED_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_extra"
    for t in RAW_TABLES)

DELIVERY_LATENESS_SQL = """
WITH d AS (
  SELECT object_key, split_part(object_key, '/', 1) AS source,
         regexp_extract(regexp_extract(object_key, '[^/]*$'), '^(.*)_[^_]*$', 1) AS kind,
         datediff('day', try_strptime(regexp_extract(regexp_extract(object_key, '[^/]*$'), '_([0-9]{8})[^_]*$', 1), '%Y%m%d')::DATE,
                  (delivered_at AT TIME ZONE 'UTC')::DATE) AS delay
  FROM deliveries),
k AS (SELECT source, kind, object_key, count(*) AS n, count(*) FILTER (WHERE delay > 0) AS late, max(delay) AS md
      FROM d GROUP BY ALL)
SELECT source, kind, sum(n)::BIGINT AS n_deliveries, sum(late)::BIGINT AS n_late,
       COALESCE(greatest(max(md), 0), 0)::INT AS max_delay_days, count(*) FILTER (WHERE n > 1) AS n_repeated_keys
FROM k GROUP BY ALL
"""

_RAW_COLUMN_LISTS = {
    "raw_customers_a": ["kundennr", "nachname", "vorname", "geburtsdatum", "plz", "ort", "strasse"],
    "raw_contracts_a": ["vertragsnr", "kundennr", "beginn", "typ", "betrag", "status"],
    "raw_customers_b": ["customer_id", "full_name", "date_of_birth", "postal_code", "city", "email"],
    "raw_contracts_b": ["contract_id", "customer_id", "start_date", "category", "amount", "status"],
    "raw_customers_c": ["cust_no", "name", "geb_dat", "adresse", "source_file"],
    "raw_contracts_c": ["vertr_nr", "cust_no", "beginn", "typ", "betrag", "status", "source_file"],
}
_DOUBLE_COLUMNS = {("raw_contracts_b", "amount")}


def _duck_profile(approx: bool) -> str:
    cells = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {str((t, c) in _DOUBLE_COLUMNS).upper()} AS is_double, "
        f"{c}::VARCHAR AS value FROM {t}"
        for t, cols in _RAW_COLUMN_LISTS.items() for c in cols)
    present = "(value IS NOT NULL AND (is_double OR trim(value) NOT IN ('', 'n/a')))"
    amount = r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}( EUR)?"
    types = [("date_dmy", r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"), ("date_iso", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
             ("postal_code", r"[0-9]{5}"), ("source_id", r"[A-Z]+-[0-9]+"), ("amount_de", amount),
             ("number", r"-?[0-9]+(\.[0-9]+)?"), ("email", r"[^\s@]*@[^\s@]*\.[^\s@]*")]
    counts = ", ".join(f"count(*) FILTER (WHERE {present} AND regexp_full_match(trim(value), '{p}')) AS t_{n}"
                       for n, p in types)
    case = " ".join(
        f"WHEN t_{n}::DOUBLE / n_present >= 0.95 {'OR is_double' if n == 'number' else ''} THEN '{n}'"
        for n, _ in types)
    distinct = "count(DISTINCT value) FILTER (WHERE " + present + ")"
    return f"""
SELECT table_name, column_name, n_rows, n_null, n_distinct,
       CASE WHEN n_present = 0 THEN 'empty' {case} ELSE 'text' END AS detected_type
FROM (SELECT table_name, column_name, bool_or(is_double) AS is_double, count(*) AS n_rows,
             count(*) FILTER (WHERE NOT {present}) AS n_null, {distinct} AS n_distinct,
             count(*) FILTER (WHERE {present}) AS n_present, {counts}
      FROM ({cells}) GROUP BY ALL)
"""


PROFILE_COLUMNS_SQL = _duck_profile(False)


def _duck_quality() -> str:
    parts = []
    for t, cols in _RAW_COLUMN_LISTS.items():
        c = cols[0]
        parts.append(f"SELECT '{t}.{c}.not_null' AS rule_id, '{t}' AS table_name, '{c}' AS column_name, "
                     f"'not_null' AS check_name, count(*) AS n_checked, "
                     f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS n_failed FROM {t}")
        parts.append(f"SELECT '{t}.{c}.unique', '{t}', '{c}', 'unique', (SELECT count(*) FROM {t}), "
                     f"COALESCE((SELECT sum(n) FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL "
                     f"GROUP BY {c} HAVING count(*) > 1)), 0)")

    def value_check(t, c, check, ok):
        return (f"SELECT '{t}.{c}.{check}', '{t}', '{c}', '{check}', count(*) FILTER (WHERE {c} IS NOT NULL), "
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT COALESCE({ok}, FALSE)) FROM {t}")

    for t, c in [("raw_customers_a", "geburtsdatum"), ("raw_contracts_a", "beginn"), ("raw_customers_c", "geb_dat"),
                 ("raw_contracts_c", "beginn")]:
        parts.append(value_check(t, c, "date", f"{duck_dmy(f'trim({c})')} IS NOT NULL"))
    for t, c in [("raw_customers_b", "date_of_birth"), ("raw_contracts_b", "start_date")]:
        parts.append(value_check(t, c, "date", f"{duck_iso(f'trim({c})')} IS NOT NULL"))
    parts.append(value_check("raw_contracts_a", "status", "in_set", "status IN ('aktiv', 'gekuendigt')"))
    parts.append(value_check("raw_contracts_b", "status", "in_set", "status IN ('active', 'cancelled')"))
    parts.append(value_check("raw_contracts_c", "status", "in_set", "status IN ('1', '0')"))
    for t in ("raw_contracts_a", "raw_contracts_c"):
        parts.append(value_check(t, "betrag", "range", f"{duck_amount_de('betrag')} BETWEEN 0.01 AND 10000000"))
    parts.append(value_check("raw_contracts_b", "amount", "range",
                             "round(amount::DECIMAL(38,10), 2)::DECIMAL(18,2) BETWEEN 0.01 AND 10000000"))
    for child, col, parent, pcol in [("raw_contracts_a", "kundennr", "raw_customers_a", "kundennr"),
                                     ("raw_contracts_b", "customer_id", "raw_customers_b", "customer_id"),
                                     ("raw_contracts_c", "cust_no", "raw_customers_c", "cust_no")]:
        parts.append(f"SELECT '{child}.{col}.foreign_key', '{child}', '{col}', 'foreign_key', "
                     f"count(*) FILTER (WHERE {col} IS NOT NULL), "
                     f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
                     f"WHERE {pcol} IS NOT NULL)) FROM {child}")
    return "\nUNION ALL\n".join(parts)


CHECK_QUALITY_SQL = _duck_quality()

BUILD_MATCH_TRUTH_SQL = """
WITH per AS (SELECT master_id, source, list(DISTINCT customer_id ORDER BY customer_id) AS ids
             FROM match_links GROUP BY ALL)
SELECT master_id, map_from_entries(list({'k': source, 'v': ids} ORDER BY source)) AS occurrences,
       count(*)::INT AS n_sources, bool_or(len(ids) >= 2) AS has_intra_source_duplicate
FROM per GROUP BY master_id
"""

MATCH_TRUTH_SUMMARY_SQL = f"""
SELECT count(*) AS n_people, count(*) FILTER (WHERE n_sources >= 2) AS n_multi_source,
       count(*) FILTER (WHERE has_intra_source_duplicate) AS n_with_intra_duplicate,
       (SELECT count(*) FROM (SELECT DISTINCT source, customer_id FROM match_links)) AS n_records
FROM ({BUILD_MATCH_TRUTH_SQL})
"""
