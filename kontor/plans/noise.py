"""Evaluation-data jobs: labelled noise, exact-size sampling, id assignment, batching and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.functions.amounts import round_to_cents
from kontor.operators import exports, noise, sampling
from kontor.plans.common import duck_h, duck_iso, duck_u
from kontor.session import work_dir

SEED = 42


def inject_typos(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typing error in 8% of last names."""
    people = read_table(spark, base_dir, "persons").select("master_id", "nachname")
    return noise.inject_typos(people, "master_id", "nachname", 0.08, SEED)


def inject_mojibake(spark: SparkSession, base_dir: str) -> DataFrame:
    """5% of rows with last name, city and street read as Latin-1 together."""
    people = read_table(spark, base_dir, "persons").select("master_id", "nachname", "ort", "strasse")
    return noise.inject_mojibake(people, "master_id", ["nachname", "ort", "strasse"], 0.05, SEED)


def inject_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """15% of emails NULL and 5% of postal codes blank, drawn independently."""
    people = read_table(spark, base_dir, "persons").select("master_id", "email", "plz")
    out = noise.inject_missing(people, "master_id", "email", 0.15, None, "missing_email", SEED)
    return noise.inject_missing(out, "master_id", "plz", 0.05, "", "missing_plz", SEED)


def inject_case_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    """10% of contract categories lower-cased."""
    contracts = read_table(spark, base_dir, "raw_contracts_b").select("contract_id", "category")
    return noise.inject_case_noise(contracts, "contract_id", "category", 0.10, SEED)


def vary_street_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street suffix spelled 'straße', 'str.' or 'strasse', a third each."""
    people = read_table(spark, base_dir, "persons").select("master_id", "strasse")
    return noise.vary_street_suffix(people, "master_id", "strasse", SEED)


def export_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person table in source C's customer layout."""
    return exports.export_customers(read_table(spark, base_dir, "persons"), "source_c", "master_id", SEED)


def export_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source B contracts in source A's layout with German dates, amounts and codes."""
    return exports.export_contracts(read_table(spark, base_dir, "raw_contracts_b"), "source_b", "source_a")


def split_with_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source memberships of an exact-size, exact-overlap three-way split of the person table."""
    return sampling.split_with_overlap(read_table(spark, base_dir, "persons"), "master_id", SEED)


def inject_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """2% of source B customers replaced by copies of donor rows, ids kept."""
    return sampling.inject_duplicates(read_table(spark, base_dir, "raw_customers_b"), "customer_id", 0.02, SEED).select(
        "customer_id", "donor_id", "replaced", "full_name", "date_of_birth", "postal_code", "city", "email")


def assign_source_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense zero-based 'B-00042' ids in hash order."""
    return sampling.assign_source_ids(read_table(spark, base_dir, "raw_customers_b").select("customer_id"),
                                      "customer_id", "B", SEED)


def resample_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many contract slots as source B has contracts, spread over B's customers."""
    total = read_table(spark, base_dir, "raw_contracts_b").count()
    return sampling.resample_keys(read_table(spark, base_dir, "raw_customers_b").select("customer_id"),
                                  "customer_id", total, SEED).withColumnRenamed("customer_id", "key")


def assign_daily_batches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Source C customers shuffled into 18 daily deliveries, written one folder per batch."""
    out_dir = out_dir or work_dir(spark, "daily-batches")
    raw = read_table(spark, base_dir, "raw_customers_c")
    batched = sampling.assign_daily_batches(raw, "cust_no", 18, SEED)
    batched.write.mode("errorifexists").partitionBy("batch").parquet(out_dir)
    return spark.read.parquet(out_dir).select("cust_no", F.col("batch").cast("int"))


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the noise and sampling jobs.

INJECT_TYPOS_SQL = f"""
WITH p AS (SELECT master_id, nachname AS old, length(nachname) AS l,
                  {duck_u('typo', 'master_id')} AS ut, {duck_u('typo_pos', 'master_id')} AS up FROM persons),
q AS (SELECT *, least(1 + floor(up * (l - 2))::INT, l - 2) AS pos FROM p),
r AS (SELECT master_id, old, CASE
        WHEN ut >= 0.08 OR old IS NULL OR l < 4 THEN old
        WHEN substr(old, pos + 1, 1) IN ('e', 'a', 'i', 'y')
          THEN substr(old, 1, pos) || translate(substr(old, pos + 1, 1), 'eaiy', 'aeyi') || substr(old, pos + 2)
        ELSE substr(old, 1, pos) || substr(old, pos + 2, 1) || substr(old, pos + 1, 1) || substr(old, pos + 3)
      END AS nachname FROM q)
SELECT master_id, nachname, nachname IS DISTINCT FROM old AS changed FROM r
"""

INJECT_MISSING_SQL = f"""
SELECT master_id, CASE WHEN {duck_u('missing_email', 'master_id')} < 0.15 THEN NULL ELSE email END AS email,
       CASE WHEN {duck_u('missing_plz', 'master_id')} < 0.05 THEN '' ELSE plz END AS plz
FROM persons
"""

INJECT_CASE_NOISE_SQL = f"""
SELECT contract_id, CASE WHEN {duck_u('case', 'contract_id')} < 0.10 THEN lower(category) ELSE category END AS category
FROM raw_contracts_b
"""

VARY_STREET_SUFFIX_SQL = f"""
SELECT master_id, CASE
  WHEN suffix(strasse, 'straße') THEN left(strasse, length(strasse) - 6) || ['straße', 'str.', 'strasse'][v + 1]
  WHEN suffix(strasse, 'Straße') THEN left(strasse, length(strasse) - 6) || ['Straße', 'Str.', 'Strasse'][v + 1]
  ELSE strasse END AS strasse
FROM (SELECT *, floor(3 * {duck_u('street', 'master_id')})::INT AS v FROM persons)
"""

SPLIT_WITH_OVERLAP_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM persons),
s AS (SELECT n * 2500 // 4500 AS a, n * 1800 // 4500 AS b, n * 700 // 4500 AS c,
             n * 600 // 4500 AS ab, n * 120 // 4500 AS ac, 0 AS bc FROM n),
b AS (SELECT a - ab - ac AS e1, a - ab - ac + b - ab - bc AS e2, a - ab - ac + b - ab - bc + c - ac - bc AS e3,
             a - ab - ac + b - ab - bc + c - ac - bc + ab AS e4,
             a - ab - ac + b - ab - bc + c - ac - bc + ab + ac AS e5,
             a - ab - ac + b - ab - bc + c - ac - bc + ab + ac + bc AS e6 FROM s),
r AS (SELECT master_id, row_number() OVER (ORDER BY {duck_h('split', 'master_id')}, master_id) - 1 AS rk FROM persons)
SELECT master_id, unnest(CASE WHEN rk < e1 THEN ['source_a'] WHEN rk < e2 THEN ['source_b']
                              WHEN rk < e3 THEN ['source_c'] WHEN rk < e4 THEN ['source_a', 'source_b']
                              WHEN rk < e5 THEN ['source_a', 'source_c'] WHEN rk < e6 THEN ['source_b', 'source_c']
                              ELSE [] END) AS source
FROM r, b
"""

ASSIGN_SOURCE_IDS_SQL = f"""
SELECT customer_id, printf('B-%05d', row_number() OVER (ORDER BY {duck_h('id', 'customer_id')}, customer_id) - 1) AS new_id
FROM raw_customers_b
"""

INJECT_DUPLICATES_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM raw_customers_b),
r AS (SELECT *, row_number() OVER (ORDER BY {duck_h('dup', 'customer_id')}, customer_id) - 1 AS rk FROM raw_customers_b),
k AS (SELECT (n * 0.02)::DOUBLE AS kf, n FROM n)
SELECT r.customer_id,
       CASE WHEN r.rk < floor(k.kf) THEN d.customer_id ELSE r.customer_id END AS donor_id,
       r.rk < floor(k.kf) AS replaced,
       CASE WHEN r.rk < floor(k.kf) THEN d.full_name ELSE r.full_name END AS full_name,
       CASE WHEN r.rk < floor(k.kf) THEN d.date_of_birth ELSE r.date_of_birth END AS date_of_birth,
       CASE WHEN r.rk < floor(k.kf) THEN d.postal_code ELSE r.postal_code END AS postal_code,
       CASE WHEN r.rk < floor(k.kf) THEN d.city ELSE r.city END AS city,
       CASE WHEN r.rk < floor(k.kf) THEN d.email ELSE r.email END AS email
FROM r CROSS JOIN k LEFT JOIN r d ON d.rk = {duck_h('donor', 'r.customer_id')} % k.n
"""

ASSIGN_DAILY_BATCHES_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM raw_customers_c)
SELECT cust_no, (least(rk // greatest(1, n // 18), 17) + 1)::INT AS batch FROM (
  SELECT cust_no, row_number() OVER (ORDER BY {duck_h('batch', 'cust_no')}, cust_no) - 1 AS rk FROM raw_customers_c), n
"""

EXPORT_CUSTOMERS_SQL = f"""
SELECT master_id, printf('C-%05d', row_number() OVER (ORDER BY {duck_h('id', 'master_id')}, master_id) - 1) AS cust_no,
       vorname || ' ' || nachname AS name, strftime(geburtsdatum, '%d.%m.%Y') AS geb_dat,
       strasse || ' ' || hausnummer::VARCHAR || ', ' || plz || ' ' || ort AS adresse
FROM persons
"""

EXPORT_CONTRACTS_SQL = f"""
SELECT contract_id AS vertragsnr, customer_id AS kundennr, strftime({duck_iso('start_date')}, '%d.%m.%Y') AS beginn,
       CASE category WHEN 'TYPA' THEN 'Typ A' WHEN 'TYPB' THEN 'Typ B' WHEN 'TYPC' THEN 'Typ C' END AS typ,
       translate(format('{{:,.2f}}', round(amount::DECIMAL(38,10), 2)), ',.', '.,') AS betrag,
       CASE status WHEN 'active' THEN 'aktiv' WHEN 'cancelled' THEN 'gekuendigt' END AS status
FROM raw_contracts_b
"""


def make_matching_benchmark(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three dirty source exports with planted duplicates and overlaps, written with their match truth.

    Writes ``customers_a`` / ``_b`` / ``_c`` and ``match_truth`` under ``out_dir``; returns the truth.
    """
    from kontor.operators.benchmark import make_matching_benchmark as make
    out_dir = out_dir or work_dir(spark, "matching-benchmark")
    exported, truth = make(read_table(spark, base_dir, "persons"), SEED)
    for source, df in exported.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/customers_{source[-1]}")
    truth.write.mode("errorifexists").parquet(f"{out_dir}/match_truth")
    return spark.read.parquet(f"{out_dir}/match_truth")


def make_contract_benchmark(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contracts for the customers of the matching benchmark: one dirty export per source, beside its customer export.

    Writes ``contracts_a`` / ``_b`` / ``_c`` in the sources' layouts and the clean ``contract_truth`` under ``out_dir``; returns
    the exported contracts of all sources as text.
    """
    from kontor.operators import benchmark
    out_dir = out_dir or work_dir(spark, "contract-benchmark")
    make_matching_benchmark(spark, base_dir, out_dir)
    customers = {source: spark.read.parquet(f"{out_dir}/customers_{source[-1]}") for source in benchmark.SOURCE_NOISE}
    exported, truth = benchmark.make_contract_benchmark(read_table(spark, base_dir, "raw_contracts_b"), customers, SEED)
    truth.write.mode("errorifexists").parquet(f"{out_dir}/contract_truth")
    parts = []
    for source, df in exported.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/contracts_{source[-1]}")
        part = spark.read.parquet(f"{out_dir}/contracts_{source[-1]}").toDF(*benchmark.CONTRACT_COLUMNS)
        if source == "source_b":
            part = part.withColumn("amount", round_to_cents(F.col("amount")).cast("string"))
        parts.append(part.withColumn("source", F.lit(source)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("contract_id", "source", *benchmark.CONTRACT_COLUMNS[1:])
