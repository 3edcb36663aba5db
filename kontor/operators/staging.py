"""Staging models: rename, split and type the raw customer and contract tables.

Staging does not clean: typos, mojibake, padding and repeated rows pass through unchanged, and every input
row gives exactly one output row.  The customer models are SQL select lists so that the same text serves
``DataFrame.selectExpr`` and the published views, which re-resolve the raw table on every query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.amounts import parse_amount_de, round_to_cents
from kontor.functions.codes import normalize_category, normalize_status
from kontor.functions.dates import DMY_SHAPE, ISO_SHAPE, parse_date_dmy, parse_date_iso
from kontor.functions.names import first_name_sql, last_name_sql
from kontor.functions.addresses import CITY_PATTERN, POSTAL_PATTERN
from kontor.operators.repeats import split_by_repeats


def _sql_str(text: str) -> str:
    """A Spark SQL raw string literal."""
    if "'" in text:
        raise ValueError("pattern must not contain a single quote")
    return "r'" + text + "'"


def sql_date(col: str, shape: str, fmt: str, what: str) -> str:
    return (f"coalesce(CASE WHEN {col} RLIKE {_sql_str(shape)} THEN try_to_date({col}, '{fmt}') END, "
            f"CASE WHEN {col} IS NOT NULL THEN CAST(raise_error(concat('invalid {what} date: ', {col})) AS DATE) END)")


def sql_date_dmy(col: str) -> str:
    return sql_date(col, DMY_SHAPE, "d.M.yyyy", "day-first")


def sql_date_iso(col: str) -> str:
    return sql_date(col, ISO_SHAPE, "yyyy-MM-dd", "ISO")


STAGE_CUSTOMERS_A = [
    "kundennr AS customer_id",
    "nachname AS last_name",
    "vorname AS first_name",
    f"{sql_date_dmy('geburtsdatum')} AS date_of_birth",
    "plz AS postal_code",
    "ort AS city",
    "strasse AS street",
]

STAGE_CUSTOMERS_B = [
    "customer_id",
    "split_part(full_name, ', ', 1) AS last_name",
    "split_part(full_name, ', ', 2) AS first_name",
    f"{sql_date_iso('date_of_birth')} AS date_of_birth",
    "postal_code",
    "city",
    "email",
]

STAGE_CUSTOMERS_C = [
    "cust_no AS customer_id",
    f"{first_name_sql('name')} AS first_name",
    f"{last_name_sql('name')} AS last_name",
    f"{sql_date_dmy('geb_dat')} AS date_of_birth",
    "split_part(adresse, ', ', 1) AS street",
    f"CASE WHEN adresse RLIKE {_sql_str(POSTAL_PATTERN)} THEN regexp_extract(adresse, {_sql_str(POSTAL_PATTERN)}, 1) END AS postal_code",
    f"CASE WHEN adresse RLIKE {_sql_str(POSTAL_PATTERN)} THEN regexp_extract(adresse, {_sql_str(CITY_PATTERN)}, 1) END AS city",
    "source_file",
]

STAGE_CUSTOMERS = {"source_a": STAGE_CUSTOMERS_A, "source_b": STAGE_CUSTOMERS_B, "source_c": STAGE_CUSTOMERS_C}
STAGING_VIEWS = {"source_a": "stg_source_a_customers", "source_b": "stg_source_b_customers",
                 "source_c": "stg_source_c_customers"}

UNION_COLUMNS = ["source", "customer_id", "first_name", "last_name", "date_of_birth", "street", "postal_code",
                 "city", "email", "source_file"]


def stage_customers_a(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*STAGE_CUSTOMERS_A)


def stage_customers_b(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*STAGE_CUSTOMERS_B)


def stage_customers_c(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*STAGE_CUSTOMERS_C)


STAGERS = {"source_a": stage_customers_a, "source_b": stage_customers_b, "source_c": stage_customers_c}


def union_sources(staged: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Append staged tables by column name with a ``source`` column; missing columns are NULL."""
    frames = [df.withColumn("source", F.lit(src)) for src, df in staged.items()]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if columns:
        unioned = unioned.select(*[F.col(c) if c in unioned.columns else F.lit(None).cast("string").alias(c)
                                   for c in columns])
    return unioned


def union_customers(raw: dict[str, DataFrame]) -> DataFrame:
    """One customer table over the three staged sources."""
    staged = {src: STAGERS[src](df) for src, df in raw.items()}
    return union_sources(staged, UNION_COLUMNS)


# Source-native contract columns: id, customer reference, start date, category, amount, status.
CONTRACT_LAYOUTS = {
    "source_a": ("vertragsnr", "kundennr", "beginn", "typ", "betrag", "status"),
    "source_b": ("contract_id", "customer_id", "start_date", "category", "amount", "status"),
    "source_c": ("vertr_nr", "cust_no", "beginn", "typ", "betrag", "status"),
}
CONTRACT_COLUMNS = ["source", "contract_id", "customer_id", "start_date", "category", "amount", "status"]


def stage_contracts(raw: DataFrame, source: str, on_bad_date: str = "fail") -> DataFrame:
    """One typed schema for a contract feed with canonical category and status."""
    cid, cref, start, cat, amount, status = CONTRACT_LAYOUTS[source]
    start_date = (parse_date_iso(F.col(start), on_bad_date) if source == "source_b"
                  else parse_date_dmy(F.col(start), on_bad_date))
    amount_col = round_to_cents(F.col(amount)) if source == "source_b" else parse_amount_de(F.col(amount))
    return raw.select(
        F.lit(source).alias("source"),
        F.col(cid).alias("contract_id"),
        F.col(cref).alias("customer_id"),
        start_date.alias("start_date"),
        normalize_category(F.col(cat)).alias("category"),
        amount_col.alias("amount"),
        normalize_status(F.col(status)).alias("status"),
    )


def stage_all_contracts(raw: dict[str, DataFrame], on_bad_date: str = "fail") -> DataFrame:
    return reduce(DataFrame.unionByName, [stage_contracts(df, src, on_bad_date) for src, df in raw.items()])


def distinct_contracts(staged: DataFrame) -> DataFrame:
    """One row per (source, contract_id); when rows differ, the greatest in column order.

    Only repeated contracts are grouped.  ``max(struct(...))`` is a partial aggregate, so a heavily repeated id is combined
    map-side.
    """
    once, several = split_by_repeats(staged, ["source", "contract_id"])
    rest = [c for c in staged.columns if c not in ("source", "contract_id")]
    greatest = several.groupBy("source", "contract_id").agg(F.max(F.struct(*rest)).alias("_r"))
    return once.select("source", "contract_id", *rest).unionByName(
        greatest.select("source", "contract_id", *[F.col(f"_r.{c}").alias(c) for c in rest]))
