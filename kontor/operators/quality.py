"""Data-quality checks on the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.amounts import parse_amount_de, round_to_cents
from kontor.functions.dates import is_valid_dmy, is_valid_iso

RESULT_COLUMNS = ["rule_id", "table_name", "column_name", "check_name", "n_checked", "n_failed"]


def _result(table: str, column: str, check: str, n_checked: F.Column, n_failed: F.Column) -> list[F.Column]:
    return [F.lit(f"{table}.{column}.{check}").alias("rule_id"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
            n_checked.cast("bigint").alias("n_checked"), n_failed.cast("bigint").alias("n_failed")]


def not_null(column: str) -> tuple[str, str, F.Column, F.Column]:
    """Fails rows whose value is NULL or empty."""
    c = F.col(column)
    return column, "not_null", F.count(F.lit(1)), F.count_if(c.isNull() | (c == ""))


def complies(column: str, check: str, ok: F.Column) -> tuple[str, str, F.Column, F.Column]:
    """Checks non-NULL values only; ``ok`` is the compliance predicate."""
    c = F.col(column)
    return column, check, F.count_if(c.isNotNull()), F.count_if(c.isNotNull() & ~F.coalesce(ok, F.lit(False)))


def row_checks(df: DataFrame, table: str, checks: list[tuple[str, str, F.Column, F.Column]]) -> DataFrame:
    """All checks that look at one row at a time, in one aggregation over the table."""
    results = F.array(*[F.struct(*_result(table, *check)) for check in checks])
    return df.agg(results.alias("results")).select(F.inline("results"))


def unique_check(df: DataFrame, table: str, column: str) -> DataFrame:
    """Fails every row whose (non-NULL) value occurs more than once; counted per value, then summed."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(*_result(table, column, "unique", F.sum("n"),
                                  F.coalesce(F.sum(F.when(F.col(column).isNotNull() & (F.col("n") > 1), F.col("n"))),
                                             F.lit(0))))


def foreign_key_check(child: DataFrame, table: str, column: str, parent_ids: DataFrame) -> DataFrame:
    """Non-NULL references that match no parent id (exact comparison)."""
    refs = child.select(F.col(column).alias("_ref")).filter(F.col("_ref").isNotNull())
    parents = parent_ids.select(F.col(parent_ids.columns[0]).alias("_ref")).distinct()
    per_ref = refs.groupBy("_ref").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_ref.join(parents.withColumn("_found", F.lit(True)), "_ref", "left")
    return flagged.agg(*_result(table, column, "foreign_key", F.coalesce(F.sum("n"), F.lit(0)),
                                F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("n"))), F.lit(0))))


def amount_in_range(amount: F.Column, low: float = 0.01, high: float = 10_000_000) -> F.Column:
    return amount.between(F.lit(low).cast("decimal(18,2)"), F.lit(high).cast("decimal(18,2)"))


def check_quality(raw: dict[str, DataFrame]) -> DataFrame:
    """Not-null, unique, date, allowed-value, range and foreign-key checks over the six raw tables."""
    dmy = lambda c: complies(c, "date", is_valid_dmy(F.trim(F.col(c))))
    iso = lambda c: complies(c, "date", is_valid_iso(F.trim(F.col(c))))
    status = lambda *allowed: complies("status", "in_set", F.col("status").isin(*allowed))
    amount = lambda c, parsed: complies(c, "range", amount_in_range(parsed(F.col(c))))
    by_row = {
        "raw_customers_a": [dmy("geburtsdatum")],
        "raw_contracts_a": [dmy("beginn"), status("aktiv", "gekuendigt"), amount("betrag", parse_amount_de)],
        "raw_customers_b": [iso("date_of_birth")],
        "raw_contracts_b": [iso("start_date"), status("active", "cancelled"), amount("amount", round_to_cents)],
        "raw_customers_c": [dmy("geb_dat")],
        "raw_contracts_c": [dmy("beginn"), status("1", "0"), amount("betrag", parse_amount_de)],
    }
    references = [("raw_contracts_a", "raw_customers_a", "kundennr"), ("raw_contracts_b", "raw_customers_b", "customer_id"),
                  ("raw_contracts_c", "raw_customers_c", "cust_no")]
    parts = []
    for name, df in raw.items():
        first = df.columns[0]
        parts += [row_checks(df, name, [not_null(first), *by_row[name]]), unique_check(df, name, first)]
    parts += [foreign_key_check(raw[child], child, column, raw[parent].select(column)) for child, parent, column in references]
    return reduce(DataFrame.unionByName, [p.select(*RESULT_COLUMNS) for p in parts])


def orphan_contracts(contract_refs: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (source, contract_id, customer_id) whose reference is NULL or matches no same-source customer."""
    refs = contract_refs.select("source", "contract_id", "customer_id").distinct()
    ids = customers.select("source", "customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return refs.join(ids, ["source", "customer_id"], "left_anti").select("source", "contract_id", "customer_id")


def customers_without_contracts(customers: DataFrame, contract_refs: DataFrame) -> DataFrame:
    """Distinct (source, customer_id) that no contract of the same source refers to."""
    ids = customers.select("source", "customer_id").distinct()
    refs = contract_refs.select("source", "customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return ids.join(refs, ["source", "customer_id"], "left_anti")


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and the surplus of exact repeats."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.lit(table).alias("table_name"), F.sum("_n").cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows")).select(
        "table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_distinct_rows",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct_rows")).cast("bigint").alias("n_extra"))
