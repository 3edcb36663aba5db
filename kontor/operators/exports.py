"""Projecting clean tables into the three sources' export layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.addresses import compose_address
from kontor.functions.amounts import format_amount_de
from kontor.functions.codes import (CATEGORY_CODES, EXPORT_CATEGORY_CODES, EXPORT_STATUS_CODES, STATUS_CODES,
                                    recode_values)
from kontor.functions.dates import format_date_dmy, parse_date_iso
from kontor.operators.sampling import assign_source_ids

PERSON_LAYOUTS = {
    "source_a": ["kundennr", "nachname", "vorname", "geburtsdatum", "plz", "ort", "strasse"],
    "source_b": ["customer_id", "full_name", "date_of_birth", "postal_code", "city", "email"],
    "source_c": ["cust_no", "name", "geb_dat", "adresse"],
}
ID_PREFIX = {"source_a": "A", "source_b": "B", "source_c": "C"}


def export_customers(people: DataFrame, layout: str, key: str = "master_id", seed: int = 42) -> DataFrame:
    """A person table (vorname, nachname, geburtsdatum, strasse, hausnummer, plz, ort, email) in a source
    layout, with source ids assigned in hash order.  Keeps ``key`` as the first column."""
    id_col = PERSON_LAYOUTS[layout][0]
    with_ids = assign_source_ids(people, key, ID_PREFIX[layout], seed, id_col)
    street_no = F.concat(F.col("strasse"), F.lit(" "), F.col("hausnummer").cast("string"))
    if layout == "source_a":
        cols = [F.col("nachname"), F.col("vorname"), format_date_dmy(F.col("geburtsdatum")).alias("geburtsdatum"),
                F.col("plz"), F.col("ort"), street_no.alias("strasse")]
    elif layout == "source_b":
        cols = [F.concat(F.col("nachname"), F.lit(", "), F.col("vorname")).alias("full_name"),
                F.date_format("geburtsdatum", "yyyy-MM-dd").alias("date_of_birth"),
                F.col("plz").alias("postal_code"), F.col("ort").alias("city"), F.col("email")]
    else:
        cols = [F.concat(F.col("vorname"), F.lit(" "), F.col("nachname")).alias("name"),
                format_date_dmy(F.col("geburtsdatum")).alias("geb_dat"),
                compose_address(F.col("strasse"), F.col("hausnummer"), F.col("plz"), F.col("ort")).alias("adresse")]
    return with_ids.select(key, id_col, *cols)


def export_contracts(contracts: DataFrame, from_layout: str, to_layout: str) -> DataFrame:
    """Source B contract rows (ids, ISO dates, B codes, double amounts) in another source's layout.

    Codes are translated exactly through the canonical values; an unknown code fails the job.
    """
    if from_layout != "source_b":
        raise ValueError("contracts are exported from the source B layout")
    to_canonical_cat = {k.upper(): v for k, v in CATEGORY_CODES["source_b"].items()}
    to_canonical_status = STATUS_CODES["source_b"]
    cat_map = {raw: EXPORT_CATEGORY_CODES[to_layout][canon] for raw, canon in to_canonical_cat.items()}
    status_map = {raw: EXPORT_STATUS_CODES[to_layout][canon] for raw, canon in to_canonical_status.items()}
    start = parse_date_iso(F.col("start_date"))
    if to_layout == "source_b":
        return contracts
    names = (["vertragsnr", "kundennr", "beginn", "typ", "betrag", "status"] if to_layout == "source_a"
             else ["vertr_nr", "cust_no", "beginn", "typ", "betrag", "status"])
    amount = format_amount_de(F.col("amount"), unit="EUR" if to_layout == "source_c" else None)
    return contracts.select(
        F.col("contract_id").alias(names[0]), F.col("customer_id").alias(names[1]),
        format_date_dmy(start).alias(names[2]),
        recode_values(F.col("category"), cat_map, "category").alias(names[3]),
        amount.alias(names[4]),
        recode_values(F.col("status"), status_map, "status").alias(names[5]))
