"""Results of jobs over stored tables, worked out again in plain Python from their inputs."""

import csv
import datetime as dt
import io
import json
import re
from collections import defaultdict
from itertools import combinations

import pytest

from kontor.catalog import RAW_TABLES, read_table
from kontor.plans import ingest, reports, staging

NULL_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
               "NaN", "None", "n/a", "nan", "null"}


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def keys(spark, base):
    return staging.normalize_match_keys(spark, base).collect()


def _files(spark, base, start):
    """Latest content of each delivered file of a kind, with its key and time of delivery."""
    latest = {}
    for r in sorted(read_table(spark, base, "deliveries").collect(), key=lambda r: r["delivered_at"]):
        if r["object_key"].split("/")[-1].startswith(start):
            latest[r["object_key"]] = r
    return latest.values()


def _csv_rows(content):
    rows = csv.reader(io.StringIO(content.removeprefix("﻿"), newline=""), delimiter=";")
    header = next(rows)
    return [{h: None if v in NULL_TOKENS else v for h, v in zip(header, row)} for row in rows if row]


def _merged(rows, files, parse, key, date):
    columns = rows[0].__fields__
    state = {}
    for row in sorted(rows, key=lambda r: [(v is not None, v) for v in r]):
        state[row[key]] = tuple(row)
    for f in sorted(files, key=lambda f: (re.search(r"(\d{8})\.\w+$", f["object_key"])[1], f["delivered_at"])):
        for record in parse(f["content"]):
            state[record[key]] = tuple(record.get(c) for c in columns)
    return state


def test_merged_customers_a(spark, base):
    want = _merged(read_table(spark, base, "raw_customers_a").collect(), _files(spark, base, "kunden_export_"), _csv_rows, "kundennr", "csv")
    assert {r["kundennr"]: tuple(r) for r in ingest.merge_customer_deliveries_a(spark, base).collect()} == want


def test_merged_contracts_b(spark, base):
    want = _merged(read_table(spark, base, "raw_contracts_b").collect(), _files(spark, base, "contracts_"),
                   lambda c: json.loads(c)["contracts"], "contract_id", "json")
    assert {r["contract_id"]: tuple(r) for r in ingest.merge_contract_deliveries_b(spark, base).collect()} == want


def _is_date(value, pattern, order):
    found = re.fullmatch(pattern, value)
    try:
        return bool(found) and bool(dt.date(*(int(found[i]) for i in order)))
    except ValueError:
        return False


def test_quarantined_records(spark, data_root):
    base, want = f"{data_root}/sf0.01", set()
    dmy = lambda v: _is_date(v, r"(\d{1,2})\.(\d{1,2})\.(\d{4})", (3, 2, 1))
    iso = lambda v: _is_date(v, r"(\d{4})-(\d\d)-(\d\d)", (1, 2, 3))
    for start, date in (("kunden_export_", "geburtsdatum"), ("vertraege_export_", "beginn")):
        for f in _files(spark, base, start):
            for i, r in enumerate(_csv_rows(f["content"]), 1):
                if r[date] is not None and not dmy(r[date]):
                    want.add((f["object_key"], i, "bad_date"))
                elif r.get("betrag") and not re.fullmatch(r"-?(\d+|\d{1,3}(\.\d{3})+),\d\d( EUR)?", r["betrag"].strip()):
                    want.add((f["object_key"], i, "bad_amount"))
    for start, name, date in (("customers_", "customers", "date_of_birth"), ("contracts_", "contracts", "start_date")):
        for f in _files(spark, base, start):
            want |= {(f["object_key"], i, "bad_date") for i, r in enumerate(json.loads(f["content"])[name], 1)
                     if r.get(date) is not None and not iso(r[date])}
    assert {tuple(r)[:3] for r in ingest.quarantine_invalid_rows(spark, base).collect()} == want
    assert want


def test_refreshed_tables_hold_the_rows_of_all_current_files(spark, base):
    got = {r["table_name"]: r["n_rows"] for r in ingest.refresh_all_sources(spark, base).collect()}
    assert got["raw_customers_a"] == sum(len(_csv_rows(f["content"])) for f in _files(spark, base, "kunden_export_"))
    assert got["raw_contracts_a"] == sum(len(_csv_rows(f["content"])) for f in _files(spark, base, "vertraege_export_"))
    assert got["raw_customers_b"] == sum(len(json.loads(f["content"])["customers"]) for f in _files(spark, base, "customers_"))
    pages = [r for r in read_table(spark, base, "partner_pages").collect() if r["cells"] and "partner_export" in r["file_name"]]
    assert got["raw_customers_c"] == len(pages) - len({r["file_name"] for r in pages})


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_people_counted_by_name_and_birth_date(spark, base, keys):
    named = [r for r in keys if r["first_key"] and r["last_key"] and r["date_of_birth"]]
    people = {(r["first_key"], r["last_key"], r["date_of_birth"]) for r in named}
    assert abs(reports.approx_distinct_people(spark, base).first()["approx_people"] - len(people)) <= 0.02 * len(people)
    groups = defaultdict(set)
    for r in named:
        groups[r["source"], r["first_key"], r["last_key"], r["date_of_birth"]].add(r["customer_id"])
    want = {(g[0], i, min(ids), len(ids)) for g, ids in groups.items() if len(ids) > 1 for i in ids}
    assert {tuple(r) for r in reports.intra_source_duplicates(spark, base).collect()} == want


def test_amount_quantiles(spark, base):
    amounts = defaultdict(dict)
    for r in staging.stage_contracts(spark, base).collect():
        if r["amount"] is not None:
            row = tuple((v is not None, v) for v in (r["customer_id"], r["start_date"], r["category"], r["amount"], r["status"]))
            amounts[r["source"], r["contract_id"]] = max(amounts[r["source"], r["contract_id"]] or row, row)
    groups = defaultdict(list)
    for (source, _), row in amounts.items():
        groups[source, row[2][1]].append(row[3][1])
    rows = reports.contract_amount_quantiles(spark, base).collect()
    assert {(r["source"], r["category"]): r["n_contracts"] for r in rows} == {g: len(v) for g, v in groups.items()}
    for r in rows:
        values = sorted(groups[r["source"], r["category"]])
        for name, share in (("p50", 0.5), ("p90", 0.9)):
            first, last = values.index(r[name]), len(values) - values[::-1].index(r[name])
            assert first - 0.01 * len(values) - 1 <= share * len(values) <= last + 0.01 * len(values) + 1


def test_approximate_profile(spark, base):
    exact = {tuple(r)[:2]: r for r in reports.profile_columns(spark, base).collect()}
    rows = reports.approx_profile_columns(spark, base).collect()
    assert {r["table_name"] for r in rows} == set(RAW_TABLES) and len(rows) == len(exact)
    for r in rows:
        own = exact[tuple(r)[:2]]
        assert (r["n_rows"], r["n_null"], r["detected_type"]) == (own["n_rows"], own["n_null"], own["detected_type"])
        assert abs(r["n_distinct"] - own["n_distinct"]) <= 0.05 * own["n_distinct"]
