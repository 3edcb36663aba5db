"""The daily quality of delivered columns against counts made file by file in Python."""

import csv
import datetime as dt
import io
import json
import math
import re
from collections import defaultdict

import pytest

from kontor.functions.nulls import CSV_NULL_TOKENS
from kontor.plans import ingest
from kontor.sources.loaders import PAGE_FEEDS, RAW_COLUMNS

DATES = {"geburtsdatum", "beginn", "date_of_birth", "start_date", "geb_dat"}
AMOUNT = re.compile(r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}( EUR)?")


def _is_date(text, iso):
    shape = r"([0-9]{4})-([0-9]{2})-([0-9]{2})" if iso else r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})"
    found = re.fullmatch(shape, text)
    try:
        return bool(found) and bool(dt.date(*map(int, found.groups() if iso else found.groups()[::-1])))
    except ValueError:
        return False


def _is_bad(name, value, table):
    if not isinstance(value, str):
        return value is None
    text = value.strip()
    return (text in ("", "n/a") or name in DATES and not _is_date(text, table.endswith("_b"))
            or name == "betrag" and not AMOUNT.fullmatch(text))


def _records(spark, base):
    """Table, day and values by column of every record."""
    current = {}
    for r in spark.read.parquet(f"{base}/deliveries.parquet").collect():
        if r["object_key"] not in current or current[r["object_key"]]["delivered_at"] < r["delivered_at"]:
            current[r["object_key"]] = r
    for key, r in current.items():
        kind = "customers" if re.search("/(kunden|customers)_", key) else "contracts"
        table, day = f"raw_{kind}_{key[7]}", key[-12:-4] if key.endswith(".csv") else key[-13:-5]
        if key.endswith(".csv"):
            head, *rows = csv.reader(io.StringIO(r["content"].lstrip("﻿"), newline=""), delimiter=";")
            rows = [dict(zip(head, [None if v in CSV_NULL_TOKENS else v for v in row])) for row in rows if row]
            rows = rows if head == RAW_COLUMNS[table] else []
        else:
            rows = json.loads(r["content"]).get(kind) or []
        yield from ((table, day, {c: row.get(c) for c in RAW_COLUMNS[table]}) for row in rows)
    printed = spark.read.parquet(f"{base}/partner_pages.parquet").collect() + ingest.read_pdf_tables(spark, base).collect()
    heads = {}
    for r in sorted((r for r in printed if r["cells"]), key=lambda r: (r["file_name"], r["page"], r["row_no"])):
        head = heads.setdefault(r["file_name"], r["cells"])
        table = next(t for t, (prefix, _) in PAGE_FEEDS.items() if r["file_name"].startswith(prefix))
        if r["cells"] != head:
            yield table, r["file_name"][-12:-4], {PAGE_FEEDS[table][1][h]: v for h, v in zip(head, r["cells"])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_by_day(spark, data_root, tmp_path, folder):
    base, want = f"{data_root}/{folder}", defaultdict(lambda: [0, 0])
    for table, day, row in _records(spark, base):
        for name, value in row.items():
            count = want[table, name, dt.datetime.strptime(day, "%Y%m%d").date()]
            count[0] += 1
            count[1] += _is_bad(name, value, table)
    got = {tuple(r)[:3]: r for r in ingest.monitor_delivery_quality(spark, base, str(tmp_path / "out")).collect()}
    assert {k: [r["n_records"], r["n_bad"]] for k, r in got.items()} == dict(want)
    before = defaultdict(lambda: [0, 0])
    for key in sorted(want):
        n, bad = want[key]
        seen = before[key[:2]]
        p = seen[1] / seen[0] if seen[0] else None
        assert got[key]["prior_share"] == (p if p is None else pytest.approx(p))
        assert got[key]["alarm"] == (p is not None and bad - n * p > 3 * math.sqrt(n * p * (1 - p)))
        seen[0], seen[1] = seen[0] + n, seen[1] + bad
    alarms = spark.read.parquet(str(tmp_path / "out/alarms"))
    assert alarms.count() == sum(r["alarm"] for r in got.values())
