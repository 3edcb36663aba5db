"""Loading delivered files: parsing against the standard library, failures, atomic refresh and views."""

import csv
import io
import json

import pytest
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.functions.nulls import CSV_NULL_TOKENS
from kontor.plans import ingest
from kontor.sources import deliveries as dl
from kontor.sources import loaders
from kontor.sources.delimited import read_delimited


def python_csv_rows(content: str, columns):
    text = content[1:] if content.startswith("﻿") else content
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"', doublequote=True)
    lines = [r for r in reader if r]
    header, data = lines[0], lines[1:]
    out = []
    for r in data:
        m = dict(zip(header, r))
        out.append(tuple(None if m.get(c) is None or m.get(c) in CSV_NULL_TOKENS else m[c] for c in columns))
    return out


@pytest.mark.parametrize("table", ["raw_customers_a", "raw_contracts_a"])
def test_delimited_matches_csv_module(spark, odd, table):
    files = loaders.feed_files(read_table(spark, odd, "deliveries"), table)
    cols = loaders.RAW_COLUMNS[table]
    want = sorted((r for f in files.collect() for r in python_csv_rows(f.content, cols)), key=repr)
    got = sorted((tuple(r) for r in loaders.parse_feed(files, table).select(*cols).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("table", ["raw_customers_b", "raw_contracts_b"])
def test_json_envelopes_match_json_module(spark, odd, table):
    files = loaders.feed_files(read_table(spark, odd, "deliveries"), table)
    key = loaders.DELIVERED_FEEDS[table][3]
    cols = loaders.RAW_COLUMNS[table]
    want = sorted((tuple(rec.get(c) for c in cols) for f in files.collect() for rec in json.loads(f.content)[key]),
                  key=repr)
    got = sorted((tuple(r) for r in loaders.parse_feed(files, table).select(*cols).collect()), key=repr)
    assert got == want


def test_quoting_edge_cases(spark):
    # Made-up file content for the test: BOM, CRLF, quoted separator, doubled quote, line break, null tokens.
    content = '﻿a;b;c\r\n1;"x;y";"say ""hi"""\r\n2;"two\nlines";NA\r\n\r\n3;;n/a\r\n'
    files = spark.createDataFrame([("k", content)], "object_key string, content string")
    rows = read_delimited(files, ["a", "b", "c"], keep=["object_key"]).select("a", "b", "c").collect()
    assert [tuple(r) for r in rows] == [("1", "x;y", 'say "hi"'), ("2", "two\nlines", None), ("3", None, None)]


def test_unknown_header_column_fails(spark):
    files = spark.createDataFrame([("k", "a;zzz\n1;2\n")], "object_key string, content string")
    with pytest.raises(Exception):
        read_delimited(files, ["a", "b"], keep=["object_key"]).collect()


def test_missing_envelope_key_fails(spark):
    files = spark.createDataFrame([("source_b/m1/customers_20260101.json", None, '{"customer": []}')],
                                  "object_key string, delivered_at timestamp, content string")
    with pytest.raises(Exception):
        loaders.parse_feed(files, "raw_customers_b").collect()
    empty = spark.createDataFrame([("source_b/m1/customers_20260101.json", None, '{"customers": []}')],
                                  "object_key string, delivered_at timestamp, content string")
    assert loaders.parse_feed(empty, "raw_customers_b").count() == 0


def test_empty_selection_fails(spark, sf):
    with pytest.raises(FileNotFoundError):
        dl.list_landed_files(read_table(spark, sf, "deliveries"), "nothing/")


def test_landing_is_idempotent(spark, sf):
    from kontor.session import work_dir
    d = read_table(spark, sf, "deliveries")
    landing = work_dir(spark, "landing-test")
    first = sorted(dl.land_raw_files(spark, d, landing).collect())
    stored = spark.read.parquet(landing).count()
    second = sorted(dl.land_raw_files(spark, d, landing).collect())
    assert first == second and spark.read.parquet(landing).count() == stored


def test_write_round_trips(spark, sf):
    a = read_table(spark, sf, "raw_customers_a")
    back = ingest.write_delimited_export(spark, sf)
    fix = lambda r: tuple(None if v == "" else v for v in r)
    assert sorted(map(fix, a.collect()), key=repr) == sorted(map(tuple, back.collect()), key=repr)
    b = read_table(spark, sf, "raw_customers_b")
    assert sorted(map(tuple, b.collect()), key=repr) == sorted(map(tuple, ingest.write_json_export(spark, sf).collect()), key=repr)


def test_validate_deliveries_brute_force(spark, odd):
    import datetime as dt
    import re

    def ok_date(v, iso):
        try:
            if iso:
                return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and dt.date.fromisoformat(v)
            if not re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", v):
                return False
            d, m, y = map(int, v.split("."))
            return dt.date(y, m, d)
        except ValueError:
            return False

    want = {}
    for f in read_table(spark, odd, "deliveries").collect():
        name = f.object_key.rsplit("/", 1)[-1]
        table = next((t for t, (p, n, _, _) in loaders.DELIVERED_FEEDS.items()
                      if f.object_key.startswith(p) and name.startswith(n)), None)
        if table is None:
            continue
        field, cols = loaders.DATE_FIELDS[table], loaders.RAW_COLUMNS[table]
        if table.endswith("_a"):
            text = f.content[1:] if f.content.startswith("﻿") else f.content
            lines = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
            if lines[0] != cols:
                want[(f.object_key, f.delivered_at)] = ("rejected", None, None)
                continue
            vals = [dict(zip(lines[0], r)).get(field) for r in lines[1:]]
        else:
            key = loaders.DELIVERED_FEEDS[table][3]
            doc = json.loads(f.content)
            if not isinstance(doc.get(key), list):
                want[(f.object_key, f.delivered_at)] = ("rejected", None, None)
                continue
            vals = [r.get(field) for r in doc[key]]
        bad = sum(1 for v in vals if v is not None and v not in CSV_NULL_TOKENS and not ok_date(v, table.endswith("_b")))
        want[(f.object_key, f.delivered_at)] = ("ok", len(vals), bad)
    got = {(r.object_key, r.delivered_at): (r.status, r.n_records, r.n_bad_dates)
           for r in ingest.validate_deliveries(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("order", [[1, 2, 3, 4], [3, 1, 2, 4], [4, 3, 2, 1], [1, 3, 4, 2]])
def test_late_files_take_their_place(spark, order):
    from datetime import datetime

    from kontor.session import work_dir
    landing, key = work_dir(spark, "late"), "source_a/m1/kunden_export_20260105.csv"
    contents = {1: "A", 2: "B", 3: "A", 4: "A"}
    for day in order:
        run = spark.createDataFrame([(key, datetime(2026, 1, day), contents[day])], "object_key string, delivered_at timestamp, content string")
        current = dl.land_raw_files(spark, run, landing).collect()
    assert [(r["object_key"], r["landed_at"]) for r in current] == [(key, datetime(2026, 1, 3))]
    versions = dl.changed_versions(spark.read.parquet(landing).select(*dl.VERSION_COLUMNS))
    assert sorted(r["landed_at"].day for r in versions.collect()) == [1, 2, 3]
    assert dl.landed_contents(spark, landing).first()["content"] == "A"


def test_json_envelopes_are_bounded(spark, tmp_path):
    import json

    from kontor.sources.json_envelope import write_json_envelope
    rows = [(i, None if i % 3 else f'"{i}"\n') for i in range(25)]
    write_json_envelope(spark.createDataFrame(rows, "n int, text string").coalesce(2), str(tmp_path / "out"), "rows", 7)
    files = [json.loads(f.read_text()) for f in (tmp_path / "out").glob("part-*")]
    assert all(list(f) == ["rows"] and 0 < len(f["rows"]) <= 7 for f in files)
    assert sorted(((r["n"], r["text"]) for f in files for r in f["rows"]), key=repr) == sorted(rows, key=repr)


def test_column_overlap_is_exact_for_few_tokens(spark):
    from kontor.operators.schema_match import match_schemas
    left = spark.createDataFrame([("Anna Berg",), ("Otto Tal",), ("Anna Tal",)], "name string")
    right = spark.createDataFrame([("anna", "Ulm"), ("ida", "Ulm")], "first string, city string")
    got = {r["right_column"]: r["token_jaccard"] for r in match_schemas({"l": left, "r": right}, [("l", "r")]).collect()}
    assert got == {"first": 1 / 5, "city": 0.0}
