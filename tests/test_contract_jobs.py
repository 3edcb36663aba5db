"""Releasing contracts for analysis, and contracts for the matching benchmark."""

import hashlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from kontor.operators import release
from kontor.plans import noise


def _expected_groups(people, least):
    """The shown (year, region) of each person by the rules, worked out person by person."""
    full = Counter(people)
    shown = [p if full[p] >= least else None for p in people]
    years = Counter(p[0] for p, s in zip(people, shown) if s is None)
    shown = [s or ((p[0], None) if years[p[0]] >= least else (None, None)) for p, s in zip(people, shown)]
    covered = Counter(shown)
    return {p: s for p, s in zip(people, shown) if covered[s] >= least}


@pytest.mark.parametrize("extra", [0, 3])
def test_rare_combinations_are_coarsened(spark, extra):
    people = ([(1980, "04")] * 10 + [(1980, "01")] * 6 + [(1980, None)] * 4 + [(1990, "04")] * 3 + [(None, "04")] * 4
              + [(1970, "99")] * extra)
    df = spark.createDataFrame(people, "birth_year int, region string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in release.released_groups(df).select(
        "birth_year", "region", "shown_year", "shown_region").collect()}
    assert got == _expected_groups(people, 10)
    assert ((1990, "04") in got) == (extra == 3)


def _draw(tag, key):
    return int(hashlib.md5(f"42|{tag}|{key}".encode()).hexdigest()[:8], 16)


def test_contract_benchmark(spark, sf, tmp_path):
    got = {r["contract_id"]: r for r in noise.make_contract_benchmark(spark, sf, str(tmp_path / "out")).collect()}
    clean = spark.read.parquet(f"{sf}/raw_contracts_b.parquet").collect()
    clean.sort(key=lambda r: (_draw("deal", r["contract_id"]), r["contract_id"]))
    m = len(clean)
    assert len(got) == m
    for i, r in enumerate(clean):
        key, out = r["contract_id"], got[r["contract_id"]]
        source = "a" if i < 3000 * m // 6100 else "b" if i < 3000 * m // 6100 + 2200 * m // 6100 else "c"
        missing, day = _draw("missing", key) / 2**32, ".".join(reversed(r["start_date"].split("-")))
        letter = r["category"] and r["category"][-1]
        cents = r["amount"] is not None and Decimal(repr(r["amount"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        german = f"{cents:,}".translate(str.maketrans(",.", ".,"))
        if source == "a":
            category = letter and (f"typ {letter.lower()}" if _draw("case", key) / 2**32 < 0.10 else f"Typ {letter}")
            status = "" if missing < 0.03 else {"active": "aktiv", "cancelled": "gekuendigt"}.get(r["status"])
            want = (day, category, german, status)
        elif source == "b":
            want = (r["start_date"], None if missing < 0.04 else r["category"], str(cents), r["status"])
        else:
            status = "n/a" if missing < 0.04 else {"active": "1", "cancelled": "0"}.get(r["status"])
            want = (day, letter and f"type_{letter.lower()}", f"{german} EUR", status)
        assert out["source"] == f"source_{source}" and tuple(out)[3:] == want
    for source in "abc":
        customers = spark.read.parquet(str(tmp_path / f"out/customers_{source}"))
        held = Counter(r["customer_ref"] for r in got.values() if r["source"] == f"source_{source}")
        assert set(held) <= {r[0] for r in customers.select(customers.columns[0]).collect()}
    truth = {r["contract_id"]: r["customer_id"] for r in spark.read.parquet(str(tmp_path / "out/contract_truth")).collect()}
    assert truth == {key: r["customer_ref"] for key, r in got.items()}
