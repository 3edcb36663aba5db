"""New customers, histories and corrections, compared with plain Python over made-up rows and with laws on stored tables."""

import datetime as dt
import random
from collections import defaultdict
from kontor.operators.consolidation import source_corrections
from kontor.operators.history import state_history
from kontor.operators.linking import link_records
from kontor.plans import ingest

KEYS = ("source string, customer_id string, first_key string, last_key string, street_key string, postal_code string, "
        "city_key string, date_of_birth date")


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _linked(a, b):
    same = all(a[k] is not None and a[k] == b[k] for k in (2, 5, 7))
    return same and a[3] is not None and b[3] is not None and _distance(a[3], b[3]) <= 2


def test_new_records_join_known_people_or_form_new_ones(spark):
    rng = random.Random(11)
    names = ["meier", "meyer", "maier", "mayr", "holz", "holzer", "holzerin", "abcdefgh", "cdefgh", "ab", "", None]

    def record(source, i):
        return (source, f"{i:03}", rng.choice(["ada", "bo", None]), rng.choice(names), "x", rng.choice(["1", "2", None]), "y",
                rng.choice([dt.date(1990, 1, 1), dt.date(1990, 1, 2), None]))

    known = [(*record("source_a", i), f"source_a:{i // 2 * 2:03}") for i in range(40)]
    known += [(*known[0][:3], "holzer", *known[0][4:])]  # a second spelling of the same record
    new = [record(s, i) for s in ("source_a", "source_b") for i in range(100, 160)]
    group = {r[:2]: r[:2] for r in new}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in new:
        for b in new:
            if _linked(a, b):
                one, other = sorted((top(a[:2]), top(b[:2])))
                group[other] = one
    near = defaultdict(set)
    for a in new:
        near[top(a[:2])] |= {k[8] for k in known if _linked(a, k)}
    expected = {r[:2]: (min(near[top(r[:2])], default=":".join(top(r[:2]))), len(near[top(r[:2])])) for r in new}

    got = link_records(spark.createDataFrame(new, KEYS), spark.createDataFrame(known, KEYS + ", entity_id string"))
    assert {(r["source"], r["customer_id"]): (r["entity_id"], r["n_existing"]) for r in got.collect()} == expected
    assert {n > 0 for _, n in expected.values()} == {True, False}


def _history(base, updates):
    out = []
    for key in {r[0] for r in base} | {u[2] for u in updates}:
        states = [(None, max(r for r in base if r[0] == key))] if any(r[0] == key for r in base) else []
        for day in sorted({u[0] for u in updates if u[2] == key}):
            states.append((day, max(u for u in updates if u[2] == key and u[0] == day)[2:]))
        kept = [s for i, s in enumerate(states) if i == 0 or s[1] != states[i - 1][1]]
        out += [(key, day, kept[i + 1][0] if i + 1 < len(kept) else None, i + 1 == len(kept), *row[1:]) for i, (day, row) in enumerate(kept)]
    return out


def test_histories_follow_the_days_and_not_the_arrival(spark):
    rng = random.Random(2)
    base = [(f"k{rng.randrange(12)}", rng.choice("xy"), "p") for _ in range(14)]
    updates = [(dt.date(2026, 1, rng.randrange(1, 9)), i, f"k{rng.randrange(16)}", rng.choice("xyz"), rng.choice("pq")) for i in range(90)]
    got = state_history(spark.createDataFrame(base, "k string, a string, b string"),
                        spark.createDataFrame(updates, "day date, pos int, k string, a string, b string"), "k", ["k", "a", "b"], ["pos"])
    order = lambda r: (r[0], r[1] or dt.date.min)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(_history(base, updates), key=order)


def test_a_null_is_a_value_of_its_own_in_histories(spark):
    updates = [(dt.date(2026, 1, d), 0, "k", v) for d, v in ((1, None), (2, None), (3, "x"), (4, None))]
    got = state_history(spark.createDataFrame([("k", None)], "k string, a string"),
                        spark.createDataFrame(updates, "day date, pos int, k string, a string"), "k", ["k", "a"], ["pos"])
    assert [(r["a"], r["valid_from"]) for r in got.orderBy("valid_from").collect()] == [
        (None, None), ("x", dt.date(2026, 1, 3)), (None, dt.date(2026, 1, 4))]


def test_customer_history_ends_with_the_merged_state_and_has_no_gaps(spark, sf):
    history = ingest.customer_history_a(spark, sf)
    merged = ingest.merge_customer_deliveries_a(spark, sf)
    current = history.filter("is_current").select(merged.columns)
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0
    periods = defaultdict(list)
    for r in history.filter("not is_current or valid_from is not null").collect():
        periods[r["kundennr"]].append((r["valid_from"] or dt.date.min, r["valid_to"]))
    assert any(len(p) > 2 for p in periods.values())
    for p in periods.values():
        p.sort()
        assert all(a[1] == b[0] for a, b in zip(p, p[1:]))
        assert p[-1][1] is None


def test_corrections_list_each_difference_once(spark):
    day = dt.date(1990, 2, 1)
    customers = spark.createDataFrame(
        [("source_a", "1", "Ada", "Ost ", day, "Weg 1", "12345", None, None, None)] * 2
        + [("source_a", "1", "Ida", "Ost", day, "Weg 1", "12345", "Köln", None, None),
           ("source_b", "2", "Ada", "Ost", None, None, "12345", "KÃ¶ln", None, None)],
        "source string, customer_id string, first_name string, last_name string, date_of_birth date, street string, "
        "postal_code string, city string, email string, source_file string")
    entities = spark.createDataFrame([("source_a", "1", "e"), ("source_b", "2", "e")], "source string, customer_id string, entity_id string")
    golden = spark.createDataFrame([("e", "Ada", "Ost", day, "Weg 1", "12345", "Köln", "a@b.c")],
                                   "entity_id string, first_name string, last_name string, date_of_birth date, street string, "
                                   "postal_code string, city string, email string")
    got = {tuple(r) for r in source_corrections(customers, entities, golden).collect()}
    assert got == {("source_a", "1", "last_name", "Ost ", "Ost"), ("source_a", "1", "first_name", "Ida", "Ada"),
                   ("source_a", "1", "city", None, "Köln"), ("source_b", "2", "date_of_birth", None, "1990-02-01"),
                   ("source_b", "2", "city", "KÃ¶ln", "Köln"), ("source_b", "2", "email", None, "a@b.c")}
