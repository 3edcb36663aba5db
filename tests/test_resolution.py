"""Entity resolution against brute-force versions on small, odd inputs."""

import datetime as dt
import itertools

from pyspark.sql import functions as F
from kontor.operators import consolidation, evaluation, resolution
from kontor.operators.components import connected_components
from kontor.operators.pairs import block_pairs
from kontor.plans.common import keys

D1, D2 = dt.date(1980, 1, 1), dt.date(1990, 5, 5)
# Made-up key rows for the test: a hot block, NULL keys, empty names and a repeated identifier.
KEY_ROWS = (
    [("source_a", f"A-{i:03d}", "anna", f"weber{i % 3}", None, "04109", "koeln", D1) for i in range(40)]
    + [("source_b", "B-001", "anna", "weber", None, None, "koeln", D1),
       ("source_b", "B-002", "", "weber", None, "04109", "koeln", D1),
       ("source_c", "C-001", "karl", "", None, "04109", None, D1),
       ("source_c", "C-002", "karl", "heide", None, None, None, None),
       ("source_c", "C-003", "karl", "heide", None, "50667", None, D2),
       ("source_c", "C-003", "karl", "heide", None, "50667", None, D2),
       ("source_a", "A-900", "karl", "hoede", None, "99999", None, D2)])
KEY_SCHEMA = ("source string, customer_id string, first_key string, last_key string, street_key string, "
              "postal_code string, city_key string, date_of_birth date")


def brute_candidates(rows):
    out = {}
    for a, b in itertools.combinations(rows, 2):
        ia, ib = (a[0], a[1]), (b[0], b[1])
        if ia == ib or a[7] is None or a[7] != b[7]:
            continue
        postal = a[5] is not None and a[5] == b[5]
        name = bool(a[2]) and a[2] == b[2] and bool(a[3]) and bool(b[3]) and a[3][0] == b[3][0]
        if postal or name:
            key = (min(ia, ib), max(ia, ib))
            p, n = out.get(key, (False, False))
            out[key] = (p or postal, n or name)
    return sorted((l[0], l[1], r[0], r[1], p, n) for (l, r), (p, n) in out.items())


def test_block_candidates_brute_force(spark):
    df = spark.createDataFrame(KEY_ROWS, KEY_SCHEMA)
    for max_block in (3, 2000):
        got = sorted(tuple(r) for r in resolution.block_candidates(df, max_block=max_block).collect())
        assert got == brute_candidates(KEY_ROWS)


def test_agreeing_candidates_are_those_of_all_candidates_that_agree(spark, monkeypatch):
    """Made-up records, some with several spellings: the greatest one is compared, while any of them can make a candidate."""
    rows = KEY_ROWS + [("source_b", "B-777", "anna", "weber", None, "04109", None, D1), ("source_b", "B-777", "zoe", "adam", None, "50667", None, D2),
                       ("source_c", "C-777", "zoe", "abel", None, "50667", None, D2), ("source_c", "C-778", "zoe", "xaver", None, "50667", None, D1)]
    records = spark.createDataFrame(rows, KEY_SCHEMA)
    compared = {}
    for r in sorted(rows, key=lambda r: [(v is not None, v) for v in r[2:]]):
        compared[r[:2]] = r
    met = []
    monkeypatch.setattr(resolution, "block_pairs", lambda *args, **more: met.append(block_pairs(*args, **more)) or met[-1])
    for max_block in (3, 2000):
        for agree in (resolution.CLUSTER_KEYS, ["first_key"]):
            at = [KEY_SCHEMA.replace(" string", "").replace(" date", "").split(", ").index(c) for c in agree]
            want = [(*l, *r, p, n) for *ids, p, n in brute_candidates(rows) for l, r in [(tuple(ids[:2]), tuple(ids[2:]))]
                    if all(compared[l][i] is not None and compared[l][i] == compared[r][i] for i in at)]
            got = resolution.block_candidates(records, max_block, agree)
            assert want and sorted(map(tuple, got.collect())) == want
    # Records of one birth date and name that live elsewhere never meet.
    elsewhere = spark.createDataFrame([("source_a", str(i), "anna", "weber", None, f"{i:05}", None, D1) for i in range(50)], KEY_SCHEMA)
    assert resolution.block_candidates(elsewhere, agree=resolution.CLUSTER_KEYS).isEmpty() and met[-1].isEmpty()


def test_block_pairs_tiles_hot_blocks_exactly(spark):
    rows = [(k, f"id{i:04d}") for k in ("hot", "cold") for i in range(300 if k == "hot" else 3)]
    df = spark.createDataFrame(rows, "k string, id string")
    got = block_pairs(df, ["k"], ["id"], max_block=17).collect()
    pairs = sorted((r.l_id, r.r_id) for r in got)
    want = sorted((a, b) for k in ("hot", "cold") for a, b in itertools.combinations(
        sorted(i for kk, i in rows if kk == k), 2))
    assert pairs == want


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    nodes = [f"n{i:03d}" for i in range(120)]
    # A long chain, a star, a cycle and isolated nodes; edges repeated and reversed.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)] + [(nodes[50], nodes[j]) for j in range(51, 70)]
    edges += [(nodes[80], nodes[81]), (nodes[81], nodes[82]), (nodes[82], nodes[80]), (nodes[81], nodes[80])]
    edges += [(b, a) for a, b in edges[:5]]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "u string, v string")).collect()
    assert {r.node: r.component for r in got} == union_find(nodes, edges)


def test_evaluate_matches_brute_force(spark):
    pred = [("s", "1", "x"), ("s", "2", "x"), ("s", "3", "x"), ("s", "4", "y"), ("s", "5", "z")]
    truth = [("s", "1", "m"), ("s", "2", "m"), ("s", "3", "n"), ("s", "4", "n"), ("s", "6", "n")]
    ids = sorted({(s, c) for s, c, _ in pred + truth})
    p, t = {(s, c): e for s, c, e in pred}, {(s, c): m for s, c, m in truth}
    pairs = list(itertools.combinations(ids, 2))
    tp = sum(1 for a, b in pairs if a in t and b in t and t[a] == t[b])
    pp = sum(1 for a, b in pairs if a in p and b in p and p[a] == p[b])
    cp = sum(1 for a, b in pairs if a in t and b in t and t[a] == t[b] and a in p and b in p and p[a] == p[b])
    r = evaluation.evaluate_matches(spark.createDataFrame(pred, "source string, customer_id string, entity_id string"),
                                    spark.createDataFrame(truth, "source string, customer_id string, master_id string")
                                    ).collect()[0]
    assert (r.true_pairs, r.predicted_pairs, r.correct_pairs) == (tp, pp, cp)
    assert abs(r.precision - cp / pp) < 1e-12 and abs(r.recall - cp / tp) < 1e-12


def test_golden_record_ties(spark):
    cust = spark.createDataFrame([
        ("source_c", "c1", "Anna", "Weber", None, " Ring 1 ", "04109", "Köln", None),
        ("source_b", "b1", "Anne", "Weber", None, None, "04109", "KÃ¶ln", "a@x.org"),
        ("source_a", "a1", "Anne", "Webber", None, "", "04109", "Koeln", None),
        ("source_a", "a1", "Anne", "Webber", None, "", "04109", "Koeln", None),
    ], "source string, customer_id string, first_name string, last_name string, date_of_birth date, "
       "street string, postal_code string, city string, email string")
    ent = spark.createDataFrame([("source_a", "a1", "E"), ("source_b", "b1", "E"), ("source_c", "c1", "E")],
                                "source string, customer_id string, entity_id string")
    g = consolidation.golden_records(cust, ent).collect()[0]
    assert (g.first_name, g.last_name, g.street, g.city, g.email, g.n_records) == (
        "Anne", "Webber", "Ring 1", "Koeln", "a@x.org", 4)
    assert g.sources == ["source_a", "source_b", "source_c"]


def test_consolidated_record_of_single_and_empty_members(spark):
    """Made-up members: one alone, two that disagree, and two without any value."""
    columns = "source string, customer_id string, first_name string, last_name string, date_of_birth date, street string, postal_code string, city string, email string"
    rows = [("source_b", "1", " Ole ", "", D1, None, "04109", "KÃ¶ln", None), ("source_b", "2", "Ida", "B", None, None, None, None, None),
            ("source_a", "3", "Ada", "B", None, None, None, "", None), ("source_c", "4", *[None] * 7), ("source_c", "5", *[None] * 7)]
    entities = spark.createDataFrame([("source_b", "1", "x"), ("source_b", "2", "y"), ("source_a", "3", "y"), ("source_c", "4", "z"),
                                      ("source_c", "5", "z")], "source string, customer_id string, entity_id string")
    golden = consolidation.golden_records(spark.createDataFrame(rows, columns), entities)
    assert sorted(map(tuple, golden.collect())) == [
        ("x", "Ole", None, D1, None, "04109", "Köln", None, 1, ["source_b"]),
        ("y", "Ada", "B", None, None, None, None, None, 2, ["source_a", "source_b"]),
        ("z", *[None] * 7, 2, ["source_c"])]
    plan = golden._jdf.queryExecution().toString().split("== Initial Plan ==")[0].split("== Final Plan ==")[1]
    assert plan.count("Exchange hashpartitioning(entity_id") <= 2  # members move once by entity, read for single and other ones
