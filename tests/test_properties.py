"""Laws: round trips, exact sizes and independence from partitioning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.functions import amounts, text
from kontor.operators import noise, sampling


@settings(max_examples=1, deadline=None)
@given(st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False), min_size=20, max_size=60))
def test_amount_round_trip(spark, xs):
    df = spark.createDataFrame([(float(x), str(x)) for x in xs], "x double, s string")
    rows = df.select(F.col("s").cast("decimal(18,2)").alias("want"),
                     amounts.parse_amount_de(amounts.format_amount_de(F.col("s").cast("decimal(18,2)"))).alias("got")).collect()
    assert all(r.want == r.got for r in rows)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=20, max_size=60))
def test_mojibake_round_trip(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "s string")
    rows = df.select("s", text.repair_mojibake(text.to_mojibake(F.col("s"))).alias("back")).collect()
    assert all(r.s == r.back for r in rows)


def test_noise_is_independent_of_partitioning(spark, sf):
    people = read_table(spark, sf, "persons").select("master_id", "nachname")
    a = noise.inject_typos(people, "master_id", "nachname", 0.08).collect()
    b = noise.inject_typos(people.repartition(7), "master_id", "nachname", 0.08).collect()
    assert sorted(a) == sorted(b)
    changed = sum(r.changed for r in a)
    assert 0.05 * len(a) < changed < 0.10 * len(a)


def test_exact_sizes(spark, sf):
    people = read_table(spark, sf, "persons")
    n = people.count()
    split = sampling.split_with_overlap(people, "master_id")
    counts = {r.source: r["count"] for r in split.groupBy("source").count().collect()}
    assert counts == {"source_a": n * 2500 // 4500, "source_b": n * 1800 // 4500, "source_c": n * 700 // 4500}
    b = read_table(spark, sf, "raw_customers_b")
    dup = sampling.inject_duplicates(b, "customer_id", 0.02)
    assert dup.count() == b.count() and dup.filter("replaced").count() == int(b.count() * 0.02)
    ids = sampling.assign_source_ids(b.repartition(5), "customer_id", "B").select("new_id").collect()
    assert sorted(r.new_id for r in ids) == [f"B-{i:05d}" for i in range(b.count())]
    keys = sampling.resample_keys(b.select("customer_id"), "customer_id", 12345)
    assert sorted(r.seq for r in keys.select("seq").collect()) == list(range(12345))


def test_split_fails_on_too_small_pool(spark):
    with pytest.raises(ValueError):
        sampling.overlap_slices(3, {"a": 2500, "b": 1800, "c": 700}, {"ab": 4000, "ac": 0, "bc": 0})


def test_matching_benchmark_is_labelled_and_exact(spark, data_root):
    import os
    from kontor.operators.benchmark import make_matching_benchmark
    people = read_table(spark, os.path.join(data_root, "sf0.001"), "persons")
    n = people.count()
    exported, truth = make_matching_benchmark(people)
    t = truth.collect()
    by_source = {}
    for r in t:
        by_source.setdefault(r.source, []).append(r.customer_id)
    assert {s: len(v) for s, v in by_source.items()} == {
        "source_a": n * 2500 // 4500, "source_b": n * 1800 // 4500, "source_c": n * 700 // 4500}
    for source, ids in by_source.items():
        assert len(set(ids)) == len(ids)
        exp_ids = [r[0] for r in exported[source].collect()]
        assert sorted(exp_ids) == sorted(ids)
    masters = {r.master_id for r in people.select("master_id").collect()}
    assert {r.master_id for r in t} <= masters
