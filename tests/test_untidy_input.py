"""Input that real deliveries hold now and then: stray quotes, odd white space, missing columns, returning content."""

import csv
import io
from datetime import datetime

from pyspark.sql import functions as F

from kontor.functions.amounts import parse_amount_de
from kontor.functions.codes import normalize_status
from kontor.functions.text import fold_text
from kontor.operators.ranking import global_rank, hash_rank
from kontor.plans import ingest
from kontor.session import work_dir
from kontor.sources import deliveries as dl
from kontor.sources.delimited import read_delimited

# Made-up files; the quotes are wrong on purpose.
UNTIDY = ['a;b;c\n1;Ring 5" hinten;x\n2;"x;""y""\nz";"q"r\n3;;"\n', 'a;b;c\r\n1;a"b"c;"d"\r\n\r\n"";5";6\r\n', 'a;b;c\n"1;2";;\n;;']


def test_stray_quotes_match_the_csv_module(spark):
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(UNTIDY)], "object_key string, content string")
    got = read_delimited(files, ["a", "b", "c"], null_tokens=["<none>"], keep=["object_key"]).orderBy("object_key", "record_no")
    want = [row for text in UNTIDY for row in list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))[1:] if row]
    assert [[r["a"], r["b"], r["c"]] for r in got.collect()] == want


def test_returning_content_lands_again(spark):
    landing = work_dir(spark, "returning")
    key, seen = "source_a/m1/kunden_export_20260105.csv", []
    for day, text in enumerate(["A", "B", "A", "A"], 1):
        run = spark.createDataFrame([(key, datetime(2026, 1, day), text)], "object_key string, delivered_at timestamp, content string")
        dl.land_raw_files(spark, run, landing)
        seen.append(dl.landed_contents(spark, landing).first()["content"])
    assert seen == ["A", "B", "A", "A"]
    assert spark.read.parquet(landing).count() == 3


def test_file_without_its_date_column_is_rejected(spark, tmp_path):
    rows = [("source_a/m1/kunden_export_20260105.csv", datetime(2026, 1, 5), "kundennr;nachname\nA-1;Jäger\n")]
    spark.createDataFrame(rows, "object_key string, delivered_at timestamp, content string").write.parquet(
        str(tmp_path / "deliveries.parquet"))
    assert [r["status"] for r in ingest.validate_deliveries(spark, str(tmp_path)).collect()] == ["rejected"]


def test_positions_are_dense_on_many_partitions(spark):
    n = 400_000
    df = spark.range(n, numPartitions=7).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = global_rank(df, [F.col("k")]).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(ranks) == (n, 0, n - 1)


def test_rows_without_a_hash_are_ranked_first(spark):
    df = spark.createDataFrame([(None, "x"), (5, "y"), (2**31, "z")], "h long, k string")
    assert {r["k"]: r["rank"] for r in hash_rank(df, "h", ["k"]).collect()} == {"x": 0, "y": 1, "z": 2}


def test_white_space_and_diacritics(spark):
    names = ["Nguyễn", "İbrahim", "Jäger", "Jäger", "von  der\tAu\n"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(fold_text(F.col("n"))).collect()] == ["nguyen", "ibrahim", "jaeger", "jaeger", "von der au"]
    one = spark.createDataFrame([("\t1.234,50 ", "\naktiv ")], "a string, s string")
    row = one.select(parse_amount_de(F.col("a")), normalize_status(F.col("s"))).first()
    assert (str(row[0]), row[1]) == ("1234.50", "active")
