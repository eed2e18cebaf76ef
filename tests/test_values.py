"""Values that sources write in unusual but valid ways; all made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tendermart.functions.columns import fold_accents, variant_amount
from tendermart.plans.warehouse import flat_columns


def test_json_amounts_with_exponents_are_numbers(spark):
    texts = ["1.5e7", "50548.0", "12", '"12.50"', '"1,000"', '"1e3"', "true", "null", "-3.25"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.a for r in rows.select("i", variant_amount(F.parse_json("t")).alias("a")).collect()}
    want = ["15000000", "50548", "12", "12.5", None, None, None, None, "-3.25"]
    assert [got[i] for i in range(len(texts))] == [None if w is None else Decimal(w) for w in want]


def test_accents_of_all_alphabets_fold(spark):
    names = ["Tupẽ", "Nguyễn", "Ñandú", "Ώmega", "ñ", None, "straße"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r.i: r.f for r in rows.select("i", fold_accents("n").alias("f")).collect()}
    assert [got[i] for i in range(len(names))] == ["tupe", "nguyen", "nandu", "ωmega", "n", "", "straße"]


def test_published_tables_hold_no_nested_columns(spark):
    df = spark.range(1).select("id", F.array("id").alias("a"), F.struct("id").alias("s"), F.lit("x").alias("t"))
    assert flat_columns(df).columns == ["id", "t"]
