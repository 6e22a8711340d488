"""The ordered scan equals a single global window, including copies and nulls."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktally.operators.ordered_scan import ordered_scan, row_numbers


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = [(rnd.randint(0, 50), i, None if rnd.random() < 0.3 else rnd.randint(-10**6, 10**6)) for i in range(3000)]
    hot = [(25, 10_000 + i, rnd.randint(0, 10)) for i in range(1500)]
    return spark.createDataFrame(data + hot, "a long, b long, v long")


REF = {"max": lambda w: F.max("v").over(w), "sum": lambda w: F.coalesce(F.sum("v").over(w), F.lit(0)),
       "last": lambda w: F.last("v", True).over(w)}


@pytest.mark.parametrize("how", ["max", "sum", "last"])
@pytest.mark.parametrize("descending", [False, True])
def test_matches_global_window(spark, rows, how, descending):
    got = ordered_scan(rows, ["a", "b"], "v", how, inclusive="inc", exclusive="exc", descending=descending, blocks=5)
    order = [F.col("a").desc(), F.col("b").desc()] if descending else ["a", "b"]
    w = Window.orderBy(*order)
    ref = (rows.withColumn("inc2", REF[how](w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("exc2", REF[how](w.rowsBetween(Window.unboundedPreceding, -1))))
    if how == "sum":
        ref = ref.withColumn("exc2", F.coalesce("exc2", F.lit(0)))
    j = got.join(ref, ["a", "b"])
    assert got.count() == rows.count()
    assert j.filter(~F.col("inc").eqNullSafe(F.col("inc2")) | ~F.col("exc").eqNullSafe(F.col("exc2"))).count() == 0


def test_copies_dropped(spark, rows):
    doubled = rows.unionByName(rows.limit(700))
    got = ordered_scan(doubled, ["a", "b"], "v", "max", inclusive="inc", blocks=4, drop_repeats=True)
    assert got.count() == rows.count()


def test_row_numbers(spark, rows):
    got = row_numbers(rows, ["a", "b"], "rn", blocks=6)
    ref = rows.withColumn("rn2", F.row_number().over(Window.orderBy("a", "b")))
    assert got.join(ref, ["a", "b"]).filter(F.col("rn") != F.col("rn2")).count() == 0


@pytest.mark.parametrize("how", ["max", "sum"])
def test_per_key_scan_splits_a_hot_key(spark, how):
    """A key holding two thirds of the rows, spread over many blocks, still scans like a partitioned window."""
    rnd = random.Random(11)
    data = [(rnd.choice(["hot"] * 6 + ["a", "b", "c"]), rnd.randint(0, 2), i,
             None if rnd.random() < 0.2 else rnd.randint(0, 1000)) for i in range(4000)]
    df = spark.createDataFrame(data, "k string, k2 int, o long, v long")
    got = ordered_scan(df, ["o"], "v", how, keys=["k", "k2"], inclusive="inc", exclusive="exc", blocks=9)
    w = Window.partitionBy("k", "k2").orderBy("o")
    ref = (df.withColumn("inc2", REF[how](w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("exc2", REF[how](w.rowsBetween(Window.unboundedPreceding, -1))))
    if how == "sum":
        ref = ref.withColumn("exc2", F.coalesce("exc2", F.lit(0)))
    bad = got.join(ref, ["k", "k2", "o"]).filter(~F.col("inc").eqNullSafe(F.col("inc2"))
                                                 | ~F.col("exc").eqNullSafe(F.col("exc2")))
    assert got.count() == df.count() and bad.count() == 0
