"""Relational operators on small built tables, with odd rows (nulls, repeats).

All keys, labels and lines here are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import parse_number
from ledgerlens.operators import relational as R
from ledgerlens.operators.aggregates import first_row_by, share_within, top_k


def test_aggregates_and_membership(spark):
    facts = spark.createDataFrame(
        [("a", 10), ("a", 20), ("b", 5), ("c", 1), (None, 7), ("a", None)], "k string, v long"
    )
    dim = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert sorted(map(tuple, R.count_by(facts, ["k"]).collect()), key=str) == sorted(
        [("a", 3), ("b", 1), ("c", 1), (None, 1)], key=str)
    sums = {r.k: r.total for r in R.sum_exact_by(facts, ["k"], "v").collect()}
    assert sums["a"] == Decimal(30)
    means = {r.k: r.mean for r in R.mean_by(facts.where("v is not null"), ["k"], "v").collect()}
    assert means["a"] == 15.0
    members = sorted(r.k for r in R.filter_members(facts, dim, "k", "k").collect())
    assert members == ["a", "a", "a", "b"]
    weighted = R.join_with_repeats(facts.where("v is not null"), dim, "k", "k")
    total = weighted.agg(F.sum(F.col("v") * F.col("_multiplicity"))).first()[0]
    assert total == 2 * 30 + 5


def test_labels_pivot_and_ordering(spark):
    facts = spark.createDataFrame([("x", 1), ("y", 2), ("x", 3)], "k string, v long")
    labels = spark.createDataFrame([("x", "L1"), ("x", "L2"), ("z", "L3")], "key string, label string")
    tagged = R.attach_labels(facts, labels, "k", "key")
    assert tagged.count() == 4
    wide = R.pivot_by(tagged, "k", "label", "v", ["L1", "L2", "L3"]).collect()
    assert [(r.k, r.L1, r.L2, r.L3) for r in wide] == [("x", 4, 4, None)]
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 9)], "k string, v long")
    assert [r.k for r in R.sort_descending(df, "v", ["k"]).collect()] == ["c", "a", "b"]
    assert [r.k for r in top_k(df, 2, [F.desc("v"), F.asc("k")]).collect()] == ["c", "a"]
    assert [r.k for r in R.limit_rows(df, 1, [F.asc("k")]).collect()] == ["a"]


def test_first_row_and_share(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", 1, "w"), ("b", 2, "z")], "k string, t long, p string")
    first = {r.k: (r.t, r.p) for r in first_row_by(df, ["k"], ["t"], ["p"]).collect()}
    assert first == {"a": (1, "w"), "b": (2, "z")}
    listed = spark.createDataFrame([("b",), ("b",), (None,)], "name string")
    assert [tuple(r) for r in first_row_by(df, ["k"], ["t"], ["p"], listed).collect()] == [("b", 2, "z")]
    s = share_within(df.groupBy("k").count(), "count", []).collect()
    assert abs(sum(r.share for r in s) - 1.0) < 1e-12


def test_catalogue_operators(spark):
    lines = spark.createDataFrame([("a,1,x",), ("b,2",), ("c,3,y",)], "line string").withColumn(
        "f", F.split("line", ",", -1)
    )
    kept = R.filter_field_count(lines, "f", 3)
    assert kept.count() == 2
    named = R.project_fields(kept, "f", {"k": 0, "n": 1})
    assert sorted(map(tuple, named.collect())) == [("a", "1"), ("c", "3")]
    nums = named.withColumn("v", parse_number("n"))
    assert R.filter_numeric(nums, ["v"]).count() == 2
    assert R.distinct_keys(spark.createDataFrame([("a",), ("a",), ("b",)], "k string"), ["k"]).count() == 2
    sums = R.sum_double_by(nums, ["k"], "n")
    joined = R.join_aggregates(sums, R.count_by(nums, ["k"]), "k").collect()
    assert sorted((r.k, r.total, r.n) for r in joined) == [("a", 1.0, 1), ("c", 3.0, 1)]
    months = spark.createDataFrame([("2016-01-01",), ("2015-12-01",)], "m string").select(F.col("m").cast("date").alias("month"))
    assert [str(r.month) for r in R.sort_by_month(months).collect()] == ["2015-12-01", "2016-01-01"]


def test_object_store_settings():
    from ledgerlens.session import object_store_conf

    conf = object_store_conf("http://store:9000", path_style=True, ssl=False)
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert not any("key" in k for k in conf)
