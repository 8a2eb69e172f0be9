"""Jobs, stored result files and chart tables."""

import json
import os

import pytest
from pyspark.sql import functions as F
from ledgerlens.sources import tables


def _body(folder, name):
    with open(os.path.join(folder, f"{name}.txt")) as fh:
        return json.loads(fh.read())


def test_month_labels_round_trip(spark):
    from ledgerlens.functions import month_label, parse_month_label

    df = spark.createDataFrame([("1969-03-01",), ("2068-12-01",), ("2015-08-01",)], "m string").select(
        F.col("m").cast("date").alias("m")
    )
    got = df.select(parse_month_label(month_label("m")).cast("string").alias("x")).collect()
    assert [r.x for r in got] == ["1969-03-01", "2068-12-01", "2015-08-01"]
