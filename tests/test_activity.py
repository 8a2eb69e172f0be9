import pytest

from ledgerlens.plans import activity as A
from tests.conftest import assert_same

CASES = [
    (A.run_monthly_transaction_count, A.MONTHLY_TRANSACTION_COUNT_SQL),
    (A.run_monthly_average_value, A.MONTHLY_AVERAGE_VALUE_SQL),
    (A.run_monthly_average_gas_price, A.MONTHLY_AVERAGE_GAS_PRICE_SQL),
    (A.run_monthly_fee_totals, A.MONTHLY_FEE_TOTALS_SQL),
    (A.run_daily_transaction_stats, A.DAILY_TRANSACTION_STATS_SQL),
    (A.run_rolling_30_day_value, A.ROLLING_30_DAY_VALUE_SQL),
    (A.run_month_over_month_growth, A.MONTH_OVER_MONTH_GROWTH_SQL),
    (A.run_value_digit_bands, A.VALUE_DIGIT_BANDS_SQL),
    (A.run_whale_transfers, A.WHALE_TRANSFERS_SQL),
    (A.run_fee_market_adoption, A.FEE_MARKET_ADOPTION_SQL),
    (A.run_monthly_gas_price_trend, A.MONTHLY_GAS_PRICE_TREND_SQL),
    (A.run_validation_summary, A.VALIDATION_SUMMARY_SQL),
    (A.run_gas_price_forecast, A.GAS_PRICE_FORECAST_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, run, sql, which):
    from tests.conftest import data_dir

    root = data_dir(which)
    assert_same(run(spark, root), root, sql)


def test_amount_rules(spark):
    from pyspark.sql import functions as F

    from ledgerlens.functions import amount, float_amount, is_amount

    # Made-up amount texts, valid and junk.
    texts = [" 46128182728980004 ", "+5", "-007", "0", "1.5", "1e3", "NaN", "Infinity", "1_000", "0x5208",
             "20 gwei", "", None, "9" * 38, "9" * 39, "\t3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", amount("t").alias("a"), is_amount("t").alias("ok"), float_amount("t").alias("f")).collect()
    by = {r.t: r for r in got}
    assert int(by[" 46128182728980004 "].a) == 46128182728980004
    assert int(by["+5"].a) == 5 and int(by["-007"].a) == -7 and int(by["0"].a) == 0
    assert int(by["9" * 38].a) == int("9" * 38)
    for bad in ["1.5", "1e3", "NaN", "Infinity", "1_000", "0x5208", "20 gwei", "", None, "9" * 39, "\t3"]:
        assert by[bad].a is None and by[bad].ok is False
    assert by["1.5"].f == 1.5 and by["1e3"].f == 1000.0
    assert by["NaN"].f is None and by["Infinity"].f is None and by["1_000"].f is None


def test_months_ignore_session_time_zone(spark):
    from ledgerlens.functions import utc_month

    df = spark.createDataFrame([(1451606399,), (1451606400,)], "s long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [str(r.m) for r in df.select(utc_month("s").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2015-12-01", "2016-01-01"]


def test_gas_price_forecast_matches_numpy_fit(spark):
    import math

    import numpy as np

    from tests.conftest import data_dir, sql_rows

    root = data_dir("sf0.01")
    means = sorted(sql_rows(root, A.MONTHLY_AVERAGE_GAS_PRICE_SQL))
    pts = [(m, v) for m, v in means if v > 0]
    x = np.array([(m.year - 2015) * 12 + m.month - 8 for m, _ in pts], dtype=float)
    y = np.log([v for _, v in pts])
    slope, intercept = np.polyfit(x, y, 1)
    want = math.exp(intercept + slope * (x[-1] + 1))
    got = A.run_gas_price_forecast(spark, root).first()
    assert got.n_months == len(pts)
    assert abs(got.forecast_avg_gas_price - want) <= 1e-6 * want
    last = pts[-1][0]
    assert (got.forecast_month.year * 12 + got.forecast_month.month) == last.year * 12 + last.month + 1


def test_sample_is_a_bernoulli_subset(spark):
    import math

    from pyspark.sql import functions as F

    from ledgerlens.functions import utc_month
    from ledgerlens.sources import tables
    from tests.conftest import data_dir

    root = data_dir("sf0.1")
    tx = tables.transactions(spark, root)
    sample = A.sampled_transactions(tx)
    n = tx.count()
    k = sample.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(tx).count() == 0
    assert sorted(map(tuple, A.sampled_transactions(tx).collect())) == sorted(map(tuple, sample.collect()))
    per_month = tx.groupBy(utc_month("block_timestamp").alias("m")).count().join(
        sample.groupBy(utc_month("block_timestamp").alias("m")).agg(F.count(F.lit(1)).alias("s")), "m", "left"
    )
    for r in per_month.collect():
        s = r.s or 0
        assert abs(s - 0.01 * r["count"]) <= 5 * math.sqrt(0.0099 * r["count"]) + 1


def test_amount_rule_matches_python_on_random_text(spark):
    import random
    import re

    from ledgerlens.functions import amount

    rnd = random.Random(11)
    alphabet = ["0", "1", "9", "5", " ", "+", "-", ".", "e", "E", "_", "x", "a", "\t", "N"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    texts += ["1" * n for n in (1, 18, 19, 37, 38, 39, 40)] + [" " * 3 + "7" + " " * 2, "-0", "+0"]

    def rule(t):
        s = t.strip(" ")
        return int(s) if re.fullmatch(r"[+-]?[0-9]{1,38}", s) else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (int(r.a) if r.a is not None else None) for r in df.select("i", amount("t").alias("a")).collect()}
    assert all(got[i] == rule(t) for i, t in enumerate(texts))
