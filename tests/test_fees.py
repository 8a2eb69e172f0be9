"""Base fees and gas price quantiles."""

import bisect
import datetime as dt
import math
import random

import pytest

from ledgerlens.operators.asof import latest_before
from ledgerlens.plans import fees
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_base_fee_matches_sql(spark, which):
    assert_same(fees.run_base_fee_as_of(spark, data_dir(which)), data_dir(which), fees.BASE_FEE_AS_OF_SQL)


def test_latest_before_across_periods(spark):
    draw = random.Random(5)
    events = [(draw.randint(-50, 900), draw.randint(0, 3), n) for n in range(60)] + [(None, 1, 1)]
    moments = [draw.randint(-60, 1200) for _ in range(200)] + [None]
    got = latest_before(
        spark.createDataFrame([(t,) for t in moments], "t long"), spark.createDataFrame(events, "t long, rank long, n long"), "t", period=40
    )
    want = {t: max((e for e in events if e[0] is not None and e[0] < t), default=None) for t in moments if t is not None}
    assert {r.t: r.latest and tuple(r.latest) for r in got.collect()} == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantiles_of_spans(spark, which):
    """Every quantile is a price of its span, within 1% of the exact rank."""
    sql = f"SELECT CAST(make_timestamp(block_timestamp * 1000000) AS DATE), CAST({fees.sql_amount('gas_price')} AS DOUBLE) FROM transactions"
    prices = sorted(r for r in duck(data_dir(which)).execute(sql).fetchall() if None not in r)
    days = [day for day, _ in prices]
    got = fees.run_gas_price_quantile_rollup(spark, data_dir(which)).collect()
    assert len(got) == len({(r.day, r.days) for r in got}) == 4 * len(set(days))
    for r in got[:: 7]:
        first = bisect.bisect_left(days, r.day - dt.timedelta(days=r.days - 1))
        span = sorted(price for _, price in prices[first : bisect.bisect_right(days, r.day)])
        assert r.n_transactions == len(span)
        for name, q in fees.QUANTILES.items():
            rank, slack = math.ceil(q * len(span)), max(1, len(span) / 100)
            low, high = bisect.bisect_left(span, r[name]) + 1, bisect.bisect_right(span, r[name])
            assert low <= high and low - slack <= rank <= high + slack
