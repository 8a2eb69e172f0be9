"""Forwarded scam money: order of arrival, restarts and exact sums."""

import random

import pytest
from ledgerlens.streaming import forwards
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_tables(spark, which):
    assert_same(forwards.run_stream_forwarded_scam_funds(spark, data_dir(which)), data_dir(which), forwards.FORWARDED_SCAM_FUNDS_SQL)
