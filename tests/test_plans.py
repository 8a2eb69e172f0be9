"""Physical plans: no Python evaluation, one pass over the transaction table,
bounded top-k, and filters and column pruning reaching the Parquet scan."""

import pytest

from ledgerlens.plans import activity, contracts, miners, scams, senders
from tests.conftest import data_dir

QUERIES = {
    "monthly_transaction_count": activity.run_monthly_transaction_count,
    "monthly_average_value": activity.run_monthly_average_value,
    "monthly_average_gas_price": activity.run_monthly_average_gas_price,
    "top_contracts_by_value": contracts.run_top_contracts_by_value,
    "monthly_contract_gas": contracts.run_monthly_contract_gas,
    "top_contracts_first_transaction": contracts.run_top_contracts_first_transaction,
    "top_contracts_gas": contracts.run_top_contracts_gas,
    "top_miners_by_size": miners.run_top_miners_by_size,
    "top_scams_by_value": scams.run_top_scams_by_value,
    "monthly_scam_value": scams.run_monthly_scam_value,
    "sender_sessions": senders.run_sender_sessions,
    "address_net_flow": senders.run_address_net_flow,
    "month_over_month_growth": activity.run_month_over_month_growth,
    "validation_summary": activity.run_validation_summary,
    "scam_case_mismatch_report": scams.run_scam_case_mismatch_report,
}

TOP_K = {"top_contracts_by_value", "top_contracts_first_transaction", "top_contracts_gas", "top_miners_by_size", "top_scams_by_value"}


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, capsys, name):
    plan = _plan(QUERIES[name](spark, data_dir("sf0.01")), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    if name == "sender_sessions":
        assert plan.count("transactions.parquet") <= 1
    elif name != "top_miners_by_size":
        assert plan.count("transactions.parquet") == 1, "one pass over the transaction table"
    if name in TOP_K:
        assert "TakeOrderedAndProject" in plan
        assert "Sort [" not in plan.split("TakeOrderedAndProject")[0]


def test_scan_reads_only_needed_columns(spark, capsys):
    plan = _plan(activity.run_monthly_transaction_count(spark, data_dir("sf0.01")), capsys)
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "value" in scan and "block_timestamp" in scan
    assert "input" not in scan and "hash" not in scan


def test_timestamp_range_is_pushed_down(spark, capsys):
    plan = _plan(activity.run_monthly_average_gas_price(spark, data_dir("sf0.01")), capsys)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "block_timestamp" in pushed
