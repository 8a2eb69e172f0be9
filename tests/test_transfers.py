"""Statements, returned transfers, fee burn, code families and scam campaigns
against independent SQL over the same tables."""

import pytest

from ledgerlens.plans import contracts, miners, scams, transfers
from tests.conftest import assert_same, data_dir

QUERIES = {
    "statements": (transfers.run_monthly_address_statements, transfers.MONTHLY_ADDRESS_STATEMENTS_SQL),
    "returned": (transfers.run_returned_transfers, transfers.RETURNED_TRANSFERS_SQL),
    "fee burn": (miners.run_daily_fee_burn, miners.DAILY_FEE_BURN_SQL),
    "code families": (contracts.run_contract_code_families, contracts.CONTRACT_CODE_FAMILIES_SQL),
    "float values": (contracts.run_top_contracts_by_float_value, contracts.TOP_CONTRACTS_BY_FLOAT_VALUE_SQL),
    "campaigns": (scams.run_scam_campaigns, scams.SCAM_CAMPAIGNS_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, name, which):
    run, sql = QUERIES[name]
    assert_same(run(spark, data_dir(which)), data_dir(which), sql)


def test_first_return_of_each_transfer(spark):
    """Same-block order, equal times in other blocks, the day's border and its limit."""
    rows = [
        ("t1", "b1", "a", "b", 100, 1),  # returned in its own block by t2
        ("t2", "b1", "b", "a", 100, 2),  # returned by t4, not by t3 of the same second
        ("t3", "b2", "a", "b", 100, 9),
        ("t4", "b3", "a", "b", 86_500, 0),  # exactly a day after t2
        ("t5", "b4", "b", "a", 172_901, 0),  # a second too late for t4
        ("t5", "b4", "b", "a", 172_901, 0),
    ]
    tx = spark.createDataFrame(
        [(*r, "7") for r in rows],
        "hash string, block_hash string, from_address string, to_address string, block_timestamp long, transaction_index long, value string",
    )
    found = {(r.hash, r.return_hash, r.seconds) for r in transfers.returned_transfers(tx).collect()}
    assert found == {("t1", "t2", 0), ("t2", "t4", 86_400)}
