"""Contract, miner and scam queries against their DuckDB statements."""

import pytest

from ledgerlens.plans import contracts as C
from ledgerlens.plans import miners as M
from ledgerlens.plans import scams as S
from tests.conftest import assert_same, data_dir

CASES = [
    (C.run_top_contracts_by_value, C.TOP_CONTRACTS_BY_VALUE_SQL),
    (C.run_monthly_top3_contracts, C.MONTHLY_TOP3_CONTRACTS_SQL),
    (C.run_contract_call_counts, C.CONTRACT_CALL_COUNTS_SQL),
    (C.run_monthly_contract_gas, C.MONTHLY_CONTRACT_GAS_SQL),
    (C.run_monthly_contract_gas_distinct, C.MONTHLY_CONTRACT_GAS_DISTINCT_SQL),
    (C.run_first_transaction_per_contract, C.FIRST_TRANSACTION_PER_CONTRACT_SQL),
    (C.run_top_contracts_first_transaction, C.TOP_CONTRACTS_FIRST_TRANSACTION_SQL),
    (C.run_top_contracts_gas, C.TOP_CONTRACTS_GAS_SQL),
    (C.run_erc20_monthly_activity, C.ERC20_MONTHLY_ACTIVITY_SQL),
    (C.run_contract_deployments_per_month, C.CONTRACT_DEPLOYMENTS_PER_MONTH_SQL),
    (C.run_contract_redeployments, C.CONTRACT_REDEPLOYMENTS_SQL),
    (M.run_top_miners_by_size, M.TOP_MINERS_BY_SIZE_SQL),
    (M.run_monthly_miner_share, M.MONTHLY_MINER_SHARE_SQL),
    (M.run_monthly_miner_concentration, M.MONTHLY_MINER_CONCENTRATION_SQL),
    (M.run_gas_utilisation_by_month, M.GAS_UTILISATION_BY_MONTH_SQL),
    (M.run_orphaned_block_report, M.ORPHANED_BLOCK_REPORT_SQL),
    (M.run_block_count_reconciliation, M.BLOCK_COUNT_RECONCILIATION_SQL),
    (S.run_top_scams_by_value, S.TOP_SCAMS_BY_VALUE_SQL),
    (S.run_monthly_scam_value, S.MONTHLY_SCAM_VALUE_SQL),
    (S.run_scam_category_share_monthly, S.SCAM_CATEGORY_SHARE_MONTHLY_SQL),
    (S.run_scam_income_running_total, S.SCAM_INCOME_RUNNING_TOTAL_SQL),
    (S.run_scam_first_last_seen, S.SCAM_FIRST_LAST_SEEN_SQL),
    (S.run_scam_victim_counts, S.SCAM_VICTIM_COUNTS_SQL),
    (S.run_scam_status_income, S.SCAM_STATUS_INCOME_SQL),
    (S.run_normalised_scam_category_income, S.NORMALISED_SCAM_CATEGORY_INCOME_SQL),
    (S.run_shared_scam_addresses, S.SHARED_SCAM_ADDRESSES_SQL),
    (S.run_scam_case_mismatch_report, S.SCAM_CASE_MISMATCH_REPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, run, sql, which):
    root = data_dir(which)
    assert_same(run(spark, root), root, sql)
