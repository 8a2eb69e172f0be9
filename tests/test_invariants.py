"""Properties that hold whatever the layout of the input."""

from pyspark.sql import functions as F

from ledgerlens.functions import is_amount
from ledgerlens.plans import activity, contracts, scams
from ledgerlens.sources import tables
from tests.conftest import data_dir, spark_rows


def _inputs(spark):
    root = data_dir("sf0.01")
    return tables.transactions(spark, root), tables.contracts(spark, root), tables.scams(spark, root)


def test_partitioning_and_row_order_do_not_matter(spark):
    tx, c, s = _inputs(spark)
    shuffled = tx.repartition(13, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    for q in (
        lambda t: activity.monthly_count_and_mean(t),
        lambda t: contracts.top_contracts_gas(t, c),
        lambda t: contracts.first_transaction_per_contract(t, c),
        lambda t: scams.monthly_scam_value(t, s),
    ):
        assert spark_rows(q(shuffled)) == spark_rows(q(tx))


def test_repeating_contracts_changes_only_the_weighted_mean(spark):
    tx, c, _ = _inputs(spark)
    doubled = c.unionByName(c)
    for q in (contracts.top_contracts_by_value, contracts.top_contracts_first_transaction, contracts.top_contracts_gas):
        assert spark_rows(q(tx, doubled)) == spark_rows(q(tx, c))
    assert spark_rows(contracts.monthly_contract_gas(tx, doubled, True)) == spark_rows(
        contracts.monthly_contract_gas(tx, c, True)
    )


def test_monthly_counts_add_up_to_valid_rows(spark):
    tx, _, _ = _inputs(spark)
    valid = tx.where(is_amount("value") & F.col("block_timestamp").isNotNull()).count()
    total = activity.monthly_transaction_count(tx).agg(F.sum("n_transactions")).first()[0]
    assert total == valid


def test_scam_matrix_cells_sum_to_monthly_total(spark):
    tx, _, s = _inputs(spark)
    monthly = scams.monthly_scam_value(tx, s)
    matrix = scams.scam_category_matrix(monthly)
    cells = [c for c in matrix.columns if c != "month"]
    cell_total = matrix.select(sum(F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in cells).alias("t")).agg(F.sum("t")).first()[0]
    assert cell_total == monthly.agg(F.sum("total_value")).first()[0]


def test_shares_sum_to_one(spark):
    tx, _, s = _inputs(spark)
    shares = scams.scam_category_share_monthly(tx, s).groupBy("month").agg(F.sum("share").alias("t")).collect()
    assert all(abs(r.t - 1.0) < 1e-9 for r in shares if r.t is not None)
    fee = activity.fee_market_adoption(tx).groupBy("month").agg(F.sum("share").alias("t")).collect()
    assert all(abs(r.t - 1.0) < 1e-9 for r in fee)


def test_normalised_income_ignores_case_and_padding_in_scam_list(spark):
    tx, _, s = _inputs(spark)
    shouted = s.select(
        "id", "name", "url", "coin",
        F.concat(F.lit("  "), F.upper("category"), F.lit(" ")).alias("category"),
        "subcategory",
        F.concat(F.upper("address"), F.lit("\t")).alias("address"),
        "status",
    )
    assert spark_rows(scams.normalised_scam_category_income(tx, shouted)) == spark_rows(
        scams.normalised_scam_category_income(tx, s)
    )


def test_new_senders_add_up_to_distinct_senders(spark):
    from ledgerlens.plans import senders

    tx, _, _ = _inputs(spark)
    total = senders.new_senders_per_month(tx).agg(F.sum("n_new_senders")).first()[0]
    assert total == tx.where(F.col("block_timestamp").isNotNull()).select("from_address").distinct().count()
