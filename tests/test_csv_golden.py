"""Raw CSV exports read through the positional readers, checked against
results worked out by hand.

All rows below are made up for the test. They cover a header line, a value
beyond 64 bits, the last and first second of a UTC year, an empty recipient,
junk gas, lines with 14 and 16 fields, repeated contract listings, a scam
address listed by two scams and a colon inside a category.
"""

import datetime as dt

import pytest

from ledgerlens.plans import activity, contracts, miners, scams
from ledgerlens.sources import csv_exports

TRANSACTIONS = """c0,c1,c2,c3,c4,c5,to_address,value,gas,gas_price,c10,block_timestamp,c12,c13,c14
t1,,,,,,0xa,10,21000,50,,1438905600,,,
t2,,,,,,0xa,20000000000000000001,90000,70,,1451606399,,,
t3,,,,,,0xb,300,30000,20,,1451606400,,,
t4,,,,,,0xb,100,60001,40,,1452000000,,,
t5,,,,,,0xc,400,50000,10,,1452000000,,,
t6,,,,,,0xe,7,21000,30,,1452000000,,,
t7,,,,,,,0,500000,60,,1438905600,,,
t8,,,,,,0xe,5,oops,10,,1438905600,,,
t9,,,,,,0xa,1,1,1,,1438905600,,
t10,,,,,,0xa,1,1,1,"x,y",1438905600,,,
"""

CONTRACTS = "address,c1\n0xa,x\n0xb,x\n0xb,x\n0xc,x\n0xd,x\n"

BLOCKS = """c0,c1,c2,c3,c4,c5,c6,c7,c8,miner,c10,c11,size,c13,c14,c15,c16,c17,c18
b1,,,,,,,,,0xm1,,,500,,,,,,
b2,,,,,,,,,0xm1,,,700,,,,,,
b3,,,,,,,,,0xm2,,,1500,,,,,,
b4,,,,,,,,,0xm3,,,1200,,,,,,
b5,,,,,,,,,0xm3,,,,,,,,,
b6,,,,,,,,,0xm3,,,9,,,,,
"""

SCAMS = "1,,,,Phishing,,0xb\n1,,,,Phishing,,0xe\n2,,,,Scamming,,0xb\n3,,,,Fake:ICO,,0xc\n4,,,,Scamming,,0xz\n"


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("csv")
    for name, text in (("transactions", TRANSACTIONS), ("contracts", CONTRACTS), ("blocks", BLOCKS), ("scams", SCAMS)):
        (d / f"{name}.csv").write_text(text)
    return {
        "tx": csv_exports.read_transactions_csv(spark, str(d / "transactions.csv")),
        "contracts": csv_exports.read_contracts_csv(spark, str(d / "contracts.csv")),
        "blocks": csv_exports.read_blocks_csv(spark, str(d / "blocks.csv")),
        "scams": csv_exports.read_scams_csv(spark, str(d / "scams.csv")),
    }


def m(s):
    y, mo = s.split("-")
    return dt.date(int(y), int(mo), 1)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_readers_apply_the_field_count(exports):
    assert sorted(r.hash for r in exports["tx"].collect()) == ["c0"] + sorted(f"t{i}" for i in range(1, 9))
    assert exports["contracts"].count() == 6
    assert exports["blocks"].count() == 6


def test_monthly_results(exports):
    tx = exports["tx"]
    assert rows(activity.monthly_transaction_count(tx), "month", "n_transactions") == [
        (m("2015-08"), 3), (m("2015-12"), 1), (m("2016-01"), 4)]
    avg = dict(rows(activity.monthly_average_value(tx), "month", "avg_value"))
    assert avg[m("2015-08")] == 5.0 and avg[m("2015-12")] == 2e19 and avg[m("2016-01")] == 201.75
    assert rows(activity.monthly_average_gas_price(tx), "month", "avg_gas_price") == [
        (m("2015-08"), 55.0), (m("2015-12"), 70.0), (m("2016-01"), 25.0)]
    gas = dict(rows(contracts.monthly_contract_gas(tx, exports["contracts"]), "month", "avg_gas"))
    assert gas == {m("2015-08"): 21000.0, m("2015-12"): 90000.0, m("2016-01"): 46000.4}
    distinct = dict(rows(contracts.monthly_contract_gas(tx, exports["contracts"], True), "month", "avg_gas"))
    assert round(distinct[m("2016-01")], 1) == 46667.0


def test_rankings(exports):
    tx, c = exports["tx"], exports["contracts"]
    top = [(r.address, int(r.total_value)) for r in contracts.top_contracts_by_value(tx, c).collect()]
    assert top == [("0xa", 20000000000000000011), ("0xb", 400), ("0xc", 400)]
    mine = [(r.miner, int(r.total_size)) for r in miners.top_miners_by_size(exports["blocks"]).collect()]
    assert mine == [("0xm2", 1500), ("0xm1", 1200), ("0xm3", 1200)]
    first = [(r.address, int(r.value), int(r.gas), r.month) for r in contracts.top_contracts_first_transaction(tx, c).collect()]
    assert first == [("0xc", 400, 50000, m("2016-01")), ("0xb", 300, 30000, m("2016-01")), ("0xa", 10, 21000, m("2015-08"))]
    totals = [(r.address, int(r.total_value), int(r.total_gas), r.first_month) for r in contracts.top_contracts_gas(tx, c).collect()]
    assert totals == [
        ("0xa", 20000000000000000011, 111000, m("2015-08")),
        ("0xb", 400, 90001, m("2016-01")),
        ("0xc", 400, 50000, m("2016-01")),
    ]


def test_scam_results(exports):
    tx, s = exports["tx"], exports["scams"]
    top = [(r.scam_id, r.category, int(r.total_value)) for r in scams.top_scams_by_value(tx, s).collect()]
    assert top == [("1", "Phishing", 412), ("2", "Scamming", 400), ("3", "Fake:ICO", 400)]
    monthly = rows(scams.monthly_scam_value(tx, s), "month", "category", "total_value")
    assert [(a, b, int(c)) for a, b, c in monthly] == [
        (m("2015-08"), "Phishing", 5), (m("2016-01"), "Fake:ICO", 400),
        (m("2016-01"), "Phishing", 407), (m("2016-01"), "Scamming", 400)]
    matrix = scams.scam_category_matrix(scams.monthly_scam_value(tx, s), ["Fake:ICO", "Phishing", "Scamming"])
    got = {r.month: (r["Fake:ICO"], r["Phishing"], r["Scamming"]) for r in matrix.collect()}
    assert got[m("2015-08")] == (None, 5, None)
    assert tuple(int(x) for x in got[m("2016-01")]) == (400, 407, 400)


# Made-up rows, each exercising one validity rule.
ODD_TRANSACTIONS = """t1,,,,,,0xa,1.5,21000,50,,1438905600,,,
t2,,,,,,0xa,nan,21000,50,,1438905600,,,
t3,,,,,,0xa,1_000,21000,50,,1438905600,,,
t4,,,,,,0xa,{big},21000,50,,1438905600,,,
t5,,,,,,0xa,7,21000,50,,,,,
t6,,,,,,0xa,,21000,50,,1438905600,,,
t7,,,,,,0xa,3,21000,50,,1438905600,,,
""".format(big="1" * 39)


def test_divergent_rows(spark, tmp_path):
    (tmp_path / "t.csv").write_text(ODD_TRANSACTIONS)
    (tmp_path / "c.csv").write_text("0xa\n")
    (tmp_path / "s.csv").write_text("9,,,,Phishing,,0xa\nshort,line\n")
    tx = csv_exports.read_transactions_csv(spark, str(tmp_path / "t.csv"))
    c = csv_exports.read_contracts_csv(spark, str(tmp_path / "c.csv"))
    s = csv_exports.read_scams_csv(spark, str(tmp_path / "s.csv"))
    # Only t7 has a valid value and a timestamp; t5 has a value but no time.
    assert rows(activity.monthly_transaction_count(tx), "month", "n_transactions") == [(m("2015-08"), 1)]
    # Queries that do not need a month keep t5.
    assert [int(r.total_value) for r in contracts.top_contracts_by_value(tx, c).collect()] == [10]
    assert [int(r.total_value) for r in scams.top_scams_by_value(tx, s).collect()] == [10]
    # Gas queries ignore the value: t1-t4, t6 and t7 count, t5 lacks a time.
    assert rows(activity.monthly_average_gas_price(tx), "month", "avg_gas_price") == [(m("2015-08"), 50.0)]
    gas = contracts.monthly_contract_gas(tx, c).collect()
    assert len(gas) == 1 and gas[0].avg_gas == 21000.0
    # The first-transaction ranking needs all three amounts: only t7 qualifies.
    first = contracts.top_contracts_first_transaction(tx, c).collect()
    assert [(r.address, int(r.value)) for r in first] == [("0xa", 3)]
    assert s.count() == 1


def test_double_amount_mode_counts_fractions(spark, tmp_path):
    # Made-up rows: a fractional and an exponent value the exact rule rejects.
    (tmp_path / "t.csv").write_text(
        "t1,,,,,,0xa,1.5,21000,50,,1438905600,,,\nt2,,,,,,0xa,1e3,21000,50,,1438905600,,,\nt3,,,,,,0xa,2,21000,50,,1438905600,,,\n"
    )
    (tmp_path / "c.csv").write_text("0xa\n")
    (tmp_path / "s.csv").write_text("7,,,,Phishing,,0xa\n")
    tx = csv_exports.read_transactions_csv(spark, str(tmp_path / "t.csv"))
    c = csv_exports.read_contracts_csv(spark, str(tmp_path / "c.csv"))
    s = csv_exports.read_scams_csv(spark, str(tmp_path / "s.csv"))
    assert [float(r.total_value) for r in contracts.top_contracts_by_value(tx, c).collect()] == [2.0]
    assert [r.total_value for r in contracts.top_contracts_by_value(tx, c, amounts="double").collect()] == [1003.5]
    assert [r.total_value for r in scams.top_scams_by_value(tx, s, amounts="double").collect()] == [1003.5]
    blocks = spark.createDataFrame([("m1", "1.5"), ("m1", "2"), ("m2", "oops")], "miner string, size string")
    assert [(r.miner, r.total_size) for r in miners.top_miners_by_size(blocks, amounts="double").collect()] == [("m1", 3.5)]
