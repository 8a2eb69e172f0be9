"""ledgerlens: Spark analytics for blockchain ledger exports.

Loads and validates transaction, block, contract and scam-list tables, then
computes activity, gas, contract, miner and scam statistics as Spark
DataFrame plans, with exact decimal arithmetic for wei amounts.
"""

__version__ = "0.1.0"
