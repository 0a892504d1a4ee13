"""ledgerline: retail-banking analytics and balance-changing jobs on Spark.

The package works on eight entity tables (social states, cities, banks,
clients, accounts, cards, branches and the city/branch bridge) and three
request feeds (credits, account-to-card transfers, balance adjustments).
Every operation is a DataFrame transformation: reports and integrity checks
return DataFrames, balance-changing jobs return new table snapshots plus a
status per request, and writers never overwrite a location they read.
"""

from ledgerline.schema import MONEY, TABLES, FEEDS
from ledgerline.sources.tables import Bank, read_bank, read_table, read_feed

__all__ = ["MONEY", "TABLES", "FEEDS", "Bank", "read_bank", "read_table", "read_feed"]
