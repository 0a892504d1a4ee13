"""Exact reference values (DuckDB dialect) that the estimates are checked against."""

EXACT_DISTINCT_CLIENTS_PER_BANK_SQL = """
select b.id as bank_id, count(distinct a.client_id) as clients
from banks b left join accounts a on a.bank_id = b.id
group by b.id
"""

EXACT_TRANSFER_COUNTS_SQL = """
select account_id, count(distinct seq) as requests
from transfer_requests where account_id is not null and seq is not null
group by account_id
"""

BANK_BALANCES_SQL = """
select bank_id, balance from accounts where balance is not null
"""
