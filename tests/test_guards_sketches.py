import math
import os
from collections import defaultdict

import pytest

from ledgerline.operators import guards as G
from ledgerline.operators import guards_sql as GS
from ledgerline.operators import sketches as K
from ledgerline.operators import sketches_sql as KS
from ledgerline.schema import FEEDS
from ledgerline.schema import TABLES
from ledgerline.sources.tables import read_bank, read_feed
from tests.conftest import data_root
from tests.helpers import assert_same_rows, d, duck_rows, edge_bank, rows_of

DATASETS = [x for x in ["sf0.001", "odd"] if os.path.isdir(os.path.join(data_root(), x))]


def _adjust(spark, rows):
    return spark.createDataFrame([(s, a, c, x, None) for s, a, c, x in rows], FEEDS["balance_adjustments"])


def test_edge_guards(spark):
    bank = edge_bank(spark)
    # Accounts 1 and 2 set to 90 (each judged alone, so both pass).
    reqs = _adjust(spark, [(1, 1, None, d(-10)), (2, 2, None, d(-10))])
    assert rows_of(G.guard_account_balance(bank, reqs)) == []
    # Account 1 to 50 and account 5 to 500: account 1 now sits below its card.
    reqs = _adjust(spark, [(1, 1, None, d(-50)), (2, 5, None, d(400))])
    assert rows_of(G.guard_account_balance(bank, reqs)) == [(1, d(50), d(60))]
    # Account 3 has no cards, so any balance passes.
    assert rows_of(G.guard_account_balance(bank, _adjust(spark, [(1, 3, None, d(-101))]))) == []
    reqs = _adjust(spark, [(1, None, 3, d(1)), (2, None, 7, d(5000))])
    assert rows_of(G.guard_card_balance(bank, reqs)) == [(4, d(100), d(101))]
    change = G.bulk_adjust(bank, reqs)
    assert rows_of(change.accepted) == [(False,)]
    assert sorted(rows_of(change.changes)) == [("card", 3, d(70), d(71), False), ("card", 7, d(10), d(5010), False)]


@pytest.mark.parametrize("dataset", DATASETS)
def test_guards_match_sql(spark, dataset):
    root = os.path.join(data_root(), dataset)
    bank = read_bank(spark, root)
    reqs = read_feed(spark, root, "balance_adjustments")
    assert_same_rows(rows_of(G.guard_account_balance(bank, reqs)), duck_rows(GS.GUARD_ACCOUNT_BALANCE_SQL, root))
    assert_same_rows(rows_of(G.guard_card_balance(bank, reqs)), duck_rows(GS.GUARD_CARD_BALANCE_SQL, root))
    assert_same_rows(rows_of(G.bulk_adjust_all_or_nothing(bank, reqs)),
                     duck_rows(GS.BULK_ADJUST_ALL_OR_NOTHING_SQL, root))


@pytest.mark.parametrize("dataset", DATASETS)
def test_sketches_within_bounds(spark, dataset):
    root = os.path.join(data_root(), dataset)
    bank = read_bank(spark, root)
    exact = dict(duck_rows(KS.EXACT_DISTINCT_CLIENTS_PER_BANK_SQL, root))
    for bank_id, est in rows_of(K.approx_distinct_clients_per_bank(bank)):
        n = exact[bank_id]
        assert abs(est - n) <= max(0.05 * n, 10 if n < 200 else 0), (bank_id, est, n)
        if n == 0:
            assert est == 0

    balances = defaultdict(list)
    for bank_id, bal in duck_rows(KS.BANK_BALANCES_SQL, root):
        balances[bank_id].append(bal)
    for bank_id, p50, p90, p99 in rows_of(K.approx_balance_quantiles_per_bank(bank)):
        vals = sorted(balances[bank_id])
        n = len(vals)
        assert p50 <= p90 <= p99
        for q, v in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals and lo - 0.01 * n <= target <= hi + 0.01 * n, (bank_id, q, v)

    reqs = read_feed(spark, root, "transfer_requests")
    counts = dict(duck_rows(KS.EXACT_TRANSFER_COUNTS_SQL, root))
    total = sum(counts.values())
    top = rows_of(K.approx_top_transfer_accounts(reqs, 10))
    assert len(top) == 10
    for account_id, est in top:
        assert abs(est - counts[account_id]) <= 0.001 * total
    heavy = {a for a, c in counts.items() if c > total / 10}
    assert heavy <= {a for a, _ in top}


def test_quantiles_are_exact_balances(spark):
    large = d("123456789012345.6789")
    accounts = spark.createDataFrame([(1, 1, 1, large), (2, 1, 1, d(-5)), (3, 1, 2, None)], TABLES["accounts"])
    assert rows_of(K.approx_balance_quantiles_per_bank(edge_bank(spark).with_tables(accounts=accounts))) == [
        (1, d(-5), large, large)]
    largest = d("999999999999999.9999")
    accounts = spark.createDataFrame([(1, 1, 1, largest), (2, 1, 1, -largest)], TABLES["accounts"])
    assert rows_of(K.approx_balance_quantiles_per_bank(edge_bank(spark).with_tables(accounts=accounts))) == [
        (1, -largest, largest, largest)]
