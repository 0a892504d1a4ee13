"""All feeds settled in order of arrival, against a loop over the same requests."""

import os
import random

import pytest

from ledgerline.operators.arrivals import SEQ_COLUMNS, Feeds, account_statements, settle_all_feeds
from ledgerline.schema import ARRIVALS, FEEDS, TABLES
from ledgerline.sources.tables import read_arrivals, read_bank, read_feed
from tests import brute
from tests.conftest import data_root
from tests.helpers import d, make_bank


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def compare(bank, feeds):
    """Settle both ways; returns the statuses, which are equal."""
    result = settle_all_feeds(bank, feeds)
    tables = {name: _dicts(df) for name, df in bank.items()}
    given = {name: _dicts(getattr(feeds, name)) for name in FEEDS}
    statuses, accounts, cards, statements = brute.all_feeds(tables, given, _dicts(feeds.arrivals))
    rows = result.statuses.collect()
    found = {(r["feed"], r["seq"]): (r["status"], r["position"]) for r in rows}
    assert len(rows) == len(found) and found == statuses
    assert {r["id"]: r["balance"] for r in result.bank.accounts.collect()} == accounts
    assert {r["id"]: r["balance"] for r in result.bank.cards.collect()} == cards
    listed = account_statements(bank, result.statuses).collect()
    assert sorted(map(tuple, listed)) == sorted(statements) and len(listed) > 0
    return found


def made_up(spark, requests):
    """Feeds from rows in order of arrival: (feed, values...); a None stands for an arrival that names nothing."""
    rows, arrivals = {name: [] for name in FEEDS}, []
    for number, request in enumerate(requests, 1):
        seqs = dict.fromkeys(SEQ_COLUMNS.values())
        if request:
            feed, *values = request
            rows[feed].append((len(rows[feed]) + 1, *values, None))
            seqs[SEQ_COLUMNS[feed]] = len(rows[feed])
        arrivals.append((number * 10, *seqs.values()))
    frames = {name: spark.createDataFrame(rows[name], FEEDS[name]) for name in FEEDS}
    return Feeds(**frames, arrivals=spark.createDataFrame(arrivals, ARRIVALS))


def test_credits_pass_once_the_last_short_account_is_mended(spark):
    """Two accounts of one state are short; only when both are mended do its credits pass."""
    bank = make_bank(
        spark, social_states=[(1, "a"), (2, "b")], bank_clients=[(1, "x", 1), (2, "y", 1), (3, "z", 2)],
        accounts=[(1, 1, 1, d(100)), (2, 2, 1, d(50)), (3, 3, 1, d(5)), (4, 1, 1, None), (5, 2, 1, d(0))],
        cards=[(1, "1", 1, d(150)), (2, "2", 2, d(61)), (3, "3", 3, d(14)), (4, "4", 4, d(9)), (5, "5", 5, None)],
    )
    credit, transfer, adjust = "credit_requests", "transfer_requests", "balance_adjustments"
    found = compare(bank, made_up(spark, [
        (credit, 1), (credit, 2), (transfer, 1, 1, d(-49)), (transfer, 1, 1, d(-50)), (credit, 1), (adjust, 2, None, d(10)),
        (adjust, None, 2, d(-20)), (credit, 1), (transfer, 2, 2, d(19)), (transfer, 2, 2, d(1)), None, (credit, 9), (credit, None),
        (transfer, 3, 3, d(1)), (transfer, 3, 3, d(1)), (transfer, 4, 4, d(99)), (adjust, 3, None, d(-1)), (credit, 2), (adjust, 3, None, d(-1)),
    ]))
    assert [found[credit, seq][0] for seq in range(1, 5)] == ["insufficient_funds", "ok", "insufficient_funds", "ok"]


def test_statements_of_busy_accounts(spark, monkeypatch):
    """Accounts with more requests than one task takes get the same balances, from blocks of running sums."""
    from ledgerline.functions import running
    from ledgerline.operators import arrivals

    monkeypatch.setattr(running, "BLOCK", 8)
    monkeypatch.setattr(arrivals, "FOLD_LIMIT", 10)
    bank = make_bank(
        spark, social_states=[(1, "a")], bank_clients=[(1, "x", 1)], accounts=[(1, 1, 1, d(500)), (2, 1, 1, d(50))],
        cards=[(1, "1", 1, d(10)), (2, "2", 1, None), (3, "3", 2, d(5)), (4, "4", 9, d(7))],
    )
    # Made-up requests, most of them on account 1.
    some = [("transfer_requests", 1, 1, d(3)), ("credit_requests", 1), ("balance_adjustments", 1, None, d(-2)), ("balance_adjustments", None, 2, d(1))]
    compare(bank, made_up(spark, some * 8 + [("transfer_requests", 2, 3, d(4)), ("balance_adjustments", None, 4, d(2))]))


@pytest.mark.parametrize("seed", range(2))
def test_random_requests(spark, seed, monkeypatch):
    """Made-up tables whose accounts are often short, with few accounts and many requests for each."""
    from ledgerline.functions import running

    monkeypatch.setattr(running, "BLOCK", 64)
    pick = random.Random(seed)
    money = lambda low, high: None if pick.random() < 0.04 else d(pick.randint(low, high))
    bank = make_bank(
        spark, social_states=[(i, str(i)) for i in range(1, 5)], bank_clients=[(i, str(i), pick.randint(1, 5)) for i in range(1, 10)],
        accounts=[(i, pick.randint(1, 10), 1, money(-20, 200)) for i in range(1, 13)],
        cards=[(i, str(i), pick.randint(1, 13), money(-30, 120)) for i in range(1, 25)],
    )
    owners = {r["id"]: r["account_id"] for r in bank.cards.collect()}
    requests = []
    for _ in range(500):
        card = pick.randint(1, 25)
        requests.append(pick.choice([
            ("credit_requests", pick.randint(1, 5)),
            ("transfer_requests", owners.get(card, 1) if pick.random() < 0.9 else 3, card, money(-60, 60)),
            ("balance_adjustments", pick.randint(1, 13), None, money(-60, 60)),
            ("balance_adjustments", None, card, money(-60, 60)),
        ]))
    compare(bank, made_up(spark, requests))


@pytest.mark.parametrize("dataset", [x for x in ["sf0.001", "odd"] if os.path.isdir(os.path.join(data_root(), x))])
def test_tables_match_one_by_one(spark, dataset):
    root = os.path.join(data_root(), dataset)
    feeds = Feeds(**{name: read_feed(spark, root, name) for name in FEEDS}, arrivals=read_arrivals(spark, root))
    assert set(TABLES) == {name for name, _ in read_bank(spark, root).items()}
    compare(read_bank(spark, root), feeds)
