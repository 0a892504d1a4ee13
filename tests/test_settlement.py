import os

import pytest

from ledgerline.operators import settlement as X
from ledgerline.schema import FEEDS, TABLES
from ledgerline.sources.tables import read_bank, read_feed
from tests import brute
from tests.conftest import data_root
from tests.helpers import d, edge_bank, rows_of, small_bank

DATASETS = [x for x in ["sf0.001", "odd"] if os.path.isdir(os.path.join(data_root(), x))]


def _transfers(spark, rows):
    return spark.createDataFrame([(s, a, c, amt, None) for s, a, c, amt in rows], FEEDS["transfer_requests"])


def test_edge_transfers(spark):
    bank = edge_bank(spark)
    reqs = _transfers(spark, [
        (1, 5, 5, d(60)), (2, 5, 6, d(50)), (3, 5, 6, d(40)), (4, 99, 1, d(1)), (5, 1, 2, d(1)),
        (6, 4, 4, d("0.0001")), (7, 8, 9, d(20)), (8, 1, 1, d(-70)), (9, 6, 7, d(1000)),
        (10, 7, 8, d(1000)), (11, 2, 2, None), (11, 2, 2, None),
    ])
    result = X.transfer_to_cards(bank, reqs)
    status = {r[0]: r[4] for r in rows_of(result.statuses)}
    assert status == {1: "ok", 2: "insufficient_funds", 3: "ok", 4: "no_such_account", 5: "no_such_card",
                      6: "insufficient_funds", 7: "insufficient_funds", 8: "ok", 9: "ok", 10: "ok",
                      11: "invalid_amount"}
    cards = {r[0]: r[3] for r in rows_of(result.bank.cards)}
    assert cards[1] == d(-10) and cards[5] == d(60) and cards[6] == d(40) and cards[7] == d(1010)
    assert cards[8] is None and cards[9] == d("190.25")


def test_transfer_and_credit(spark):
    bank = small_bank(spark)
    result = X.transfer_to_cards(bank, _transfers(spark, [(1, 10, 1, d(60))]))
    assert rows_of(result.statuses) == [(1, 10, 1, d(60), "ok")]
    assert {r[0]: r[3] for r in rows_of(result.bank.cards)}[1] == d(180)
    credits = spark.createDataFrame([(1, 3, None), (2, 4, None), (3, 99, None)], FEEDS["credit_requests"])
    out = X.credit_social_state(bank, credits)
    assert sorted(rows_of(out.statuses)) == [(1, 3, "ok"), (2, 4, "ok"), (3, 99, "no_such_social_state")]
    balances = {r[0]: r[3] for r in rows_of(out.bank.accounts)}
    assert balances == {10: d(310), 11: d(310), 12: d(50), 13: None}


def test_card_without_balance_waits_for_room(spark):
    """A card with a NULL balance takes no money, yet nothing passes while the other cards exceed the account."""
    bank = small_bank(spark)
    over = bank.with_tables(accounts=spark.createDataFrame([(10, 1, 1, d(100))], TABLES["accounts"]))
    reqs = _transfers(spark, [(1, 10, 5, d(1)), (2, 10, 1, d(-20)), (3, 10, 5, d(1))])
    assert sorted((r[0], r[4]) for r in rows_of(X.transfer_to_cards(over, reqs).statuses)) == [
        (1, "insufficient_funds"), (2, "ok"), (3, "ok")]


def test_adjustments_keep_large_ids(spark):
    big = 2**53 + 1
    accounts = spark.createDataFrame([(big, 1, 1, d(100))], TABLES["accounts"])
    cards = spark.createDataFrame([(big, "a", big, d(90))], TABLES["cards"])
    reqs = spark.createDataFrame(
        [(1, big, None, d(-10), None), (2, None, big, d(5), None), (3, big, None, d(5), None), (4, None, big, d(5), None)],
        FEEDS["balance_adjustments"])
    result = X.apply_balance_adjustments(small_bank(spark).with_tables(accounts=accounts, cards=cards), reqs)
    assert sorted((r[0], r[1], r[2], r[4]) for r in rows_of(result.statuses)) == [
        (1, big, None, "ok"), (2, None, big, "insufficient_funds"), (3, big, None, "ok"), (4, None, big, "ok")]


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("dataset", DATASETS)
def test_transfers_match_one_by_one(spark, dataset):
    root = os.path.join(data_root(), dataset)
    bank = read_bank(spark, root)
    reqs = read_feed(spark, root, "transfer_requests")
    result = X.transfer_to_cards(bank, reqs)
    expected, cards_after = brute.transfers(_dicts(bank.accounts), _dicts(bank.cards), _dicts(reqs))
    got = {r[0]: r[4] for r in rows_of(result.statuses)}
    assert got == expected
    got_cards = {r[0]: r[3] for r in rows_of(result.bank.cards)}
    assert got_cards == {k: (None if v is None else v.normalize()) for k, v in cards_after.items()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_adjustments_match_one_by_one(spark, dataset):
    root = os.path.join(data_root(), dataset)
    bank = read_bank(spark, root)
    reqs = read_feed(spark, root, "balance_adjustments")
    result = X.apply_balance_adjustments(bank, reqs)
    expected, acct, cards = brute.adjustments(_dicts(bank.accounts), _dicts(bank.cards), _dicts(reqs))
    got = {r[0]: r[4] for r in rows_of(result.statuses)}
    assert got == expected
    norm = lambda m: {k: (None if v is None else v.normalize()) for k, v in m.items()}
    assert {r[0]: r[3] for r in rows_of(result.bank.accounts)} == norm(acct)
    assert {r[0]: r[3] for r in rows_of(result.bank.cards)} == norm(cards)


@pytest.mark.parametrize("dataset", DATASETS)
def test_credits_match_sql(spark, dataset):
    from ledgerline.operators import settlement_sql as XS
    from tests.helpers import assert_same_rows, duck_rows

    root = os.path.join(data_root(), dataset)
    bank = read_bank(spark, root)
    reqs = read_feed(spark, root, "credit_requests")
    assert_same_rows(rows_of(X.credit_social_state(bank, reqs).statuses), duck_rows(XS.CREDIT_SOCIAL_STATE_SQL, root))
    assert_same_rows(rows_of(X.credit_before_after(bank, reqs)), duck_rows(XS.CREDIT_BEFORE_AFTER_SQL, root))


@pytest.mark.parametrize("dataset", DATASETS)
def test_transfer_reconciliation_laws(spark, dataset):
    root = os.path.join(data_root(), dataset)
    bank = read_bank(spark, root)
    reqs = read_feed(spark, root, "transfer_requests")
    written = {r[0]: r[3] for r in rows_of(X.transfer_to_cards(bank, reqs).bank.cards)}
    rows = rows_of(X.transfer_before_after(bank, reqs))
    assert rows
    for card_id, account_id, client, money, before, n, total, after in rows:
        assert n >= 1 and after == written[card_id]
        assert (after is None) == (before is None)
    summary = rows_of(X.transfer_status_summary(bank, reqs))
    distinct = reqs.where("seq is not null").select("seq").distinct().count()
    assert sum(r[2] for r in summary) == distinct
    assert len({(r[0], r[1]) for r in summary}) == len(summary)
