import os

import pytest

from ledgerline.operators import reports as R
from ledgerline.operators import reports_sql as S
from ledgerline.sources.tables import read_bank
from tests.conftest import data_root
from tests.helpers import assert_same_rows, d, duck_rows, edge_bank, rows_of, small_bank

DATASETS = [d for d in ["sf0.001", "odd"] if os.path.isdir(os.path.join(data_root(), d))]


def test_small_reports(spark):
    bank = small_bank(spark)
    assert sorted(rows_of(R.banks_in_city(bank, "Oakford"))) == [("Harbour Credit",), ("North Savings",)]
    assert rows_of(R.banks_in_city(bank, "oakford")) == [("Harbour Credit",)]
    assert_same_rows(
        rows_of(R.card_listing(bank)),
        [("Ada Wren", d(120), "North Savings"), ("Ada Wren", None, "North Savings"),
         ("Ada Wren", d(30), "Harbour Credit"), ("Bo Marsh", d(50), "North Savings"),
         ("Cy Holt", d(5), "Harbour Credit")],
    )
    # The two accounts with equal balances pool their cards; the full and the unknown one are not listed.
    assert rows_of(R.underallocated_accounts(bank)) == [("Ada Wren", d(150), d(300))]
    counts = [("apprentice", 1), ("carer", 0), ("employed", 4), ("retired", 0)]
    assert_same_rows(rows_of(R.cards_per_social_state(bank)), counts)
    assert rows_of(R.cards_per_social_state_sorted(bank)) == counts
    assert_same_rows(
        rows_of(R.free_money(bank)),
        [("Ada Wren", d(180)), ("Ada Wren", d(270)), ("Bo Marsh", d(0)), ("Cy Holt", None)],
    )
    assert_same_rows(
        rows_of(R.balances_by_social_state(bank, 3)), [("Ada Wren", d(300)), ("Ada Wren", d(300)), ("Cy Holt", None)]
    )
    assert_same_rows(
        rows_of(R.account_cards(bank, 10)), [("Ada Wren", d(300), d(120)), ("Ada Wren", d(300), None)]
    )
    assert rows_of(R.card_position(bank, 3)) == [(d(50), 3, d(50))]
    assert rows_of(R.balances_by_social_state(bank, 99)) == []


def test_edge_reports(spark):
    bank = edge_bank(spark)
    # Accounts of one client with equal balances stay apart; a full one, a card without balance and no card give no row.
    assert_same_rows(
        rows_of(R.underallocated_accounts_per_account(bank)),
        [(1, "Ada", d(60), d(100)), (2, "Ada", d(60), d(100)), (5, "Dee", d(0), d(100)), (8, "Bo", d("140.25"), d("200.5"))],
    )
    assert_same_rows(
        rows_of(R.underallocated_accounts(bank)),
        [("Dee", d(0), d(100)), ("Bo", d("140.25"), d("200.5"))],
    )
    assert_same_rows(
        rows_of(R.free_money(bank)),
        [("Ada", d(40)), ("Bo", None), ("Cy", d(0)), ("Dee", d(100)),
         ("Eli", None), ("Bo", d("60.25"))],
    )
    empty_cards = bank.with_tables(cards=bank.cards.limit(0))
    assert rows_of(R.free_money(empty_cards)) == []
    per_account = rows_of(R.free_money_per_account(empty_cards))
    assert len(per_account) == 8 and all(r[2] is None for r in per_account)
    status = dict((r[0], r[4]) for r in rows_of(R.account_allocation_status(bank)))
    assert status == {1: "below", 2: "below", 3: "no_cards", 4: "equal", 5: "below", 6: "unknown",
                      7: "unknown", 8: "below"}
    assert rows_of(R.banks_in_city(bank, "OAKFORD")) == []
    assert len(rows_of(R.banks_in_city_any_case(bank, "OAKFORD  "))) == 2
    assert rows_of(R.banks_in_city(bank, None)) == []


CASES = [
    ("banks_in_city", lambda b: R.banks_in_city(b, "Velmora"), S.BANKS_IN_CITY_SQL.format(city="'Velmora'")),
    ("banks_in_city_any_case", lambda b: R.banks_in_city_any_case(b, "VELMORA  "),
     S.BANKS_IN_CITY_ANY_CASE_SQL.format(city="'VELMORA  '")),
    ("cards_per_social_state", R.cards_per_social_state, S.CARDS_PER_SOCIAL_STATE_SQL),
    ("free_money", R.free_money, S.FREE_MONEY_SQL),
    ("free_money_per_account", R.free_money_per_account, S.FREE_MONEY_PER_ACCOUNT_SQL),
    ("account_cards", lambda b: R.account_cards(b, 7), S.ACCOUNT_CARDS_SQL.format(account_id=7)),
    ("card_position", lambda b: R.card_position(b, 5), S.CARD_POSITION_SQL.format(card_id=5)),
    ("banks_per_city", R.banks_per_city, S.BANKS_PER_CITY_SQL),
    ("accounts_without_cards", R.accounts_without_cards, S.ACCOUNTS_WITHOUT_CARDS_SQL),
    ("account_allocation_status", R.account_allocation_status, S.ACCOUNT_ALLOCATION_STATUS_SQL),
    ("invariant_violations", R.invariant_violations, S.INVARIANT_VIOLATIONS_SQL),
    ("client_portfolio", R.client_portfolio, S.CLIENT_PORTFOLIO_SQL),
    ("bank_exposure", R.bank_exposure, S.BANK_EXPOSURE_SQL),
    ("social_state_balances", R.social_state_balances, S.SOCIAL_STATE_BALANCES_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, dataset, name, build, sql):
    root = os.path.join(data_root(), dataset)
    bank = read_bank(spark, root)
    actual = rows_of(build(bank))
    expected = duck_rows(sql, root)
    if name == "cards_per_social_state_sorted":
        assert [r[0] for r in actual] == [r[0] for r in expected]
    assert_same_rows(actual, expected)
