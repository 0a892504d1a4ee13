"""The stored totals of accounts, refreshed from changed rows, equal those made afresh."""

import random

from ledgerline.operators import totals
from tests.helpers import d, make_bank


def made_up(spark, pick):
    """A made-up snapshot in which accounts and cards come, go, move and lose their balance."""
    money = lambda: None if pick.random() < 0.3 else d(pick.randint(-5, 40))
    accounts = [(i, 1, 1, money()) for i in range(1, 30) if pick.random() < 0.7]
    cards = [(i, str(i), pick.randint(1, 32), money()) for i in range(1, 60) if pick.random() < 0.7]
    return make_bank(spark, accounts=accounts, cards=cards)


def test_refreshed_equals_made_afresh(spark):
    pick = random.Random(3)
    earlier, middle, later = (made_up(spark, pick) for _ in range(3))
    stored = totals.account_totals(earlier)
    listed = lambda df: sorted(map(tuple, df.select(totals.STORED).collect()), key=repr)
    for before, after in ((earlier, middle), (middle, later)):
        changed = [totals.changed_rows(before.table(t), after.table(t)) for t in ("accounts", "cards")]
        touched = totals.touched_totals(stored, *changed)
        was = {r["account_id"]: r for r in stored.where("exists").collect()}
        stored = totals.refreshed_totals(stored, touched)
        assert listed(stored) == listed(totals.account_totals(after))
        now = {r["account_id"]: r for r in stored.where("exists").collect()}
        shown = lambda r: r and (r["balance"], r["cards_count"], r["cards_total"])
        expected = {}
        for i in was.keys() | now.keys():
            if shown(was.get(i)) != shown(now.get(i)):
                change = "deleted" if i not in now else "changed" if i in was else "inserted"
                breaks = i in now and None not in (now[i]["balance"], now[i]["cards_total"]) and now[i]["cards_total"] > now[i]["balance"]
                expected[i] = (change, *(shown(now.get(i)) or (None,) * 3), breaks if i in now else None)
        assert {r[0]: tuple(r)[1:] for r in totals.total_changes(touched).collect()} == expected and expected


def test_no_change_touches_nothing(spark):
    bank = made_up(spark, random.Random(5))
    same = [totals.changed_rows(bank.table(t), bank.table(t)) for t in ("accounts", "cards")]
    assert totals.touched_totals(totals.account_totals(bank), *same).isEmpty()
