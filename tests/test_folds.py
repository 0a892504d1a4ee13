"""Requests on busy accounts: running sums and bounds decide what a plain loop decides."""

import random
from decimal import Decimal

import pyarrow as pa

from ledgerline.operators import folds

SCHEMA = """seq long, card_id long, _account long, _room decimal(19,4), _change decimal(19,4), _card_room decimal(19,4),
_credited decimal(19,4), _on_balance boolean"""


def made_up_requests(n, gain_every):
    """Three accounts, one with most requests; each has three cards and is credited now and then."""
    draw = random.Random(n)
    rooms = {1: 5000, 2: 300, 3: None}
    card_rooms = {(a, c): None if c == 3 or a == 3 else 2500 for a in rooms for c in (1, 2, 3)}
    rows = []
    for seq in range(n):
        account = draw.choices([1, 2, 3], [30, 1, 1])[0]
        on_balance, card = draw.random() < 0.1, draw.choice([1, 2, 3])
        change = draw.randint(1, 400) * (1 if draw.random() * gain_every < 1 else -1)
        card_room = None if on_balance else card_rooms[account, card]
        rows.append((seq * 50, None if on_balance else 10 * account + card, account, rooms[account], change, card_room, seq // 1000 * 10, on_balance))
    return [tuple(Decimal(v) if i in (3, 4, 5, 6) and v is not None else v for i, v in enumerate(r)) for r in rows]


def one_by_one(rows):
    changed, raised, loaded, found = {}, {}, {}, {}
    for seq, card, account, room, change, card_room, credited, on_balance in rows:
        short = room is not None and room + credited + changed.get(account, 0) + change < 0
        if card_room is not None:
            short |= card_room + credited + raised.get(account, 0) + loaded.get(card, 0) + change < 0
        found[seq] = folds.INSUFFICIENT if short else folds.OK
        if not short:
            changed[account] = changed.get(account, 0) + change
            if on_balance:
                raised[account] = raised.get(account, 0) + change
            else:
                loaded[card] = loaded.get(card, 0) + change
    return found


def settle(spark, monkeypatch, rows, **limit):
    folded, fold = [], folds._fold_accounts
    with monkeypatch.context() as patch:
        patch.setattr(folds, "_fold_accounts", lambda requests, order: folded.append(requests.count()) or fold(requests, order))
        settled = folds.settle_in_order(spark.createDataFrame(rows, SCHEMA).repartition(5), **limit)
        return {r["seq"]: r["status"] for r in settled.collect()}, folded


def test_few_requests_are_left_to_fold(spark, monkeypatch):
    rows = made_up_requests(6000, gain_every=1e9)
    expected = one_by_one(rows)
    whole, all_folded = settle(spark, monkeypatch, rows)
    split, few_folded = settle(spark, monkeypatch, rows, fold_limit=50)
    assert whole == split == expected and set(expected.values()) == {folds.OK, folds.INSUFFICIENT}
    assert few_folded[0] < all_folded[0] / 4


def test_requests_that_add_room(spark, monkeypatch):
    rows = made_up_requests(3000, gain_every=3)
    assert settle(spark, monkeypatch, rows, fold_limit=50)[0] == one_by_one(rows)


def test_a_busy_account_reaches_its_task_in_small_pieces(spark):
    rows = made_up_requests(20_000, gain_every=3)
    pieces = folds._packed(spark.createDataFrame(rows, SCHEMA).repartition(5), "seq").orderBy("_task", "_first").collect()
    assert len(pieces) < 200 and sum(len(p["_rows"]) for p in pieces) < 20 * len(rows)
    queues = {}
    for piece in pieces:
        queues.setdefault(piece["_task"], []).extend(pa.ipc.open_stream(piece["_rows"]).read_all()["seq"].to_pylist())
    assert all(queue == sorted(queue) for queue in queues.values())
    assert sorted(sum(queues.values(), [])) == [row[0] for row in rows]


def test_ordinary_accounts_are_shuffled_once(spark):
    """Bounds and joins are for busy accounts; the requests of all others travel once."""
    requests = spark.createDataFrame(made_up_requests(500, gain_every=3), SCHEMA)
    plan = folds.settle_in_order(requests)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "rangepartitioning" not in plan and "Join" not in plan
