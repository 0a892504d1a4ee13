"""Row-by-row implementations of the settlement rules, for tests.

They read small tables into Python and apply requests one at a time in seq
order, exactly as the rules are stated, so the distributed jobs can be
checked against them.
"""

from __future__ import annotations

from decimal import Decimal


def _first_by_seq(rows):
    seen = {}
    for r in rows:
        if r["seq"] is not None and r["seq"] not in seen:
            seen[r["seq"]] = r
    return [seen[k] for k in sorted(seen)]


def transfers(accounts, cards, requests):
    acct = {a["id"]: a["balance"] for a in accounts}
    card_bal = {c["id"]: c["balance"] for c in cards}
    owner = {c["id"]: c["account_id"] for c in cards}
    by_account = {}
    for c in cards:
        by_account.setdefault(c["account_id"], []).append(c["id"])
    out = {}
    for r in _first_by_seq(requests):
        a, k, amt = r["account_id"], r["card_id"], r["amount"]
        if a is None or a not in acct:
            out[r["seq"]] = "no_such_account"
        elif k is None or k not in owner or owner[k] != a:
            out[r["seq"]] = "no_such_card"
        elif amt is None:
            out[r["seq"]] = "invalid_amount"
        else:
            bal, cur = acct[a], card_bal[k]
            new = None if cur is None else cur + amt
            after = [new if x == k else card_bal[x] for x in by_account[a]]
            known = [x for x in after if x is not None]
            if bal is not None and known and (sum(known) > bal or (new is not None and new > bal)):
                out[r["seq"]] = "insufficient_funds"
            else:
                card_bal[k] = new
                out[r["seq"]] = "ok"
    return out, card_bal


def adjustments(accounts, cards, requests):
    acct = {a["id"]: a["balance"] for a in accounts}
    card_bal = {c["id"]: c["balance"] for c in cards}
    owner = {c["id"]: c["account_id"] for c in cards}
    by_account = {}
    for c in cards:
        by_account.setdefault(c["account_id"], []).append(c["id"])

    def total(a):
        vals = [card_bal[x] for x in by_account.get(a, []) if card_bal[x] is not None]
        return sum(vals, Decimal(0)) if vals else None

    out = {}
    for r in _first_by_seq(requests):
        a, k, delta = r["account_id"], r["card_id"], r["delta"]
        if (a is None) == (k is None):
            out[r["seq"]] = "invalid_target"
        elif a is not None:
            if a not in acct:
                out[r["seq"]] = "no_such_account"
            elif delta is None:
                out[r["seq"]] = "invalid_amount"
            elif acct[a] is None:
                out[r["seq"]] = "ok"
            else:
                t = total(a)
                if t is not None and acct[a] + delta < t:
                    out[r["seq"]] = "insufficient_funds"
                else:
                    acct[a] += delta
                    out[r["seq"]] = "ok"
        else:
            if k not in owner:
                out[r["seq"]] = "no_such_card"
            elif delta is None:
                out[r["seq"]] = "invalid_amount"
            elif card_bal[k] is None:
                out[r["seq"]] = "ok"
            else:
                old = card_bal[k]
                card_bal[k] = old + delta
                a2 = owner[k]
                if a2 in acct and acct[a2] is not None and acct[a2] < total(a2):
                    card_bal[k] = old
                    out[r["seq"]] = "insufficient_funds"
                else:
                    out[r["seq"]] = "ok"
    return out, acct, card_bal


def all_feeds(tables, feeds, arrivals):
    """Settle the three feeds one request at a time in order of arrival.

    ``tables`` and ``feeds`` map names to lists of dicts. Returns the status and
    position of each (feed, seq), the balances of accounts and cards, and the
    balances that each passed transfer and adjustment left.
    """
    acct = {a["id"]: a["balance"] for a in tables["accounts"]}
    card_bal = {c["id"]: c["balance"] for c in tables["cards"]}
    owner = {c["id"]: c["account_id"] for c in tables["cards"]}
    cards_of, accounts_of = {}, {}
    for c in tables["cards"]:
        cards_of.setdefault(c["account_id"], []).append(c["id"])
    state_of = {c["id"]: c["social_state_id"] for c in tables["bank_clients"]}
    for a in tables["accounts"]:
        accounts_of.setdefault(state_of.get(a["client_id"]), []).append(a["id"])
    states = {s["id"] for s in tables["social_states"]}
    columns = {"credit_seq": "credit_requests", "transfer_seq": "transfer_requests", "adjustment_seq": "balance_adjustments"}

    def total(a):
        known = [card_bal[k] for k in cards_of.get(a, []) if card_bal[k] is not None]
        return sum(known, Decimal(0)) if known else None

    def broken(a, more=0):
        return a in acct and acct[a] is not None and total(a) is not None and acct[a] + more < total(a)

    def credit(r):
        state = r["social_state_id"]
        if state not in states:
            return "no_such_social_state"
        if any(broken(a, 10) for a in accounts_of.get(state, [])):
            return "insufficient_funds"
        for a in accounts_of.get(state, []):
            acct[a] = None if acct[a] is None else acct[a] + 10
        return "ok"

    def transfer(r):
        a, k, amount = r["account_id"], r["card_id"], r["amount"]
        if a not in acct:
            return "no_such_account"
        if k not in owner or owner[k] != a:
            return "no_such_card"
        if amount is None:
            return "invalid_amount"
        old = card_bal[k]
        card_bal[k] = None if old is None else old + amount
        if broken(a) or (old is not None and acct[a] is not None and card_bal[k] > acct[a]):
            card_bal[k] = old
            return "insufficient_funds"
        return "ok"

    def adjustment(r):
        a, k, delta = r["account_id"], r["card_id"], r["delta"]
        if (a is None) == (k is None):
            return "invalid_target"
        table, key = (acct, a) if k is None else (card_bal, k)
        if key not in table:
            return "no_such_account" if k is None else "no_such_card"
        if delta is None:
            return "invalid_amount"
        old = table[key]
        if old is None:
            return "ok"
        table[key] = old + delta
        if broken(a if k is None else owner[k]):
            table[key] = old
            return "insufficient_funds"
        return "ok"

    requests, order = {}, {}
    for feed, rows in feeds.items():
        requests |= {(feed, r["seq"]): r for r in reversed(rows) if r["seq"] is not None}
    for r in sorted(arrivals, key=lambda r: r["arrival_no"]):
        named = [(feed, r[column]) for column, feed in columns.items() if r[column] is not None]
        if len(named) == 1 and named[0] in requests:
            order.setdefault(named[0], r["arrival_no"])
    settle = {"credit_requests": credit, "transfer_requests": transfer, "balance_adjustments": adjustment}
    statuses = {key: ("not_arrived", None) for key in requests}
    statements = []
    for (feed, seq), position in order.items():
        r = requests[feed, seq]
        card = r.get("card_id")
        before = card_bal.get(card)
        status = settle[feed](r)
        statuses[feed, seq] = (status, position)
        if status == "ok" and feed != "credit_requests":
            a = r["account_id"] if card is None else owner[card]
            statements.append((position, feed, seq, a, card, r.get("amount", r.get("delta")), before, card_bal.get(card), acct.get(a)))
    return statuses, acct, card_bal, statements
