"""Shared test helpers: DuckDB comparison and small hand-built banking snapshots."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerline.schema import FEEDS, TABLES
from ledgerline.sources.tables import Bank

ALL_TABLES = list(TABLES) + list(FEEDS)


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    out = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    con.close()
    return out


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} ({len(actual)} vs {len(expected)})"


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def make_bank(spark, **rows) -> Bank:
    """Build a Bank from lists of tuples; omitted tables are empty."""
    return Bank(**{name: spark.createDataFrame(rows.get(name, []), TABLES[name]) for name in TABLES})


def small_bank(spark) -> Bank:
    """A snapshot that keeps every rule and has one case of each kind.

    Two accounts of one client hold equal balances, one account is full, one has
    no known balance; two cities differ in case only; a social state has no
    client, a client no account, a bank no branch and a city no bank.
    """
    return make_bank(
        spark,
        social_states=[(1, "apprentice"), (2, "retired"), (3, "employed"), (4, "carer")],
        cities=[(1, "Oakford"), (2, "Elmstead"), (3, "oakford"), (4, "Harrowby")],
        banks=[(1, "North Savings"), (2, "Harbour Credit"), (3, "Paper Bank")],
        bank_clients=[(1, "Ada Wren", 3), (2, "Bo Marsh", 1), (3, "Cy Holt", 3), (4, "Dee Fenn", 2)],
        accounts=[(10, 1, 1, d(300)), (11, 1, 2, d(300)), (12, 2, 1, d(50)), (13, 3, 2, None)],
        cards=[(1, "4000-01", 10, d(120)), (2, "4000-02", 11, d(30)), (3, "4000-03", 12, d(50)),
               (4, "4000-04", 13, d(5)), (5, "4000-05", 10, None)],
        bank_branches=[(1, "Quay", 1), (2, "Mill", 1), (3, "Dock", 2)],
        city_bank_branches=[(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 2), (5, 3, 3)],
    )


def edge_bank(spark) -> Bank:
    """The small snapshot with clients, accounts and cards around the limits of the card rule."""
    base = small_bank(spark)
    clients = [(1, "Ada", 3), (2, "Bo", 1), (3, "Cy", 3), (4, "Dee", 2), (5, "Eli", 1)]
    accounts = [
        (1, 1, 1, d(100)), (2, 1, 1, d(100)), (3, 2, 1, d(100)), (4, 3, 1, d(100)),
        (5, 4, 1, d(100)), (6, 5, 1, None), (7, 5, 1, d(100)), (8, 2, 1, d("200.5")),
    ]
    cards = [
        (1, "n1", 1, d(60)), (2, "n2", 2, d(60)), (3, "n3", 4, d(70)), (4, "n4", 4, d(30)),
        (5, "n5", 5, d(0)), (6, "n6", 5, d(0)), (7, "n7", 6, d(10)), (8, "n8", 7, None),
        (9, "n9", 8, d("190.25")), (10, "n10", 8, d(-50)),
    ]
    return base.with_tables(
        bank_clients=spark.createDataFrame(clients, TABLES["bank_clients"]),
        accounts=spark.createDataFrame(accounts, TABLES["accounts"]),
        cards=spark.createDataFrame(cards, TABLES["cards"]),
    )
