"""Repeatable demo data for a new bank.

Every random choice is a hash of the seed, the column and the row's id. Equal
seeds therefore give equal rows, however Spark deals them to tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import assign_identity
from ledgerline.functions.money import money
from ledgerline.schema import TABLES


def draw(seed: int, purpose: str, bound: Column | int) -> Column:
    """A number from 0 to ``bound`` - 1 for each row's ``id``, all equally likely."""
    bound = F.lit(bound) if isinstance(bound, int) else bound
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.col("id")), bound.cast("long"))


def seed_tables(social_states: DataFrame, cities: DataFrame, banks: DataFrame, n: int, seed: int = 1) -> dict[str, DataFrame]:
    """Five tables of ``n`` rows over the given social states, cities and banks.

    Row i has an account of 1000 i with a card of 500 i. An account belongs to
    one of the clients 1 to i, a branch lies in any city. If one of the given
    tables is empty there is nothing to draw from, and the result is empty.
    """
    parents = {"social_state_id": social_states, "city_id": cities, "bank_id": banks}
    numbered = {key: assign_identity(rows.select(F.col("id").alias(key)), key, F.lit(0), "_drawn") for key, rows in parents.items()}
    sizes = {key: rows.count() for key, rows in parents.items()}
    if not all(sizes.values()):
        return {}
    rows = social_states.sparkSession.range(1, n + 1)
    numbered_text = lambda word: F.concat(F.lit(word), F.col("id").cast("string"))

    def child(table: str, parent: str | None = None, **columns: Column) -> DataFrame:
        new = rows.withColumns(columns)
        if parent:
            new = new.withColumn("_drawn", draw(seed, f"{table}.{parent}", sizes[parent])).join(numbered[parent], "_drawn")
        return new.select(TABLES[table].fieldNames())

    return {
        "bank_clients": child("bank_clients", "social_state_id", full_name=numbered_text("Fullname")),
        "accounts": child(
            "accounts", "bank_id", client_id=draw(seed, "accounts.client_id", F.col("id")) + 1, balance=money(F.col("id") * 1000)
        ),
        "cards": child("cards", number=numbered_text("number"), account_id=F.col("id"), balance=money(F.col("id") * 500)),
        "bank_branches": child("bank_branches", "bank_id", name=numbered_text("branch")),
        "city_bank_branches": child(
            "city_bank_branches", "city_id", bank_branch_id=draw(seed, "city_bank_branches.bank_branch_id", n) + 1
        ),
    }
