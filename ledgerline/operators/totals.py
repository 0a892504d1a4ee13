"""A stored table of every account's balance and card total, kept current from changed rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import money
from ledgerline.sources.tables import Bank

#: Columns of the stored table. ``exists`` is false for accounts that only cards name, so that their
#: cards count once the account is inserted; ``cards_known`` counts the cards with a balance.
STORED = ["account_id", "exists", "balance", "cards_count", "cards_known", "cards_total"]


def changed_rows(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows inserted, changed or deleted between two versions of a table: id, old and new, NULL where there is none."""
    side = lambda rows, name: rows.select("id", F.struct(*[c for c in rows.columns if c != "id"]).alias(name))
    return side(earlier, "old").join(side(later, "new"), "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))


def _card_sums(cards: DataFrame) -> DataFrame:
    """Per account the signed counts and balances of ``cards``, which have account_id, balance and sign."""
    return cards.groupBy("account_id").agg(
        F.sum("sign").alias("count"),
        F.sum(F.when(F.col("balance").isNotNull(), F.col("sign")).otherwise(0)).alias("known"),
        F.coalesce(F.sum(F.col("balance") * F.col("sign")), F.lit(0)).alias("sum"),
    )


def account_totals(bank: Bank) -> DataFrame:
    """The stored table, made afresh from a snapshot."""
    accounts = bank.accounts.select(F.col("id").alias("account_id"), "balance", F.lit(True).alias("exists"))
    sums = _card_sums(bank.cards.where("account_id is not null").select("account_id", "balance", F.lit(1).alias("sign")))
    zero = F.lit(0).cast("long")
    return accounts.join(sums, "account_id", "full").select(
        "account_id",
        F.coalesce("exists", F.lit(False)).alias("exists"),
        "balance",
        F.coalesce("count", zero).alias("cards_count"),
        F.coalesce("known", zero).alias("cards_known"),
        money(F.when(F.col("known") > 0, F.col("sum"))).alias("cards_total"),
    )


def touched_totals(stored: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """The stored rows that changes touch: account_id, and the row before and after as ``old`` and ``new``.

    ``accounts`` and ``cards`` come from :func:`changed_rows`. Only they and the
    stored rows of the accounts they name are used; no card that didn't change is read.
    """
    image = lambda side, sign: cards.where(F.col(side).isNotNull()).select(f"{side}.account_id", f"{side}.balance", F.lit(sign).alias("sign"))
    moved = _card_sums(image("old", -1).unionByName(image("new", 1)).where("account_id is not null"))
    own = accounts.select(F.col("id").alias("account_id"), F.col("new").isNotNull().alias("_exists"), F.col("new.balance").alias("_balance"))
    touched = moved.join(own, "account_id", "full")
    before = stored.select("account_id", F.struct(*STORED[1:]).alias("old"))
    zero = F.lit(0).cast("long")
    count = lambda name, change: F.coalesce(f"old.{name}", zero) + F.coalesce(change, zero)
    known = count("cards_known", "known")
    total = F.coalesce("old.cards_total", F.lit(0)) + F.coalesce("sum", F.lit(0))
    new = F.struct(
        F.coalesce("_exists", "old.exists", F.lit(False)).alias("exists"),
        F.when(F.col("_exists").isNull(), F.col("old.balance")).otherwise(F.col("_balance")).alias("balance"),
        count("cards_count", "count").alias("cards_count"),
        known.alias("cards_known"),
        money(F.when(known > 0, total)).alias("cards_total"),
    )
    return touched.join(before, "account_id", "left").select("account_id", "old", new.alias("new"))


def refreshed_totals(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """The stored table after the changes that :func:`touched_totals` worked out."""
    rows = touched.select("account_id", "new.*").where("exists or cards_count > 0")
    return stored.join(touched.select("account_id"), "account_id", "left_anti").select(STORED).unionByName(rows)


def total_changes(touched: DataFrame) -> DataFrame:
    """Accounts whose stored row is new, different or gone.

    Returns account_id, change (inserted, changed or deleted), balance,
    cards_count and cards_total as now stored, and breaks_rule, whether the
    cards hold more than the balance. The last four are NULL for deleted ones.
    """
    was, now = F.coalesce("old.exists", F.lit(False)), F.col("new.exists")
    change = F.when(was & now, "changed").when(now, "inserted").otherwise("deleted")
    breaks = F.coalesce(F.col("new.cards_total") > F.col("new.balance"), F.lit(False))
    shown = {"balance": F.col("new.balance"), "cards_count": F.col("new.cards_count"), "cards_total": F.col("new.cards_total"), "breaks_rule": breaks}
    seen = ["exists", "balance", "cards_count", "cards_total"]
    same = F.struct(*[f"old.{c}" for c in seen]).eqNullSafe(F.struct(*[f"new.{c}" for c in seen]))
    return touched.where((was | now) & ~same).select("account_id", change.alias("change"), *[F.when(now, v).alias(k) for k, v in shown.items()])
