"""Guards of the card rule for bulk balance updates, and the all-or-nothing bulk change.

The rule: an account's cards may not together hold more than the account's
balance. NULL on either side never violates and equality passes. Bulk
updates are sums of deltas per target, so every check here is an
aggregation and a join on account id, with no ordering involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import dedupe_by_seq
from ledgerline.functions.money import card_totals, money
from ledgerline.sources.tables import Bank


def _account_deltas(requests: DataFrame) -> DataFrame:
    return (
        dedupe_by_seq(requests)
        .where(F.col("account_id").isNotNull() & F.col("card_id").isNull() & F.col("delta").isNotNull())
        .groupBy(F.col("account_id").alias("id"))
        .agg(F.sum("delta").alias("delta"))
    )


def _card_deltas(requests: DataFrame) -> DataFrame:
    return (
        dedupe_by_seq(requests)
        .where(F.col("card_id").isNotNull() & F.col("account_id").isNull() & F.col("delta").isNotNull())
        .groupBy(F.col("card_id").alias("id"))
        .agg(F.sum("delta").alias("delta"))
    )


def guard_account_balance(bank: Bank, requests: DataFrame) -> DataFrame:
    """Accounts a bulk update of account balances would leave below their cards' total."""
    totals = card_totals(bank.cards).withColumnRenamed("account_id", "id")
    return (
        bank.accounts.join(_account_deltas(requests), "id", "inner")
        .withColumn("new_balance", money(F.col("balance") + F.col("delta")))
        .join(totals, "id", "inner")
        .where(F.col("new_balance") < F.col("cards_total"))
        .select(F.col("id").alias("account_id"), "new_balance", "cards_total")
    )


def guard_card_balance(bank: Bank, requests: DataFrame) -> DataFrame:
    """Touched accounts whose cards would exceed the balance after a bulk card update."""
    deltas = _card_deltas(requests)
    changed = bank.cards.join(deltas, "id", "left")
    touched = changed.where(F.col("delta").isNotNull()).select(F.col("account_id").alias("id")).distinct()
    new_cards = changed.select(
        "account_id",
        F.when(F.col("delta").isNull(), F.col("balance")).otherwise(F.col("balance") + F.col("delta")).alias("balance"),
    )
    totals = card_totals(new_cards).withColumnRenamed("account_id", "id")
    return (
        bank.accounts.join(touched, "id", "left_semi")
        .join(totals, "id", "inner")
        .where(F.col("balance") < F.col("cards_total"))
        .select(F.col("id").alias("account_id"), "balance", "cards_total")
    )


@dataclass(frozen=True)
class BulkChange:
    """Changed rows with the acceptance verdict, and the snapshot to write."""

    changes: DataFrame
    accepted: DataFrame
    updated: Bank


def bulk_adjust(bank: Bank, requests: DataFrame) -> BulkChange:
    """All valid adjustments applied at once, accepted only if no touched account breaks the rule."""
    account_deltas = _account_deltas(requests)
    card_deltas = _card_deltas(requests)
    accounts = bank.accounts.join(account_deltas, "id", "left").select(
        "id", "client_id", "bank_id", F.col("balance").alias("old_balance"),
        F.when(F.col("delta").isNull(), F.col("balance")).otherwise(money(F.col("balance") + F.col("delta"))).alias("balance"),
        F.col("delta").isNotNull().alias("_changed"),
    )
    cards = bank.cards.join(card_deltas, "id", "left").select(
        "id", "number", "account_id", F.col("balance").alias("old_balance"),
        F.when(F.col("delta").isNull(), F.col("balance")).otherwise(money(F.col("balance") + F.col("delta"))).alias("balance"),
        F.col("delta").isNotNull().alias("_changed"),
    )
    touched = (
        accounts.where("_changed").select("id")
        .unionByName(cards.where("_changed").select(F.col("account_id").alias("id")))
        .distinct()
    )
    totals = card_totals(cards).withColumnRenamed("account_id", "id")
    violations = (
        accounts.join(touched, "id", "left_semi")
        .join(totals, "id", "inner")
        .where(F.col("balance") < F.col("cards_total"))
    )
    accepted_col = ~violations.select(F.lit(1)).exists()
    changes = (
        accounts.where("_changed").select(F.lit("account").alias("target"), "id", "old_balance",
                                          F.col("balance").alias("new_balance"))
        .unionByName(
            cards.where("_changed").select(F.lit("card").alias("target"), "id", "old_balance",
                                           F.col("balance").alias("new_balance"))
        )
        .withColumn("accepted", accepted_col)
    )
    spark = bank.accounts.sparkSession
    accepted = spark.range(1).select(accepted_col.alias("accepted"))
    updated = bank.with_tables(
        accounts=accounts.select(*bank.accounts.columns), cards=cards.select(*bank.cards.columns)
    )
    return BulkChange(changes, accepted, updated)


def bulk_adjust_all_or_nothing(bank: Bank, requests: DataFrame) -> DataFrame:
    """One row per changed account or card, with the single accept/reject verdict."""
    return bulk_adjust(bank, requests).changes
