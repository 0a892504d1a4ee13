"""Exact money arithmetic and the per-account card totals every balance rule uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import MONEY


def money(col: Column | str) -> Column:
    """Cast to ``decimal(19,4)``; sums widen to ``decimal(29,4)`` and are narrowed back here."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def card_totals(cards: DataFrame) -> DataFrame:
    """One row per ``account_id`` named by any card.

    ``cards_count`` counts card rows, ``cards_total`` sums their non-NULL
    balances and is NULL when every balance is NULL. The aggregation is
    partial (map-side) first, so an account with very many cards costs one
    small row per input partition before the shuffle.
    """
    return cards.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("cards_count"),
        money(F.sum("balance")).alias("cards_total"),
    )
