"""Column helpers shared by the operators: money, text rules and keys."""

from ledgerline.functions.keys import assign_identity, dedupe_by_seq
from ledgerline.functions.money import card_totals, money

__all__ = ["assign_identity", "dedupe_by_seq", "card_totals", "money"]
