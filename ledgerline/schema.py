"""Declared schemas and constraints of the banking tables, stated once as data.

Integrity checks, loaders and cascades are all driven from these structures,
so a constraint is added in one place and every job honours it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Money is exact to four decimal places; never a floating-point type.
MONEY = DecimalType(19, 4)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


TABLES: dict[str, StructType] = {
    "social_states": _struct(("id", LongType()), ("name", StringType())),
    "cities": _struct(("id", LongType()), ("name", StringType())),
    "banks": _struct(("id", LongType()), ("name", StringType())),
    "bank_clients": _struct(
        ("id", LongType()), ("full_name", StringType()), ("social_state_id", LongType())
    ),
    "accounts": _struct(
        ("id", LongType()), ("client_id", LongType()), ("bank_id", LongType()), ("balance", MONEY)
    ),
    "cards": _struct(
        ("id", LongType()), ("number", StringType()), ("account_id", LongType()), ("balance", MONEY)
    ),
    "bank_branches": _struct(("id", LongType()), ("name", StringType()), ("bank_id", LongType())),
    "city_bank_branches": _struct(
        ("id", LongType()), ("city_id", LongType()), ("bank_branch_id", LongType())
    ),
}

# Parents are listed before their children.
TABLE_ORDER: tuple[str, ...] = (
    "social_states",
    "cities",
    "banks",
    "bank_clients",
    "accounts",
    "cards",
    "bank_branches",
    "city_bank_branches",
)

FEEDS: dict[str, StructType] = {
    "credit_requests": _struct(
        ("seq", LongType()), ("social_state_id", LongType()), ("requested_at", TimestampType())
    ),
    "transfer_requests": _struct(
        ("seq", LongType()),
        ("account_id", LongType()),
        ("card_id", LongType()),
        ("amount", MONEY),
        ("requested_at", TimestampType()),
    ),
    "balance_adjustments": _struct(
        ("seq", LongType()),
        ("account_id", LongType()),
        ("card_id", LongType()),
        ("delta", MONEY),
        ("requested_at", TimestampType()),
    ),
}

# The order in which the rows of all feeds came in. Each row names one request by its seq in its feed.
ARRIVALS = _struct(
    ("arrival_no", LongType()), ("credit_seq", LongType()), ("transfer_seq", LongType()), ("adjustment_seq", LongType())
)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str


# The seven foreign keys; each is required and cascades on delete.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("bank_clients", "social_state_id", "social_states"),
    ForeignKey("accounts", "client_id", "bank_clients"),
    ForeignKey("accounts", "bank_id", "banks"),
    ForeignKey("cards", "account_id", "accounts"),
    ForeignKey("bank_branches", "bank_id", "banks"),
    ForeignKey("city_bank_branches", "city_id", "cities"),
    ForeignKey("city_bank_branches", "bank_branch_id", "bank_branches"),
)

# Columns that may hold each value at most once.
UNIQUE_COLUMNS: dict[str, str] = {
    "cities": "name",
    "banks": "name",
    "social_states": "name",
    "bank_clients": "full_name",
    "cards": "number",
}

# The column that holds a row's name, where a table has one.
NAME_COLUMNS: dict[str, str] = {
    "social_states": "name",
    "cities": "name",
    "banks": "name",
    "bank_clients": "full_name",
    "bank_branches": "name",
}

# Declared widths (varchar(n)); compared after removing trailing spaces.
WIDTHS: dict[tuple[str, str], int] = {
    ("social_states", "name"): 20,
    ("cities", "name"): 20,
    ("banks", "name"): 20,
    ("bank_clients", "full_name"): 20,
    ("cards", "number"): 16,
    ("bank_branches", "name"): 20,
}

# Required non-key columns besides the primary key: every foreign key and the card number.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "bank_clients": ("social_state_id",),
    "accounts": ("client_id", "bank_id"),
    "cards": ("number", "account_id"),
    "bank_branches": ("bank_id",),
    "city_bank_branches": ("city_id", "bank_branch_id"),
}

# Balance of a new account or card when none is given; an explicit NULL stays NULL.
DEFAULT_BALANCE = 0

# Amount the social-state credit adds to each account.
CREDIT_AMOUNT = 10


def foreign_keys_of(table: str) -> tuple[ForeignKey, ...]:
    return tuple(fk for fk in FOREIGN_KEYS if fk.child == table)


def check_table(table: str) -> None:
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; expected one of {', '.join(TABLE_ORDER)}")
