"""Balance-changing jobs: social-state credits, transfers and adjustments.

Each job takes a snapshot (:class:`Bank`) and a request feed and returns a
status per distinct ``seq`` plus the updated tables; nothing is changed in
place. The ordered jobs write their validated requests and their statuses
once to the work folder (``spark.checkpoint.dir``), because several branches
and both updated tables read them. Validation is joins,
:mod:`ledgerline.operators.folds` settles what depends on order, and final
balances are the input plus the sum of accepted amounts, an aggregation that
Spark combines map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import dedupe_by_seq
from ledgerline.functions.money import card_totals, money
from ledgerline.operators.folds import INSUFFICIENT, OK, settle_in_order
from ledgerline.schema import CREDIT_AMOUNT, MONEY
from ledgerline.sources.tables import Bank
from ledgerline.sources.writer import materialize

NO_SUCH_ACCOUNT = "no_such_account"
NO_SUCH_CARD = "no_such_card"
NO_SUCH_SOCIAL_STATE = "no_such_social_state"
INVALID_AMOUNT = "invalid_amount"
INVALID_TARGET = "invalid_target"



@dataclass(frozen=True)
class Settlement:
    """Outcome of a balance-changing job: one status per request and the new snapshot."""

    statuses: DataFrame
    bank: Bank


def apply_sums(table: DataFrame, sums: DataFrame, value: str = "balance") -> DataFrame:
    """``table`` with ``sums`` (id, delta) added to ``value``; NULL balances stay NULL."""
    joined = table.join(sums, "id", "left")
    new = F.when(F.col("delta").isNull(), F.col(value)).otherwise(money(F.col(value) + F.col("delta")))
    return joined.select(*[new.alias(c) if c == value else F.col(c) for c in table.columns])


# ---------------------------------------------------------------- credits


def credit_social_state(bank: Bank, requests: DataFrame, amount: int = CREDIT_AMOUNT) -> Settlement:
    """Apply credit requests: each adds ``amount`` to every account of the requested state.

    Credits only raise balances and cards never change, so a state's first
    request decides all of its requests: if some target account is already
    below its cards by more than ``amount`` every request for the state is
    refused, otherwise every one is accepted. That makes the batch fully
    parallel and still equal to applying requests one by one in seq order.
    """
    reqs = dedupe_by_seq(requests).select("seq", "social_state_id")
    states = bank.social_states.select(F.col("id").alias("social_state_id"), F.lit(True).alias("_known")).distinct()
    totals = card_totals(bank.cards).withColumnRenamed("account_id", "id")
    clients = bank.bank_clients.select(F.col("id").alias("client_id"), "social_state_id")
    short = (
        bank.accounts.join(totals, "id", "inner")
        .where((F.col("balance") + F.lit(amount)) < F.col("cards_total"))
        .join(clients, "client_id", "inner")
        .select("social_state_id")
        .distinct()
        .withColumn("_short", F.lit(True))
    )
    statuses = (
        reqs.join(states, "social_state_id", "left")
        .join(short, "social_state_id", "left")
        .select(
            "seq",
            "social_state_id",
            F.when(F.col("_known").isNull(), NO_SUCH_SOCIAL_STATE)
            .when(F.col("_short").isNotNull(), INSUFFICIENT)
            .otherwise(OK)
            .alias("status"),
        )
    )
    credits = credited_accounts(bank, statuses, amount)
    accounts = apply_sums(bank.accounts, credits.select("id", "delta"))
    return Settlement(statuses, bank.with_tables(accounts=accounts))


def credited_accounts(bank: Bank, statuses: DataFrame, amount: int = CREDIT_AMOUNT) -> DataFrame:
    """Accounts reached by ok credits: id, social_state_id, credits and the added delta."""
    per_state = (
        statuses.where(F.col("status") == OK)
        .groupBy("social_state_id")
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    clients = bank.bank_clients.select(F.col("id").alias("client_id"), "social_state_id")
    return (
        bank.accounts.select("id", "client_id")
        .join(clients, "client_id", "inner")
        .join(per_state, "social_state_id", "inner")
        .select("id", "client_id", "social_state_id", "credits",
                money(F.col("credits") * F.lit(amount)).alias("delta"))
    )


def credit_before_after(bank: Bank, requests: DataFrame, amount: int = CREDIT_AMOUNT) -> DataFrame:
    """Per credited account: balance before and after, and the number of ok credits."""
    result = credit_social_state(bank, requests, amount)
    reached = credited_accounts(bank, result.statuses, amount)
    clients = bank.bank_clients.select(F.col("id").alias("client_id"), F.col("full_name").alias("client_name"))
    return (
        reached.join(bank.accounts.select("id", F.col("balance").alias("balance_before")), "id", "inner")
        .join(clients, "client_id", "inner")
        .select(
            F.col("id").alias("account_id"),
            "client_name",
            "social_state_id",
            "balance_before",
            F.col("credits").cast("bigint").alias("credits"),
            money(F.col("balance_before") + F.col("delta")).alias("balance_after"),
        )
    )


# ---------------------------------------------------------------- transfers


def transfer_to_cards(bank: Bank, requests: DataFrame) -> Settlement:
    """Settle account-to-card transfers in seq order, one status per distinct seq.

    Statuses, first match: no_such_account, no_such_card (missing or owned by
    another account), invalid_amount (NULL), insufficient_funds (after the
    credit the account's cards, or that card alone, would exceed the account
    balance), ok. Account balances never change.

    A card with a NULL balance stays NULL: the request adds nothing, and is
    refused only while the account's other cards exceed the balance already.
    """
    statuses = materialize(transfer_statuses(bank, requests), "transfer-statuses")
    return Settlement(statuses, bank.with_tables(cards=credited_cards(bank, statuses)))


def transfer_statuses(bank: Bank, requests: DataFrame) -> DataFrame:
    """The status of every transfer, see :func:`transfer_to_cards`."""
    request_cols = ["seq", "account_id", "card_id", "amount"]
    checked = materialize(checked_transfers(bank, dedupe_by_seq(requests).select(request_cols)), "transfers-checked")
    decided = checked.where(F.col("_pre").isNotNull()).select(*request_cols, F.col("_pre").alias("status"))
    settled = settle_in_order(checked.where(F.col("_pre").isNull())).select(*request_cols, "status")
    return with_missing_accounts(bank, decided).unionByName(settled)


def checked_transfers(bank: Bank, requests: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Transfers with ``_pre``, the status that balances don't change, or else what their settlement needs.

    ``carried`` names more columns of the accounts to add.

    A card brings its account's figures along, so that requests are joined once, by card: a busy account's
    requests don't meet. Where the card isn't the account's, :func:`with_missing_accounts` looks for the account.
    """
    accounts = bank.accounts.select(F.col("id").alias("_owner"), F.col("balance").alias("_balance"), F.lit(True).alias("_acct"), *carried)
    totals = card_totals(bank.cards).select(F.col("account_id").alias("_owner"), "cards_total")
    cards = bank.cards.select(F.col("id").alias("card_id"), F.col("account_id").alias("_owner"), F.col("balance").alias("_card_balance"))
    cards = cards.join(accounts, "_owner", "left").join(totals, "_owner", "left")
    pre = (
        F.when(F.col("_owner").isNull() | ~F.col("_owner").eqNullSafe(F.col("account_id")), NO_SUCH_CARD)
        .when(F.col("_acct").isNull(), NO_SUCH_ACCOUNT)
        .when(F.col("amount").isNull(), INVALID_AMOUNT)
    )
    change = F.when(F.col("_card_balance").isNull(), F.lit(0)).otherwise(-F.col("amount"))
    return requests.join(cards, "card_id", "left").select(
        *requests.columns,
        pre.alias("_pre"),
        F.col("account_id").alias("_account"),
        (F.col("_balance") - F.col("cards_total")).alias("_room"),
        change.cast(MONEY).alias("_change"),
        (F.col("_balance") - F.col("_card_balance")).alias("_card_room"),
        *carried,
    )


def with_missing_accounts(bank: Bank, decided: DataFrame) -> DataFrame:
    """Decided requests whose ``status`` names the account where that is missing, not only the card."""
    known = bank.accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_acct")).distinct()
    missing = (F.col("status") == NO_SUCH_CARD) & F.col("_acct").isNull()
    status = F.when(missing, NO_SUCH_ACCOUNT).otherwise(F.col("status"))
    return decided.join(known, "account_id", "left").select(*[status.alias(c) if c == "status" else c for c in decided.columns])


def credited_cards(bank: Bank, statuses: DataFrame) -> DataFrame:
    """Cards plus the sum of their ok transfer amounts."""
    sums = (
        statuses.where(F.col("status") == OK)
        .groupBy(F.col("card_id").alias("id"))
        .agg(F.sum("amount").alias("delta"))
    )
    return apply_sums(bank.cards, sums)


def transfer_before_after(bank: Bank, requests: DataFrame) -> DataFrame:
    """Per card with ok transfers: balance before and after beside the unchanged account balance."""
    per_card = (
        transfer_statuses(bank, requests)
        .where(F.col("status") == OK)
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("transfers"), money(F.sum("amount")).alias("amount_total"))
    )
    cards = bank.cards.select(F.col("id").alias("card_id"), "account_id", F.col("balance").alias("card_before"))
    accounts = bank.accounts.select(F.col("id").alias("account_id"), "client_id", F.col("balance").alias("account_money"))
    clients = bank.bank_clients.select(F.col("id").alias("client_id"), F.col("full_name").alias("client"))
    return (
        per_card.join(cards, "card_id", "inner")
        .join(accounts, "account_id", "inner")
        .join(clients, "client_id", "left")
        .select(
            "card_id",
            "account_id",
            "client",
            "account_money",
            "card_before",
            F.col("transfers").cast("bigint").alias("transfers"),
            "amount_total",
            money(F.col("card_before") + F.col("amount_total")).alias("card_after"),
        )
    )


def transfer_status_summary(bank: Bank, requests: DataFrame) -> DataFrame:
    """Transfer outcomes per (bank, status): request count and non-NULL amount total."""
    statuses = transfer_statuses(bank, requests)
    accounts = bank.accounts.select(F.col("id").alias("account_id"), "bank_id")
    return (
        statuses.join(accounts, "account_id", "left")
        .groupBy("bank_id", "status")
        .agg(F.count(F.lit(1)).alias("requests"), money(F.sum("amount")).alias("amount_total"))
    )


# ---------------------------------------------------------------- adjustments


def apply_balance_adjustments(bank: Bank, requests: DataFrame) -> Settlement:
    """Apply single-balance adjustments in seq order, each guarded by the card rule.

    Status: invalid_target (both or neither target set), no_such_account /
    no_such_card, invalid_amount (NULL delta), insufficient_funds (the
    account's balance would drop below its cards' non-NULL total), ok.
    Adjustments of cards whose account is missing, and of NULL balances, can
    never fail.
    """
    statuses = materialize(adjustment_statuses(bank, requests), "adjustment-statuses")
    return Settlement(statuses, adjusted_bank(bank, statuses))


def adjustment_statuses(bank: Bank, requests: DataFrame) -> DataFrame:
    """The status of every adjustment, see :func:`apply_balance_adjustments`."""
    request_cols = ["seq", "account_id", "card_id", "delta"]
    checked = materialize(checked_adjustments(bank, dedupe_by_seq(requests).select(request_cols)), "adjustments-checked")
    decided = checked.where(F.col("_pre").isNotNull()).select(*request_cols, F.col("_pre").alias("status"))
    settled = settle_in_order(checked.where(F.col("_pre").isNull())).select(*request_cols, "status")
    return decided.unionByName(settled)


def checked_adjustments(bank: Bank, requests: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Adjustments with ``_pre``, the status that balances don't change, or else what their settlement needs.

    ``carried`` names more columns of the accounts to add.
    """
    accounts = bank.accounts.select(
        F.col("id").alias("_account"), F.col("balance").alias("_balance"), F.lit(True).alias("_acct"), *carried
    )
    cards = bank.cards.select(
        F.col("id").alias("card_id"), F.col("account_id").alias("_owner"), F.col("balance").alias("_card_balance"),
        F.lit(True).alias("_card"),
    )
    totals = card_totals(bank.cards).select(F.col("account_id").alias("_account"), "cards_total")
    is_account = F.col("account_id").isNotNull() & F.col("card_id").isNull()
    is_card = F.col("card_id").isNotNull() & F.col("account_id").isNull()
    pre = (
        F.when(~(is_account | is_card), INVALID_TARGET)
        .when(is_account & F.col("_acct").isNull(), NO_SUCH_ACCOUNT)
        .when(is_card & F.col("_card").isNull(), NO_SUCH_CARD)
        .when(F.col("delta").isNull(), INVALID_AMOUNT)
        .when(is_card & (F.col("_acct").isNull() | F.col("_card_balance").isNull()), OK)
    )
    return (
        requests.join(cards, "card_id", "left")
        .withColumn("_account", F.when(is_account, F.col("account_id")).otherwise(F.col("_owner")))
        .join(accounts, "_account", "left")
        .join(totals, "_account", "left")
        .select(
            *requests.columns,
            pre.alias("_pre"),
            "_account",
            (F.col("_balance") - F.col("cards_total")).alias("_room"),
            F.when(is_account, F.col("delta")).otherwise(-F.col("delta")).cast(MONEY).alias("_change"),
            F.lit(None).cast(MONEY).alias("_card_room"),
            *carried,
        )
    )


def adjusted_bank(bank: Bank, statuses: DataFrame) -> Bank:
    """The snapshot with every ok adjustment's delta added to its account or card."""
    ok = statuses.where(F.col("status") == OK)
    account_sums = (
        ok.where(F.col("card_id").isNull()).groupBy(F.col("account_id").alias("id")).agg(F.sum("delta").alias("delta"))
    )
    card_sums = (
        ok.where(F.col("account_id").isNull()).groupBy(F.col("card_id").alias("id")).agg(F.sum("delta").alias("delta"))
    )
    return bank.with_tables(
        accounts=apply_sums(bank.accounts, account_sums), cards=apply_sums(bank.cards, card_sums)
    )
