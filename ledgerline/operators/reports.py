"""The standard reports and the account, client, bank and state summaries.

Every report is a pure function of a :class:`~ledgerline.sources.Bank`
snapshot. Shared shape:

* Card money is summed per account first (:func:`card_totals`), a partial
  aggregation that turns the largest table into one row per account before
  any join, so a join on account id never meets a hot key.
* Existence rules ("the client exists") are semi joins, so a parent can never
  multiply child rows.
* Lookup tables (banks, cities, social states) are small; Catalyst broadcasts
  them under ``spark.sql.autoBroadcastJoinThreshold``, which is checked
  against their measured size, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import card_totals, money
from ledgerline.functions.text import case_blind
from ledgerline.sources.tables import Bank


def _existing_accounts(bank: Bank) -> DataFrame:
    """Accounts whose client exists, with the client's name."""
    clients = bank.bank_clients.select(F.col("id").alias("client_id"), "full_name")
    return bank.accounts.join(clients, "client_id", "inner")


def _banks_linked_to_cities(bank: Bank, city_match: Column) -> DataFrame:
    cities = bank.cities.where(city_match).select(F.col("id").alias("city_id"))
    links = bank.city_bank_branches.join(cities, "city_id", "left_semi").select(
        F.col("bank_branch_id").alias("id")
    )
    branches = bank.bank_branches.join(links, "id", "left_semi").select(
        F.col("bank_id").alias("id")
    )
    return bank.banks.join(branches, "id", "left_semi").select("name").distinct()


def banks_in_city(bank: Bank, city: str | None) -> DataFrame:
    """Distinct bank names with a branch in the city named exactly ``city``."""
    return _banks_linked_to_cities(bank, F.col("name") == F.lit(city).cast("string"))


def banks_in_city_any_case(bank: Bank, city: str | None) -> DataFrame:
    """As :func:`banks_in_city`, matching the city name case- and trailing-space-blind."""
    return _banks_linked_to_cities(
        bank, case_blind("name") == case_blind(F.lit(city).cast("string"))
    )


def card_listing(bank: Bank) -> DataFrame:
    """Every card whose account, client and bank exist: owner, balance, bank."""
    accounts = _existing_accounts(bank).select(
        F.col("id").alias("account_id"), "bank_id", "full_name"
    )
    banks = bank.banks.select(F.col("id").alias("bank_id"), F.col("name").alias("bank"))
    return (
        bank.cards.select("account_id", "balance")
        .join(accounts, "account_id", "inner")
        .join(banks, "bank_id", "inner")
        .select(F.col("full_name").alias("client_name"), "balance", "bank")
    )


def _accounts_with_cards(bank: Bank) -> DataFrame:
    return _existing_accounts(bank).join(
        card_totals(bank.cards).withColumnRenamed("account_id", "id"), "id", "inner"
    )


def underallocated_accounts(bank: Bank) -> DataFrame:
    """Groups of (balance, client name) whose cards hold strictly less than the balance.

    Accounts are grouped by balance and client name, not by account, so one
    client's equal-balance accounts pool their cards (and so do namesakes).
    """
    grouped = _accounts_with_cards(bank).groupBy("balance", "full_name").agg(
        money(F.sum("cards_total")).alias("cards_balance")
    )
    return grouped.where(F.col("cards_balance") < F.col("balance")).select(
        F.col("full_name").alias("client"),
        "cards_balance",
        F.col("balance").alias("account_balance"),
    )


def underallocated_accounts_per_account(bank: Bank) -> DataFrame:
    """Each account with cards whose cards hold strictly less than its balance."""
    return (
        _accounts_with_cards(bank)
        .where(F.col("cards_total") < F.col("balance"))
        .select(
            F.col("id").alias("account_id"),
            F.col("full_name").alias("client"),
            F.col("cards_total").alias("cards_balance"),
            F.col("balance").alias("account_balance"),
        )
    )


def _cards_per_state_id(bank: Bank) -> DataFrame:
    """Card count per social_state_id, counting only fully linked cards.

    Counts are pre-aggregated at every hop (cards per account, per client, per
    state) so each join sees at most one row per key.
    """
    per_account = bank.cards.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    per_client = (
        bank.accounts.select(F.col("id").alias("account_id"), "client_id")
        .join(per_account, "account_id", "inner")
        .groupBy("client_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        bank.bank_clients.select(F.col("id").alias("client_id"), "social_state_id")
        .join(per_client, "client_id", "inner")
        .groupBy("social_state_id")
        .agg(F.sum("n").alias("n"))
    )


def cards_per_social_state(bank: Bank) -> DataFrame:
    """Card count per distinct social state name; states sharing a name merge."""
    counts = _cards_per_state_id(bank).withColumnRenamed("social_state_id", "id")
    return (
        bank.social_states.join(counts, "id", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("cards_count"))
        .select(F.col("name").alias("social_state"), "cards_count")
    )


def cards_per_social_state_sorted(bank: Bank) -> DataFrame:
    """Card count per social state row, sorted by name (binary order, NULL first)."""
    counts = _cards_per_state_id(bank).withColumnRenamed("social_state_id", "id")
    return (
        bank.social_states.join(counts, "id", "left")
        .select(
            F.col("name").alias("social_state"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("cards_count"),
        )
        .orderBy(F.col("social_state").asc_nulls_first())
    )


def _free_money(bank: Bank) -> DataFrame:
    totals = card_totals(bank.cards).withColumnRenamed("account_id", "id")
    return _existing_accounts(bank).join(totals, "id", "left").select(
        F.col("id").alias("account_id"),
        F.col("full_name").alias("client"),
        money(F.col("balance") - F.col("cards_total")).alias("free_money"),
    )


def free_money(bank: Bank) -> DataFrame:
    """Distinct (client name, free money) pairs; empty when there are no cards at all.

    The report is defined over accounts joined with the whole cards table
    without a condition; the only visible effect of that join is that an
    empty cards table empties the report, which an uncorrelated EXISTS
    reproduces without building the product.
    """
    return (
        _free_money(bank)
        .select("client", "free_money")
        .where(bank.cards.select(F.lit(1)).exists())
        .distinct()
    )


def free_money_per_account(bank: Bank) -> DataFrame:
    """Free money (balance minus card total) of every account whose client exists."""
    return _free_money(bank)


def balances_by_social_state(bank: Bank, state_id: int) -> DataFrame:
    """Account balances of the clients of one social state."""
    state = bank.social_states.where(F.col("id") == F.lit(state_id)).select(
        F.col("id").alias("social_state_id")
    )
    clients = (
        bank.bank_clients.where(F.col("social_state_id") == F.lit(state_id))
        .join(state, "social_state_id", "left_semi")
        .select(F.col("id").alias("client_id"), "full_name")
    )
    return bank.accounts.join(clients, "client_id", "inner").select(
        F.col("full_name").alias("client_name"), "balance"
    )


def _key_of(df: DataFrame, key: str, column: str, value: int) -> Column:
    """The ``column`` of the row whose ``key`` equals ``value``, as a scalar subquery.

    Filtering a second table by this value lets Parquet skip row groups
    there too; keys are unique, so the subquery has one value at most.
    """
    return df.where(F.col(key) == F.lit(value)).select(F.max(column)).scalar()


def account_cards(bank: Bank, account_id: int) -> DataFrame:
    """One account's cards beside the owner's name and the account balance."""
    owner = _key_of(bank.accounts, "id", "client_id", account_id)
    clients = bank.bank_clients.where(F.col("id") == owner).select(F.col("id").alias("client_id"), "full_name")
    account = (
        bank.accounts.where(F.col("id") == F.lit(account_id))
        .join(clients, "client_id", "inner")
        .select(F.col("id").alias("account_id"), "full_name", F.col("balance").alias("account_money"))
    )
    cards = bank.cards.where(F.col("account_id") == F.lit(account_id)).select(
        "account_id", F.col("balance").alias("card_balance")
    )
    return cards.join(account, "account_id", "inner").select(
        F.col("full_name").alias("client"), "account_money", "card_balance"
    )


def card_position(bank: Bank, card_id: int) -> DataFrame:
    """One card's balance beside its account's balance."""
    card = bank.cards.where(F.col("id") == F.lit(card_id)).select(
        F.col("id").alias("card_id"), "account_id", F.col("balance").alias("card_balance")
    )
    accounts = bank.accounts.where(F.col("id") == _key_of(bank.cards, "id", "account_id", card_id)).select(
        F.col("id").alias("account_id"), F.col("balance").alias("account_balance")
    )
    return card.join(accounts, "account_id", "inner").select(
        "account_balance", "card_id", "card_balance"
    )


def banks_per_city(bank: Bank) -> DataFrame:
    """Distinct existing branches and banks linked to every city."""
    links = bank.city_bank_branches.select("city_id", F.col("bank_branch_id").alias("branch_id")).distinct()
    branches = bank.bank_branches.select(F.col("id").alias("branch_id"), "bank_id")
    banks = bank.banks.select(F.col("id").alias("bank_id"), F.lit(True).alias("bank_exists"))
    linked = links.join(branches, "branch_id", "inner").join(banks, "bank_id", "left")
    branch_counts = linked.groupBy("city_id").agg(F.count(F.lit(1)).alias("branches_count"))
    bank_counts = (
        linked.where(F.col("bank_exists"))
        .select("city_id", "bank_id")
        .distinct()
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("banks_count"))
    )
    return (
        bank.cities.select(F.col("id").alias("city_id"), F.col("name").alias("city"))
        .join(branch_counts, "city_id", "left")
        .join(bank_counts, "city_id", "left")
        .select(
            "city_id",
            "city",
            F.coalesce("banks_count", F.lit(0)).cast("bigint").alias("banks_count"),
            F.coalesce("branches_count", F.lit(0)).cast("bigint").alias("branches_count"),
        )
    )


def accounts_without_cards(bank: Bank) -> DataFrame:
    """Accounts that no card names."""
    cards = bank.cards.select(F.col("account_id").alias("id"))
    return bank.accounts.join(cards, "id", "left_anti").select(
        F.col("id").alias("account_id"), "client_id", "bank_id", "balance"
    )


def account_allocation_status(bank: Bank) -> DataFrame:
    """Classify each account as no_cards, unknown, below, equal or above its balance."""
    totals = card_totals(bank.cards).withColumnRenamed("account_id", "id")
    joined = bank.accounts.join(totals, "id", "left").withColumn(
        "cards_count", F.coalesce(F.col("cards_count"), F.lit(0)).cast("bigint")
    )
    allocation = (
        F.when(F.col("cards_count") == 0, "no_cards")
        .when(F.col("balance").isNull() | F.col("cards_total").isNull(), "unknown")
        .when(F.col("cards_total") < F.col("balance"), "below")
        .when(F.col("cards_total") == F.col("balance"), "equal")
        .otherwise("above")
    )
    return joined.select(
        F.col("id").alias("account_id"), "balance", "cards_count", "cards_total", allocation.alias("allocation")
    )


def invariant_violations(bank: Bank) -> DataFrame:
    """Accounts whose cards together hold strictly more than the account balance."""
    totals = card_totals(bank.cards).withColumnRenamed("account_id", "id")
    return (
        bank.accounts.join(totals, "id", "inner")
        .where(F.col("cards_total") > F.col("balance"))
        .select(
            F.col("id").alias("account_id"),
            "balance",
            "cards_total",
            money(F.col("cards_total") - F.col("balance")).alias("excess"),
        )
    )


def client_portfolio(bank: Bank) -> DataFrame:
    """Per client: account count, total balance, card count and card total."""
    totals = card_totals(bank.cards).withColumnRenamed("account_id", "id")
    per_client = (
        bank.accounts.join(totals, "id", "left")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("accounts_count"),
            money(F.sum("balance")).alias("total_balance"),
            F.sum("cards_count").alias("cards_count"),
            money(F.sum("cards_total")).alias("cards_total"),
        )
    )
    return (
        bank.bank_clients.select(F.col("id").alias("client_id"), "full_name")
        .join(per_client, "client_id", "left")
        .select(
            "client_id",
            "full_name",
            F.coalesce("accounts_count", F.lit(0)).cast("bigint").alias("accounts_count"),
            "total_balance",
            F.coalesce("cards_count", F.lit(0)).cast("bigint").alias("cards_count"),
            "cards_total",
        )
    )


def bank_exposure(bank: Bank) -> DataFrame:
    """Per bank: accounts, distinct clients, balances, card totals, branches, cities."""
    totals = card_totals(bank.cards).withColumnRenamed("account_id", "id")
    per_bank = (
        bank.accounts.join(totals, "id", "left")
        .groupBy("bank_id")
        .agg(
            F.count(F.lit(1)).alias("accounts_count"),
            F.count_distinct("client_id").alias("clients_count"),
            money(F.sum("balance")).alias("total_balance"),
            money(F.sum("cards_total")).alias("cards_total"),
        )
    )
    branches = bank.bank_branches.groupBy("bank_id").agg(F.count(F.lit(1)).alias("branches_count"))
    cities = (
        bank.city_bank_branches.join(
            bank.cities.select(F.col("id").alias("city_id")), "city_id", "left_semi"
        )
        .join(
            bank.bank_branches.select(F.col("id").alias("bank_branch_id"), "bank_id"),
            "bank_branch_id",
            "inner",
        )
        .select("bank_id", "city_id")
        .distinct()
        .groupBy("bank_id")
        .agg(F.count(F.lit(1)).alias("cities_count"))
    )
    return (
        bank.banks.select(F.col("id").alias("bank_id"), F.col("name").alias("bank"))
        .join(per_bank, "bank_id", "left")
        .join(branches, "bank_id", "left")
        .join(cities, "bank_id", "left")
        .select(
            "bank_id",
            "bank",
            F.coalesce("accounts_count", F.lit(0)).cast("bigint").alias("accounts_count"),
            F.coalesce("clients_count", F.lit(0)).cast("bigint").alias("clients_count"),
            "total_balance",
            "cards_total",
            F.coalesce("branches_count", F.lit(0)).cast("bigint").alias("branches_count"),
            F.coalesce("cities_count", F.lit(0)).cast("bigint").alias("cities_count"),
        )
    )


def social_state_balances(bank: Bank) -> DataFrame:
    """Per social state: clients, their accounts, total balance and cards."""
    per_account = bank.cards.groupBy("account_id").agg(F.count(F.lit(1)).alias("cards_count"))
    per_client = (
        bank.accounts.join(per_account.withColumnRenamed("account_id", "id"), "id", "left")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("accounts_count"),
            F.sum("balance").alias("total_balance"),
            F.sum("cards_count").alias("cards_count"),
        )
    )
    per_state = (
        bank.bank_clients.select(F.col("id").alias("client_id"), "social_state_id")
        .join(per_client, "client_id", "left")
        .groupBy("social_state_id")
        .agg(
            F.count(F.lit(1)).alias("clients_count"),
            F.sum("accounts_count").alias("accounts_count"),
            money(F.sum("total_balance")).alias("total_balance"),
            F.sum("cards_count").alias("cards_count"),
        )
    )
    return (
        bank.social_states.select(F.col("id").alias("social_state_id"), F.col("name").alias("social_state"))
        .join(per_state, "social_state_id", "left")
        .select(
            "social_state_id",
            "social_state",
            F.coalesce("clients_count", F.lit(0)).cast("bigint").alias("clients_count"),
            F.coalesce("accounts_count", F.lit(0)).cast("bigint").alias("accounts_count"),
            "total_balance",
            F.coalesce("cards_count", F.lit(0)).cast("bigint").alias("cards_count"),
        )
    )
