"""Jobs over a folder of banking tables: ``job(spark, root, **parameters)``.

Each job reads the tables it needs from ``root`` with their declared
schemas and returns the result as a DataFrame, leaving the action to the
caller. Parameters default to the values of the bank's routine spot checks
(social state 5, account 1, card 5, the city Velmora).
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import arrivals, guards, integrity, reports, settlement, sketches
from ledgerline.operators import inserts
from ledgerline.plans import apply
from ledgerline.schema import FEEDS
from ledgerline.sources.tables import read_arrivals, read_bank, read_feed
from ledgerline.sources.writer import input_state, work_dir

DEFAULT_CITY = "Velmora"
DEFAULT_STATE_ID = 5
DEFAULT_ACCOUNT_ID = 1
DEFAULT_CARD_ID = 5


def _state(spark: SparkSession, job: str, root: str) -> str:
    """A job's own folder under the shared work folder, the same for every run over ``root``."""
    return os.path.join(work_dir(spark), "ledgerline", job, hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12])


def _out(spark: SparkSession, job: str, root: str, *parameters) -> str:
    """The output folder of a run: another one once the files under ``root`` or the parameters change."""
    given = hashlib.sha1(repr(parameters).encode()).hexdigest()[:8]
    return os.path.join(_state(spark, job, root), f"{input_state(spark, root)}-{given}")


# ---------------------------------------------------------------- reports

def banks_in_city(spark: SparkSession, root: str, city: str | None = DEFAULT_CITY) -> DataFrame:
    return reports.banks_in_city(read_bank(spark, root), city)


def banks_in_city_any_case(spark: SparkSession, root: str, city: str | None = DEFAULT_CITY) -> DataFrame:
    return reports.banks_in_city_any_case(read_bank(spark, root), city)


def card_listing(spark: SparkSession, root: str) -> DataFrame:
    return reports.card_listing(read_bank(spark, root))


def underallocated_accounts(spark: SparkSession, root: str) -> DataFrame:
    return reports.underallocated_accounts(read_bank(spark, root))


def underallocated_accounts_per_account(spark: SparkSession, root: str) -> DataFrame:
    return reports.underallocated_accounts_per_account(read_bank(spark, root))


def cards_per_social_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.cards_per_social_state(read_bank(spark, root))


def cards_per_social_state_sorted(spark: SparkSession, root: str) -> DataFrame:
    return reports.cards_per_social_state_sorted(read_bank(spark, root))


def free_money(spark: SparkSession, root: str) -> DataFrame:
    return reports.free_money(read_bank(spark, root))


def free_money_per_account(spark: SparkSession, root: str) -> DataFrame:
    return reports.free_money_per_account(read_bank(spark, root))


def balances_by_social_state(spark: SparkSession, root: str, state_id: int = DEFAULT_STATE_ID) -> DataFrame:
    return reports.balances_by_social_state(read_bank(spark, root), state_id)


def account_cards(spark: SparkSession, root: str, account_id: int = DEFAULT_ACCOUNT_ID) -> DataFrame:
    return reports.account_cards(read_bank(spark, root), account_id)


def card_position(spark: SparkSession, root: str, card_id: int = DEFAULT_CARD_ID) -> DataFrame:
    return reports.card_position(read_bank(spark, root), card_id)


def banks_per_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.banks_per_city(read_bank(spark, root))


def accounts_without_cards(spark: SparkSession, root: str) -> DataFrame:
    return reports.accounts_without_cards(read_bank(spark, root))


def account_allocation_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_allocation_status(read_bank(spark, root))


def invariant_violations(spark: SparkSession, root: str) -> DataFrame:
    return reports.invariant_violations(read_bank(spark, root))


def client_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_portfolio(read_bank(spark, root))


def bank_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.bank_exposure(read_bank(spark, root))


def social_state_balances(spark: SparkSession, root: str) -> DataFrame:
    return reports.social_state_balances(read_bank(spark, root))


# ---------------------------------------------------------------- integrity

def check_primary_key(spark: SparkSession, root: str, table: str = "accounts") -> DataFrame:
    return integrity.check_primary_key(read_bank(spark, root), table)


def check_unique(spark: SparkSession, root: str, table: str = "bank_clients", column: str = "full_name") -> DataFrame:
    return integrity.check_unique(read_bank(spark, root), table, column)


def check_unique_any_case(
    spark: SparkSession, root: str, table: str = "bank_clients", column: str = "full_name"
) -> DataFrame:
    return integrity.check_unique_any_case(read_bank(spark, root), table, column)


def check_not_null(spark: SparkSession, root: str, table: str = "cards") -> DataFrame:
    return integrity.check_not_null(read_bank(spark, root), table)


def check_length(spark: SparkSession, root: str, table: str = "bank_clients", column: str = "full_name") -> DataFrame:
    return integrity.check_length(read_bank(spark, root), table, column)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(read_bank(spark, root))


def validate_bank_tables(spark: SparkSession, root: str) -> DataFrame:
    return integrity.validate_bank_tables(read_bank(spark, root))


def cascade_delete(
    spark: SparkSession, root: str, table: str = "social_states", ids: tuple[int, ...] = (DEFAULT_STATE_ID,)
) -> DataFrame:
    out = _out(spark, "cascade_delete", root, table, ids)
    return apply.delete_cascading(spark, read_bank(spark, root), table, list(ids), out)["removed"]


def prune_orphans(spark: SparkSession, root: str) -> DataFrame:
    return apply.remove_orphans(spark, read_bank(spark, root), _out(spark, "prune_orphans", root))["removed"]


# ---------------------------------------------------------------- estimates

def approx_distinct_clients_per_bank(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_clients_per_bank(read_bank(spark, root))


def approx_balance_quantiles_per_bank(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_balance_quantiles_per_bank(read_bank(spark, root))


def approx_top_transfer_accounts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return sketches.approx_top_transfer_accounts(read_feed(spark, root, "transfer_requests"), k)


# ---------------------------------------------------------------- balance changes

def credit_social_state(spark: SparkSession, root: str) -> DataFrame:
    requests = read_feed(spark, root, "credit_requests")
    return apply.settle_credits(spark, read_bank(spark, root), requests, _out(spark, "credit_social_state", root))["statuses"]


def credit_before_after(spark: SparkSession, root: str) -> DataFrame:
    return settlement.credit_before_after(read_bank(spark, root), read_feed(spark, root, "credit_requests"))


def transfer_to_cards(spark: SparkSession, root: str) -> DataFrame:
    requests = read_feed(spark, root, "transfer_requests")
    return apply.settle_transfers(spark, read_bank(spark, root), requests, _out(spark, "transfer_to_cards", root))["statuses"]


def transfer_before_after(spark: SparkSession, root: str) -> DataFrame:
    return settlement.transfer_before_after(read_bank(spark, root), read_feed(spark, root, "transfer_requests"))


def transfer_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return settlement.transfer_status_summary(read_bank(spark, root), read_feed(spark, root, "transfer_requests"))


def apply_balance_adjustments(spark: SparkSession, root: str) -> DataFrame:
    requests = read_feed(spark, root, "balance_adjustments")
    return apply.settle_adjustments(spark, read_bank(spark, root), requests, _out(spark, "apply_balance_adjustments", root))["statuses"]


def _settled_together(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    feeds = arrivals.Feeds(**{name: read_feed(spark, root, name) for name in FEEDS}, arrivals=read_arrivals(spark, root))
    return apply.settle_all_feeds(spark, read_bank(spark, root), feeds, _out(spark, "settle_all_feeds", root))


def settle_all_feeds_in_seq(spark: SparkSession, root: str) -> DataFrame:
    """Settle credits, transfers and adjustments together in order of arrival; one status per request."""
    return _settled_together(spark, root)["statuses"].select("feed", "seq", "position", "status")


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer and adjustment that passed when all feeds were settled together, with the balances it left."""
    return arrivals.account_statements(read_bank(spark, root), _settled_together(spark, root)["statuses"])


def guard_account_balance(spark: SparkSession, root: str) -> DataFrame:
    return guards.guard_account_balance(read_bank(spark, root), read_feed(spark, root, "balance_adjustments"))


def guard_card_balance(spark: SparkSession, root: str) -> DataFrame:
    return guards.guard_card_balance(read_bank(spark, root), read_feed(spark, root, "balance_adjustments"))


def bulk_adjust_all_or_nothing(spark: SparkSession, root: str) -> DataFrame:
    requests, out = read_feed(spark, root, "balance_adjustments"), _out(spark, "bulk_adjust", root)
    return apply.bulk_adjust_tables(spark, read_bank(spark, root), requests, out)["changes"]


# ---------------------------------------------------------------- inserts

def insert_cities(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    bank, out = read_bank(spark, root), _out(spark, "insert_cities", root, names)
    return apply.append_rows(spark, bank.cities, lambda: inserts.insert_cities(bank, names), "cities", out)["new"]


def insert_cards(spark: SparkSession, root: str, new_cards: DataFrame) -> DataFrame:
    """Insert cards that carry money. ``new_cards`` must come from files under ``root``, which name the run."""
    return apply.insert_cards(spark, read_bank(spark, root), new_cards, _out(spark, "insert_cards", root))["statuses"]


def insert_rows(spark: SparkSession, root: str, offered: dict[str, DataFrame]) -> DataFrame:
    """Append new rows to several tables. ``offered`` must come from files under ``root``, which name the run."""
    judged = apply.insert_rows(spark, read_bank(spark, root), offered, _out(spark, "insert_rows", root, sorted(offered)))
    return judged.select("table_name", "source_id", "status", "id", "name", "balance")


def merge_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Make names unique again: merge the rows that share one and move what depends on them."""
    return apply.merge_duplicate_names(spark, read_bank(spark, root), _out(spark, "merge_duplicate_names", root))


def export_bank_databases(spark: SparkSession, root: str) -> DataFrame:
    """Write a database of its own for every bank, and list the rows that each holds."""
    written = apply.export_bank_databases(spark, read_bank(spark, root), _out(spark, "bank_databases", root))
    listed = [rows.select(F.col("database").alias("bank_id"), F.lit(table).alias("table_name"), "id") for table, rows in written.items()]
    return reduce(DataFrame.unionByName, listed)


def unite_databases(spark: SparkSession, root: str, databases: dict[str, DataFrame]) -> DataFrame:
    """Unite databases and list every source row's new id. ``databases`` must come from files under ``root``, which name the run."""
    ids = apply.unite_databases(spark, databases, _out(spark, "united_database", root))
    columns = lambda table: [F.col("database").alias("bank_id"), F.lit(table).alias("table_name"), "source_id", "id"]
    return reduce(DataFrame.unionByName, [rows.select(*columns(table)) for table, rows in ids.items()])


def seed_tables(spark: SparkSession, root: str, n: int | None = None, seed: int = 1) -> DataFrame:
    """Write demo data over the given lookup tables, by default as many rows a table as there are accounts."""
    bank = read_bank(spark, root)
    n = bank.accounts.count() if n is None else n
    made = apply.seed_tables(spark, bank, n, seed, _out(spark, "seed_tables", root, n, seed))
    keys = ["social_state_id", "client_id", "bank_id", "account_id", "city_id", "bank_branch_id"]
    listed = spark.createDataFrame([], "table_name string, id long, name string, balance decimal(19,4), " + ", ".join(f"{k} long" for k in keys))
    for table, rows in made.items():
        named = rows.withColumnsRenamed({"full_name": "name", "number": "name"}).withColumn("table_name", F.lit(table))
        listed = listed.unionByName(named, allowMissingColumns=True)
    return listed


def issue_cards(spark: SparkSession, root: str) -> DataFrame:
    bank = read_bank(spark, root)
    return apply.append_rows(spark, bank.cards, lambda: inserts.issue_cards(bank), "cards", _out(spark, "issue_cards", root))["new"]


def open_accounts_for_social_state(
    spark: SparkSession, root: str, state_id: int = DEFAULT_STATE_ID, bank_id: int = 1
) -> DataFrame:
    bank, out = read_bank(spark, root), _out(spark, "open_accounts", root, state_id, bank_id)
    new = lambda: inserts.open_accounts_for_social_state(bank, state_id, bank_id)
    return apply.append_rows(spark, bank.accounts, new, "accounts", out)["new"]


# ---------------------------------------------------------------- batch plans

def ingest_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ledgerline.plans.ingest import ingest_requests as run

    return run(spark, root, out or _out(spark, "ingest_requests", root))


def load_bank_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ledgerline.plans.load import load_bank_tables as run

    return run(spark, root, out or _out(spark, "load_bank_tables", root))


def bank_reports_batch(
    spark: SparkSession, root: str, out: str | None = None, city: str | None = DEFAULT_CITY
) -> DataFrame:
    from ledgerline.plans.reports_batch import bank_reports_batch as run

    return run(spark, root, out or _out(spark, "bank_reports_batch", root, city), city)


def banking_day_close(
    spark: SparkSession, root: str, out: str | None = None, city: str | None = DEFAULT_CITY
) -> DataFrame:
    from ledgerline.plans.apply import banking_day_close as run

    return run(spark, root, out or _out(spark, "banking_day_close", root, city), city)


# ---------------------------------------------------------------- streams

def transfer_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    from ledgerline.streaming.settle import transfer_stream as run

    return run(spark, root, state or _state(spark, "transfer_stream", root))


def credit_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    from ledgerline.streaming.settle import credit_stream as run

    return run(spark, root, state or _state(spark, "credit_stream", root))


def adjustment_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    from ledgerline.streaming.settle import adjustment_stream as run

    return run(spark, root, state or _state(spark, "adjustment_stream", root))


def transfer_volume_hourly(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    from ledgerline.streaming.hourly import transfer_volume_hourly as run

    return run(spark, root, state or _state(spark, "transfer_volume_hourly", root))
