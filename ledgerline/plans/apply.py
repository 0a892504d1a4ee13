"""Write paths of the balance-changing and structural jobs.

Each job reads an input snapshot, computes its result as DataFrames, and
commits the changed tables under an output folder with :func:`commit_once`:
a stopped run is rewritten from the same immutable inputs, and a finished
run is never applied twice. Unchanged tables are copied so every output
folder is a complete snapshot that :func:`read_bank` can open.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.operators import arrivals, cascade, exchange, guards, inserts, merge, seeds, settlement, totals
from ledgerline.plans.ingest import ingest_requests
from ledgerline.plans.reports_batch import write_reports
from ledgerline.schema import TABLE_ORDER, TABLES
from ledgerline.sources.tables import Bank, read_bank, read_feed
from ledgerline.sources.writer import commit_once


def snapshot_tables(bank: Bank) -> dict[str, DataFrame]:
    return {name: bank.table(name) for name in TABLE_ORDER}


def settle_credits(spark: SparkSession, bank: Bank, requests: DataFrame, out: str) -> dict[str, DataFrame]:
    def settle() -> dict[str, DataFrame]:
        result = settlement.credit_social_state(bank, requests)
        return {"statuses": result.statuses, "accounts": result.bank.accounts}

    return commit_once(spark, out, settle)


def settle_transfers(spark: SparkSession, bank: Bank, requests: DataFrame, out: str) -> dict[str, DataFrame]:
    return commit_once(spark, out, lambda: {
        "statuses": settlement.transfer_statuses(bank, requests),
        "cards": lambda written: settlement.credited_cards(bank, written["statuses"]),
    })


def settle_adjustments(spark: SparkSession, bank: Bank, requests: DataFrame, out: str) -> dict[str, DataFrame]:
    return commit_once(spark, out, lambda: {
        "statuses": settlement.adjustment_statuses(bank, requests),
        "accounts": lambda written: settlement.adjusted_bank(bank, written["statuses"]).accounts,
        "cards": lambda written: settlement.adjusted_bank(bank, written["statuses"]).cards,
    })


def settle_all_feeds(spark: SparkSession, bank: Bank, feeds: arrivals.Feeds, out: str) -> dict[str, DataFrame]:
    """Settle all feeds in order of arrival and write the statuses, accounts and cards."""
    return commit_once(spark, out, lambda: {
        "statuses": arrivals.all_statuses(bank, feeds),
        "accounts": lambda written: arrivals.settled_bank(bank, written["statuses"]).accounts,
        "cards": lambda written: arrivals.settled_bank(bank, written["statuses"]).cards,
    })


def bulk_adjust_tables(spark: SparkSession, bank: Bank, requests: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the changes with their verdict, and new accounts and cards only when it is to accept."""

    def change() -> dict[str, DataFrame]:
        found = guards.bulk_adjust(bank, requests)
        if not found.accepted.first()["accepted"]:
            return {"changes": found.changes}
        return {"changes": found.changes, "accounts": found.updated.accounts, "cards": found.updated.cards}

    return commit_once(spark, out, change)


def _without(spark: SparkSession, bank: Bank, find: Callable[[], DataFrame], out: str) -> dict[str, DataFrame]:
    removed = commit_once(spark, os.path.join(out, "removed"), lambda: {"removed": find()})
    rest = commit_once(
        spark, os.path.join(out, "tables"), lambda: snapshot_tables(cascade.without_removed(bank, removed["removed"]))
    )
    return removed | rest


def delete_cascading(spark: SparkSession, bank: Bank, table: str, ids: list[int], out: str) -> dict[str, DataFrame]:
    """Write all eight tables without the deleted rows and their dependents."""
    return _without(spark, bank, lambda: cascade.cascade_delete(bank, table, ids), out)


def remove_orphans(spark: SparkSession, bank: Bank, out: str) -> dict[str, DataFrame]:
    """Write all eight tables without orphaned rows and everything depending on them."""
    return _without(spark, bank, lambda: cascade.prune_orphans(bank), out)


def append_rows(
    spark: SparkSession, table: DataFrame, new: Callable[[], DataFrame], name: str, out: str
) -> dict[str, DataFrame]:
    """Write ``table`` plus the new rows as the next version of ``name``, and the new rows alone."""
    added = commit_once(spark, os.path.join(out, "new"), lambda: {"new": new()})
    return added | commit_once(spark, os.path.join(out, "table"), lambda: {name: table.unionByName(added["new"])})


def insert_cards(spark: SparkSession, bank: Bank, new_cards: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the status of every new card, and the cards table with the accepted ones appended."""
    judged = commit_once(spark, os.path.join(out, "new"), lambda: {"statuses": inserts.insert_cards(bank, new_cards)})
    accepted = judged["statuses"].where(F.col("status") == settlement.OK)
    rows = accepted.select(F.col("card_id").alias("id"), "number", "account_id", "balance")
    return judged | commit_once(spark, os.path.join(out, "table"), lambda: {"cards": bank.cards.unionByName(rows)})


def insert_rows(spark: SparkSession, bank: Bank, offered: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the status of every offered row, and each table with its accepted rows appended."""
    judged = commit_once(spark, os.path.join(out, "new"), lambda: {"judged": inserts.insert_rows(bank, offered)})["judged"]
    appended = lambda table: bank.table(table).unionByName(inserts.accepted_rows(judged, table))
    commit_once(spark, os.path.join(out, "tables"), lambda: {table: appended(table) for table in offered})
    return judged


def merge_duplicate_names(spark: SparkSession, bank: Bank, out: str) -> DataFrame:
    """Write which rows are merged, and all eight tables after the merge."""
    merges = commit_once(spark, os.path.join(out, "merges"), lambda: {"merges": merge.duplicate_names(bank)})["merges"]
    merged = lambda: snapshot_tables(merge.without_duplicate_names(bank, merges))
    commit_once(spark, os.path.join(out, "tables"), merged)
    return merges


def export_bank_databases(spark: SparkSession, bank: Bank, out: str) -> exchange.Databases:
    """Write a database per bank: ``<out>/<table>/database=<bank id>`` holds the bank's rows of a table."""
    return commit_once(spark, out, lambda: exchange.bank_databases(bank), folders_by="database")


def read_bank_database(spark: SparkSession, out: str, bank_id: int) -> Bank:
    """One of the databases that :func:`export_bank_databases` wrote; only its folders are read."""
    schema = lambda table: StructType([*TABLES[table], StructField("database", LongType())])
    tables = {table: spark.read.schema(schema(table)).parquet(os.path.join(out, table)) for table in TABLES}
    return Bank(**{table: rows.where(F.col("database") == bank_id).drop("database") for table, rows in tables.items()})


def unite_databases(spark: SparkSession, databases: exchange.Databases, out: str) -> dict[str, DataFrame]:
    """Write the united database's eight tables, and return the new id of every source row by table."""
    ids = commit_once(spark, os.path.join(out, "ids"), lambda: exchange.united_ids(databases))
    commit_once(spark, os.path.join(out, "tables"), lambda: snapshot_tables(exchange.united_bank(databases, ids)))
    return ids


def seed_tables(spark: SparkSession, bank: Bank, n: int, seed: int, out: str) -> dict[str, DataFrame]:
    """Write five tables of demo data over the bank's social states, cities and banks."""
    return commit_once(spark, out, lambda: seeds.seed_tables(bank.social_states, bank.cities, bank.banks, n, seed))


def refresh_account_totals(spark: SparkSession, earlier: Bank, later: Bank, out: str) -> DataFrame:
    """Write the account totals of ``earlier``, bring them up to date with ``later``, and list what changed."""
    stored = commit_once(spark, os.path.join(out, "earlier"), lambda: {"totals": totals.account_totals(earlier)})["totals"]
    changed = [totals.changed_rows(earlier.table(name), later.table(name)) for name in ("accounts", "cards")]
    found = commit_once(spark, os.path.join(out, "touched"), lambda: {"touched": totals.touched_totals(stored, *changed)})["touched"]
    commit_once(spark, os.path.join(out, "later"), lambda: {"totals": totals.refreshed_totals(stored, found)})
    return totals.total_changes(found)


def banking_day_close(spark: SparkSession, root: str, out_root: str, city: str | None) -> DataFrame:
    """A whole banking day: ingest, credits, transfers, adjustments, snapshot and reports.

    Every step commits its output before the next one reads it, so a run that
    stops resumes at the first uncommitted step, and each step's plan starts
    from files rather than from the whole day's lineage.
    """
    feeds_root = os.path.join(out_root, "feeds")
    ingested = ingest_requests(spark, root, feeds_root)
    clean = os.path.join(feeds_root, "clean")
    bank = read_bank(spark, root)
    summary: list[tuple[str, str, int]] = [
        ("ingest", r["feed"], r["rows_written"]) for r in ingested.collect()
    ]

    credits = settle_credits(spark, bank, read_feed(spark, clean, "credit_requests"), os.path.join(out_root, "credits"))
    bank = bank.with_tables(accounts=credits["accounts"])
    transfers = settle_transfers(
        spark, bank, read_feed(spark, clean, "transfer_requests"), os.path.join(out_root, "transfers")
    )
    bank = bank.with_tables(cards=transfers["cards"])
    adjusted = settle_adjustments(
        spark, bank, read_feed(spark, clean, "balance_adjustments"), os.path.join(out_root, "adjustments")
    )
    bank = bank.with_tables(accounts=adjusted["accounts"], cards=adjusted["cards"])
    for step, result in (("credits", credits), ("transfers", transfers), ("adjustments", adjusted)):
        for status, n in result["statuses"].groupBy("status").count().collect():
            summary.append((step, status, n))

    snapshot_root = os.path.join(out_root, "snapshot")
    commit_once(spark, snapshot_root, lambda: snapshot_tables(bank))
    reports = write_reports(read_bank(spark, snapshot_root), city, os.path.join(out_root, "reports"))
    summary += [("reports", r["report"], r["rows_written"]) for r in reports.collect()]
    return spark.createDataFrame(summary, "step string, name string, rows bigint").orderBy("step", "name")


__all__ = [
    "banking_day_close", "settle_credits", "settle_transfers", "settle_adjustments", "settle_all_feeds",
    "bulk_adjust_tables",
    "delete_cascading", "remove_orphans", "append_rows", "insert_cards", "insert_rows",
    "merge_duplicate_names", "export_bank_databases", "read_bank_database", "unite_databases", "seed_tables", "refresh_account_totals",
]
