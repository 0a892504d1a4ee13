"""Typed reads of the entity tables and request feeds.

Each table is read with its declared schema (no inference), so a column that
drifts in type fails loudly at the scan instead of silently changing results.
Parquet scans keep predicate pushdown and column pruning: callers select and
filter, and Catalyst pushes both into the reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import ARRIVALS, FEEDS, TABLE_ORDER, TABLES, check_table


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one entity table with its declared schema."""
    check_table(name)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one request feed with its declared schema (redelivered copies included)."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}")
    return spark.read.schema(FEEDS[name]).parquet(table_path(root, name))


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Read the common order in which the requests of all feeds arrived."""
    return spark.read.schema(ARRIVALS).parquet(table_path(root, "request_arrivals"))


@dataclass(frozen=True)
class Bank:
    """One snapshot of the eight entity tables.

    The bundle is immutable: write operations return a new ``Bank`` built with
    :meth:`with_tables`, so a report and the job that feeds it always agree
    on which snapshot they saw.
    """

    social_states: DataFrame
    cities: DataFrame
    banks: DataFrame
    bank_clients: DataFrame
    accounts: DataFrame
    cards: DataFrame
    bank_branches: DataFrame
    city_bank_branches: DataFrame

    def table(self, name: str) -> DataFrame:
        check_table(name)
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Bank":
        for name in tables:
            check_table(name)
        return replace(self, **tables)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def read_bank(spark: SparkSession, root: str) -> Bank:
    """Read all eight entity tables from ``root``."""
    return Bank(**{name: read_table(spark, root, name) for name in TABLE_ORDER})
