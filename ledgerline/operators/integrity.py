"""Constraint checks over the entity tables.

Spark does not enforce primary, unique or foreign keys on Parquet tables, so
every declared constraint (see :mod:`ledgerline.schema`) is checked here as a
query returning one row per violation; an empty result means the data is
valid. All checks are grouped aggregations or anti/semi joins: repeated
values are found with a partial aggregation per value, never with a
per-value window that would gather a hot value in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import case_blind, trimmed_length
from ledgerline.schema import (
    FOREIGN_KEYS,
    REQUIRED_COLUMNS,
    TABLE_ORDER,
    UNIQUE_COLUMNS,
    WIDTHS,
    check_table,
    foreign_keys_of,
)
from ledgerline.sources.tables import Bank


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else empty


def check_primary_key(bank: Bank, table: str) -> DataFrame:
    """Ids that are NULL or held by more than one row, with their row counts."""
    check_table(table)
    return (
        bank.table(table)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("id").isNull() | (F.col("occurrences") > 1))
    )


def _unique_column(table: str, column: str) -> None:
    check_table(table)
    if UNIQUE_COLUMNS.get(table) != column:
        allowed = ", ".join(f"{t}.{c}" for t, c in UNIQUE_COLUMNS.items())
        raise ValueError(f"{table}.{column} is not declared unique; expected one of {allowed}")


def _repeats(df: DataFrame, key: Column) -> DataFrame:
    return (
        # Only values that repeat bring their ids along.
        _rows_with_repeated(df.select(key.alias("value"), "id"), "value")
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.array_sort(F.collect_list("id")).alias("ids"),
        )
    )


def check_unique(bank: Bank, table: str, column: str) -> DataFrame:
    """Values of a unique column held by two or more rows, compared exactly."""
    _unique_column(table, column)
    return _repeats(bank.table(table), F.col(column))


def check_unique_any_case(bank: Bank, table: str, column: str) -> DataFrame:
    """Values that collide once case and trailing spaces are ignored."""
    _unique_column(table, column)
    return _repeats(bank.table(table), case_blind(column))


def check_not_null(bank: Bank, table: str) -> DataFrame:
    """Rows missing a required value (any foreign key, or a card number)."""
    check_table(table)
    df = bank.table(table)
    frames = [
        df.where(F.col(c).isNull()).select("id", F.lit(c).alias("column_name"))
        for c in REQUIRED_COLUMNS.get(table, ())
    ]
    empty = df.select("id", F.lit("").alias("column_name")).limit(0)
    return _union(frames, empty)


def check_length(bank: Bank, table: str, column: str) -> DataFrame:
    """Values longer than the declared width after removing trailing spaces."""
    check_table(table)
    if (table, column) not in WIDTHS:
        raise ValueError(f"{table}.{column} has no declared width")
    limit = WIDTHS[(table, column)]
    return (
        bank.table(table)
        .select("id", F.col(column).alias("value"), trimmed_length(column).cast("bigint").alias("length"))
        .where(F.col("length") > limit)
    )


def check_foreign_keys(bank: Bank) -> DataFrame:
    """Rows whose non-NULL foreign key names no parent row, along all seven keys."""
    frames = []
    for fk in FOREIGN_KEYS:
        parent = bank.table(fk.parent).select(F.col("id").alias("_parent"))
        child = bank.table(fk.child)
        frames.append(
            child.where(F.col(fk.column).isNotNull())
            .join(parent, F.col(fk.column) == F.col("_parent"), "left_anti")
            .select(
                F.lit(fk.child).alias("child_table"),
                F.lit(fk.column).alias("column_name"),
                F.col("id").alias("child_id"),
                F.col(fk.column).alias("missing_id"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def _violation(df: DataFrame, table: str, rule: str, column: str, value: Column | None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col("id").cast("bigint").alias("id"),
        (F.lit(None) if value is None else value).cast("string").alias("value"),
    )


def _rows_with_repeated(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` value is held by another row; NULL counts when held twice."""
    repeated = (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col(column).alias("_v"))
    )
    return df.join(repeated, df[column].eqNullSafe(repeated["_v"]), "left_semi")


def constraint_violations(bank: Bank, table: str) -> DataFrame:
    """Every violated declared constraint of one table, one row per violation."""
    check_table(table)
    df = bank.table(table)
    frames = [
        _violation(df.where("id is null"), table, "primary_key", "id", None),
        _violation(_rows_with_repeated(df.where("id is not null"), "id"), table, "primary_key", "id", None),
    ]
    for column in REQUIRED_COLUMNS.get(table, ()):
        frames.append(_violation(df.where(F.col(column).isNull()), table, "not_null", column, None))
    for (t, column), limit in WIDTHS.items():
        if t == table:
            frames.append(
                _violation(df.where(trimmed_length(column) > limit), table, "length", column, F.col(column))
            )
    if table in UNIQUE_COLUMNS:
        column = UNIQUE_COLUMNS[table]
        frames.append(_violation(_rows_with_repeated(df, column), table, "unique", column, F.col(column)))
    for fk in foreign_keys_of(table):
        parent = bank.table(fk.parent).select(F.col("id").alias("_parent"))
        dangling = df.where(F.col(fk.column).isNotNull()).join(
            parent, F.col(fk.column) == F.col("_parent"), "left_anti"
        )
        frames.append(_violation(dangling, table, "foreign_key", fk.column, F.col(fk.column)))
    return reduce(DataFrame.unionByName, frames)


def validate_bank_tables(bank: Bank) -> DataFrame:
    """The integrity report over all eight tables: one row per violation."""
    return reduce(DataFrame.unionByName, [constraint_violations(bank, t) for t in TABLE_ORDER])
