"""Merging rows that share a name declared unique.

The row with the lowest id stays; whatever pointed at the others points at it
afterwards. Only the pairs of removed and kept ids travel: every foreign key is
remapped by one join with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import FOREIGN_KEYS, NAME_COLUMNS, UNIQUE_COLUMNS
from ledgerline.sources.tables import Bank

#: Tables whose names are unique. Card numbers are unique too, but equal numbers don't make one card.
MERGED_TABLES = tuple(table for table in NAME_COLUMNS if table in UNIQUE_COLUMNS)


def duplicate_names(bank: Bank) -> DataFrame:
    """Every row to remove, with the row that stays for it.

    Names are compared exactly; rows without a name are never merged.

    Returns table_name, removed_id, kept_id and references_moved, the number of
    rows of ``bank`` whose foreign key names the removed row.
    """
    found = []
    for table in MERGED_TABLES:
        rows = bank.table(table).select("id", F.col(NAME_COLUMNS[table]).alias("name")).where("name is not null")
        shared = rows.groupBy("name").agg(F.min("id").alias("kept_id"), F.count("*").alias("rows")).where("rows > 1")
        removed = rows.join(shared, "name").where("id <> kept_id")
        found.append(removed.select(F.lit(table).alias("table_name"), F.col("id").alias("removed_id"), "kept_id"))
    references = [
        bank.table(fk.child).select(F.lit(fk.parent).alias("table_name"), F.col(fk.column).alias("removed_id"))
        for fk in FOREIGN_KEYS
        if fk.parent in MERGED_TABLES
    ]
    moved = reduce(DataFrame.union, references).groupBy("table_name", "removed_id").agg(F.count("*").alias("references_moved"))
    return (
        reduce(DataFrame.union, found)
        .join(moved, ["table_name", "removed_id"], "left")
        .select("table_name", "removed_id", "kept_id", F.coalesce("references_moved", F.lit(0)).alias("references_moved"))
    )


def without_duplicate_names(bank: Bank, merges: DataFrame) -> Bank:
    """The snapshot after the merge; ``merges`` comes from :func:`duplicate_names`.

    No account, card or branch is lost, and foreign keys that name no row stay as they are.
    """
    tables = dict(bank.items())
    of = lambda table: merges.where(F.col("table_name") == table)
    for fk in FOREIGN_KEYS:
        if fk.parent in MERGED_TABLES:
            rows = tables[fk.child]
            kept = of(fk.parent).select(F.col("removed_id").alias(fk.column), "kept_id")
            moved = F.coalesce("kept_id", fk.column).alias(fk.column)
            tables[fk.child] = rows.join(kept, fk.column, "left").select(*[moved if c == fk.column else F.col(c) for c in rows.columns])
    for table in MERGED_TABLES:
        tables[table] = tables[table].join(of(table).select(F.col("removed_id").alias("id")), "id", "left_anti")
    return bank.with_tables(**tables)
