"""Splitting a snapshot into one database per bank, and uniting many databases into one.

A set of databases is a dict of the eight tables, each with a column ``database``
beside its own. Ids need to be unique only within a database. All databases are
split or united at once, by joins on database and id; nothing loops over banks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import assign_identity
from ledgerline.operators.merge import MERGED_TABLES
from ledgerline.schema import NAME_COLUMNS, TABLE_ORDER, foreign_keys_of
from ledgerline.sources.tables import Bank

Databases = dict[str, DataFrame]


def bank_databases(bank: Bank) -> Databases:
    """For every bank, the rows that belong to it and those that they refer to, unchanged.

    ``database`` is the bank's id. Accounts without a client, or whose client has
    no social state, are left out with their cards, as are rows of missing banks,
    so that no reference in a database dangles. Clients, social states and cities
    stand in every database that names them.
    """

    def existing(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
        return rows.join(parents.select(F.col("id").alias(column)), column, "left_semi")

    def named_by(children: DataFrame, column: str, parents: DataFrame) -> DataFrame:
        return parents.join(children.select("database", F.col(column).alias("id")).distinct(), "id")

    def belonging(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
        return rows.join(parents.select("database", F.col("id").alias(column)), column)

    banks = bank.banks.withColumn("database", F.col("id"))
    clients = existing(bank.bank_clients, "social_state_id", bank.social_states)
    accounts = belonging(existing(bank.accounts, "client_id", clients), "bank_id", banks)
    branches = belonging(bank.bank_branches, "bank_id", banks)
    bridges = belonging(existing(bank.city_bank_branches, "city_id", bank.cities), "bank_branch_id", branches)
    clients = named_by(accounts, "client_id", clients)
    found = {
        "social_states": named_by(clients, "social_state_id", bank.social_states),
        "cities": named_by(bridges, "city_id", bank.cities),
        "banks": banks,
        "bank_clients": clients,
        "accounts": accounts,
        "cards": belonging(bank.cards, "account_id", accounts),
        "bank_branches": branches,
        "city_bank_branches": bridges,
    }
    return {table: rows.select("database", *bank.table(table).columns) for table, rows in found.items()}


def united_ids(databases: Databases) -> dict[str, DataFrame]:
    """For every row of every table, the id it gets when the databases become one.

    Social states, cities, banks and clients with exactly equal names become one
    row; rows without a name and those of other tables stay apart. A table's ids
    count from 1 in the order of each row's first source by database and id.

    Returns per table: database, source_id, id, and ``first``, which tells the
    source whose values the united row takes.
    """
    ids = {}
    for table, rows in databases.items():
        source = F.struct("database", F.col("id").alias("source_id")).alias("source")
        if table not in MERGED_TABLES:
            numbered = assign_identity(rows.select(source), "source", F.lit(1))
            ids[table] = numbered.select("source.*", "id", F.lit(True).alias("first"))
            continue
        named = rows.select(source, F.col(NAME_COLUMNS[table]).alias("name"))
        firsts = named.where("name is not null").groupBy("name").agg(F.min("source").alias("kept"))
        nameless = named.where("name is null").select("source", F.col("source").alias("kept"))
        led = named.join(firsts, "name").select("source", "kept").unionByName(nameless)
        numbered = assign_identity(led.where("source = kept").select("kept"), "kept", F.lit(1))
        ids[table] = led.join(numbered, "kept").select("source.*", "id", (F.col("source") == F.col("kept")).alias("first"))
    return ids


def united_bank(databases: Databases, ids: dict[str, DataFrame]) -> Bank:
    """The databases as one snapshot; ``ids`` comes from :func:`united_ids`.

    Foreign keys follow the rows they name. One that names no row of its database becomes NULL.
    """
    tables = {}
    for table in TABLE_ORDER:
        columns = [c for c in databases[table].columns if c != "database"]
        own = ids[table].where("first").select("database", F.col("source_id").alias("id"), F.col("id").alias("_id"))
        rows, new = databases[table].join(own, ["database", "id"]), {"id": "_id"}
        for fk in foreign_keys_of(table):
            new[fk.column] = f"_{fk.column}"
            parents = ids[fk.parent].select("database", F.col("source_id").alias(fk.column), F.col("id").alias(new[fk.column]))
            rows = rows.join(parents, ["database", fk.column], "left")
        tables[table] = rows.select(*[F.col(new.get(c, c)).alias(c) for c in columns])
    return Bank(**tables)
