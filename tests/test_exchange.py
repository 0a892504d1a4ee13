"""Databases per bank, and many databases united: the written tables are read back."""

import os

import pytest

from ledgerline.operators import exchange_sql
from ledgerline.operators.merge import MERGED_TABLES
from ledgerline.plans import apply
from ledgerline.schema import FOREIGN_KEYS, NAME_COLUMNS, TABLE_ORDER, TABLES
from ledgerline.sources.tables import read_bank
from tests.conftest import data_root
from tests.helpers import assert_same_rows, d, duck_rows, make_bank, rows_of, small_bank

DATASETS = [x for x in ["sf0.001", "odd"] if os.path.isdir(os.path.join(data_root(), x))]


@pytest.mark.parametrize("dataset", DATASETS)
def test_every_bank_gets_its_own_rows(spark, scratch_dir, dataset):
    root = os.path.join(data_root(), dataset)
    bank = read_bank(spark, root)
    written = apply.export_bank_databases(spark, bank, scratch_dir)
    listed = [(r["database"], table, r["id"]) for table, rows in written.items() for r in rows.select("database", "id").collect()]
    assert_same_rows(listed, duck_rows(exchange_sql.BANK_DATABASES_SQL, root))
    for table, rows in written.items():
        assert rows.drop("database").distinct().exceptAll(bank.table(table)).isEmpty()


def test_one_database_read_back(spark, scratch_dir):
    bank = small_bank(spark)
    apply.export_bank_databases(spark, bank, scratch_dir)
    harbour = apply.read_bank_database(spark, scratch_dir, 2)
    assert {table: sorted(r["id"] for r in rows.collect()) for table, rows in harbour.items()} == {
        "social_states": [3], "cities": [1, 3], "banks": [2], "bank_clients": [1, 3], "accounts": [11, 13],
        "cards": [2, 4], "bank_branches": [3], "city_bank_branches": [3, 5],
    }


def unite_one_by_one(rows):
    """New ids of (table, database, id) and the united rows, taking one source row after another."""
    ids, united = {}, {}
    for table in TABLE_ORDER:
        names, united[table] = {}, {}
        for r in sorted(rows[table], key=lambda r: (r["database"], r["id"])):
            name = r[NAME_COLUMNS[table]] if table in MERGED_TABLES else None
            new = names.get(name) or len(united[table]) + 1
            ids[table, r["database"], r["id"]] = new
            if name is not None:
                names[name] = new
            if new not in united[table]:
                keys = {fk.column: ids.get((fk.parent, r["database"], r[fk.column])) for fk in FOREIGN_KEYS if fk.child == table}
                united[table][new] = {c: v for c, v in r.items() if c != "database"} | keys | {"id": new}
    return ids, united


def check_unite(spark, databases, out):
    given = {table: [r.asDict() for r in rows.collect()] for table, rows in databases.items()}
    expected, united = unite_one_by_one(given)
    found = apply.unite_databases(spark, databases, out)
    assert {(table, r["database"], r["source_id"]): r["id"] for table, rows in found.items() for r in rows.collect()} == expected
    after = read_bank(spark, f"{out}/tables")
    for table, rows in after.items():
        assert sorted((r.asDict() for r in rows.collect()), key=lambda r: r["id"]) == [united[table][i] for i in sorted(united[table])]
    return after


def test_equal_names_unite_and_other_rows_stay_apart(spark, scratch_dir):
    """Made-up databases that both count from 1: shared and missing names, repeated card numbers, a reference to nothing."""
    rows = {
        "social_states": [(1, 1, "retired"), (1, 2, None), (2, 1, None), (2, 2, "retired"), (2, 3, "Retired")],
        "cities": [(1, 1, "Oakford"), (2, 1, "Oakford ")],
        "banks": [(1, 1, "North"), (2, 1, "North")],
        "bank_clients": [(1, 1, "Ada", 2), (2, 1, "Ada", 2), (2, 2, None, 3)],
        "accounts": [(2, 1, 1, 1, d(5)), (1, 1, 1, 1, d(7)), (2, 2, 2, 1, None), (2, 3, 9, 1, d(1))],
        "cards": [(1, 1, "n1", 1, d(1)), (2, 1, "n1", 2, None)],
        "bank_branches": [(1, 1, "Quay", 1), (2, 1, "Quay", 1)],
        "city_bank_branches": [(2, 1, 1, 1), (1, 1, 1, 1)],
    }
    columns = lambda table: "database long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[table])
    databases = {table: spark.createDataFrame(rows[table], columns(table)) for table in TABLES}
    after = check_unite(spark, databases, scratch_dir)
    assert {r["name"] for r in after.social_states.collect()} == {"retired", "Retired", None}
    assert [(r["client_id"], r["balance"]) for r in after.accounts.orderBy("id").collect()] == [(1, d(7)), (1, d(5)), (2, None), (None, d(1))]


@pytest.mark.parametrize("dataset", DATASETS)
def test_exported_databases_unite_again(spark, scratch_dir, dataset):
    bank = read_bank(spark, os.path.join(data_root(), dataset))
    written = apply.export_bank_databases(spark, bank, os.path.join(scratch_dir, "apart"))
    after = check_unite(spark, written, os.path.join(scratch_dir, "united"))
    assert after.accounts.count() == written["accounts"].count()


def test_no_databases(spark, scratch_dir):
    written = apply.export_bank_databases(spark, make_bank(spark), os.path.join(scratch_dir, "apart"))
    assert all(rows.isEmpty() for rows in written.values())
    assert all(rows.isEmpty() for rows in apply.unite_databases(spark, written, os.path.join(scratch_dir, "united")).values())
    assert rows_of(read_bank(spark, os.path.join(scratch_dir, "united", "tables")).cards) == []
