"""Inserting rows into several tables, merging equal names, and seeding: the written tables are read back."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import merge, merge_sql, seeds
from ledgerline.plans import apply
from ledgerline.schema import FOREIGN_KEYS, NAME_COLUMNS, TABLES, UNIQUE_COLUMNS, WIDTHS
from ledgerline.sources.tables import read_bank
from tests.conftest import data_root
from tests.helpers import assert_same_rows, d, duck_rows, rows_of, small_bank

DATASETS = [x for x in ["sf0.001", "odd"] if os.path.isdir(os.path.join(data_root(), x))]


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def insert_one_by_one(bank, offered):
    """Statuses and ids of offered rows, each judged against the rows that are there by then."""
    ids = {name: {r["id"] for r in df.select("id").collect()} for name, df in bank.items()}
    found = {}
    for table, rows in offered.items():
        name = NAME_COLUMNS.get(table)
        taken = {r[name] for r in bank.table(table).select(name).collect()} if table in UNIQUE_COLUMNS else None
        next_id = max(ids[table], default=0) + 1
        for r in sorted(rows, key=lambda r: r["source_id"]):
            new_id = None
            if any(r[fk.column] not in ids[fk.parent] for fk in FOREIGN_KEYS if fk.child == table):
                status = "no_such_parent"
            elif name and r[name] is not None and len(r[name]) > WIDTHS[table, name]:
                status = "too_long"
            elif taken is not None and r[name] in taken:
                status = "duplicate_name"
            else:
                status, new_id, next_id = "ok", next_id, next_id + 1
                if taken is not None:
                    taken.add(r[name])
            found[table, r["source_id"]] = (status, new_id)
    return found


def check_insert(spark, bank, offered, out):
    judged = apply.insert_rows(spark, bank, offered, out)
    expected = insert_one_by_one(bank, {table: _dicts(rows) for table, rows in offered.items()})
    rows = judged.collect()
    assert len(rows) == len(expected) and {(r["table_name"], r["source_id"]): (r["status"], r["id"]) for r in rows} == expected
    written = {table: spark.read.parquet(f"{out}/tables/{table}") for table in offered}
    for table, df in written.items():
        before, accepted = bank.table(table), [r for r in rows if r["table_name"] == table and r["status"] == "ok"]
        assert df.columns == TABLES[table].fieldNames() and df.count() == before.count() + len(accepted)
        assert before.exceptAll(df).isEmpty()
    return {(r["table_name"], r["source_id"]): r for r in rows}, written


def test_each_status_of_inserted_rows(spark, scratch_dir):
    """Made-up rows: names taken before, in the batch and by refused rows; missing parents; long names."""
    bank = small_bank(spark)
    offer = lambda schema, rows: spark.createDataFrame(rows, schema)
    offered = {
        "cities": offer("source_id long, name string", [(5, "New"), (3, "New"), (4, "Oakford"), (9, None), (2, None), (1, "x" * 21), (8, "x" * 20)]),
        "bank_clients": offer(
            "source_id long, full_name string, social_state_id long",
            [(1, "Eve", 99), (2, "Eve", None), (3, "Eve", 1), (4, "Eve", 1), (5, "\U0001f600" * 20, 2), (6, "\U0001f600" * 21, 2)],
        ),
        "accounts": offer("source_id long, client_id long, bank_id long", [(1, 1, 1), (2, 1, 7), (3, 50, 1)]),
        "bank_branches": offer("source_id long, name string, bank_id long", [(1, "Quay", 1), (2, "Quay", 1), (3, "Quay", 9)]),
    }
    rows, written = check_insert(spark, bank, offered, scratch_dir)
    assert [rows["cities", i]["status"] for i in (3, 5, 4, 2, 9, 1, 8)] == ["ok", "duplicate_name", "duplicate_name", "ok", "duplicate_name", "too_long", "ok"]
    assert [rows["bank_clients", i]["status"] for i in range(1, 7)] == ["no_such_parent"] * 2 + ["ok", "duplicate_name", "ok", "too_long"]
    assert [r["balance"] for r in written["accounts"].where("id = 14").collect()] == [d(0)]


@pytest.mark.parametrize("dataset", DATASETS)
def test_rows_offered_again(spark, scratch_dir, dataset):
    bank = read_bank(spark, os.path.join(data_root(), dataset))
    offered = {
        table: df.withColumnRenamed("id", "source_id").withColumn(NAME_COLUMNS[table], F.substring(NAME_COLUMNS[table], 1, 6))
        for table, df in bank.items()
        if table in NAME_COLUMNS
    }
    check_insert(spark, bank, offered, scratch_dir)


@pytest.mark.parametrize("dataset", DATASETS)
def test_merge_keeps_the_laws(spark, scratch_dir, dataset):
    root = os.path.join(data_root(), dataset)
    bank = read_bank(spark, root)
    merges = apply.merge_duplicate_names(spark, bank, scratch_dir)
    assert_same_rows(rows_of(merges), duck_rows(merge_sql.MERGE_DUPLICATE_NAMES_SQL, root))
    after = read_bank(spark, f"{scratch_dir}/tables")
    assert merge.duplicate_names(after).isEmpty()
    gone = {(r["table_name"], r["removed_id"]): r["kept_id"] for r in merges.collect()}
    assert gone
    for table, df in bank.items():
        keys = {fk.column: fk.parent for fk in FOREIGN_KEYS if fk.child == table}
        expected = [
            {c: gone.get((keys.get(c), v), v) for c, v in r.items()} for r in _dicts(df) if (table, r["id"]) not in gone
        ]
        order = lambda r: r["id"]
        assert sorted(_dicts(after.table(table)), key=order) == sorted(expected, key=order)


def test_seeds_depend_on_seed_and_id_alone(spark, scratch_dir):
    bank = small_bank(spark)
    lookups = bank.social_states.where("id <> 2"), bank.cities, bank.banks
    made = apply.seed_tables(spark, bank.with_tables(social_states=lookups[0]), 3000, 7, scratch_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    again = seeds.seed_tables(*(x.repartition(3) for x in lookups), 3000, 7)
    other = seeds.seed_tables(*lookups, 3000, 8)
    spark.conf.set("spark.sql.shuffle.partitions", before)
    order = lambda r: r["id"]
    rows = {table: sorted(_dicts(df), key=order) for table, df in made.items()}
    assert rows == {table: sorted(_dicts(df), key=order) for table, df in again.items()}
    assert rows["accounts"] != sorted(_dicts(other["accounts"]), key=order)
    assert set(rows) == {"bank_clients", "accounts", "cards", "bank_branches", "city_bank_branches"}
    for table in rows:
        assert [r["id"] for r in rows[table]] == list(range(1, 3001)) and made[table].columns == TABLES[table].fieldNames()
    assert rows["cards"][41] == {"id": 42, "number": "number42", "account_id": 42, "balance": d("21000.0000")}
    assert all(1 <= r["client_id"] <= r["id"] and r["balance"] == 1000 * r["id"] for r in rows["accounts"])
    # Every parent is equally likely: counts stay within five standard deviations of their mean.
    for table, column, parents in [("bank_clients", "social_state_id", {1, 3, 4}), ("city_bank_branches", "city_id", {1, 2, 3, 4})]:
        counts = Counter(r[column] for r in rows[table])
        assert set(counts) == parents and all(abs(n - 3000 / len(parents)) < 5 * (3000 / len(parents)) ** 0.5 for n in counts.values())
    halves = Counter(2 * r["client_id"] > r["id"] + 1 for r in rows["accounts"])
    assert abs(halves[True] - halves[False]) < 300
    assert seeds.seed_tables(lookups[0].limit(0), *lookups[1:], 10) == {}
