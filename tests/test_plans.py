import datetime
import glob
import os

from pyspark.sql import functions as F

from ledgerline.functions.keys import assign_identity
from ledgerline.operators import integrity, reports
from ledgerline.plans import jobs
from ledgerline.plans.apply import delete_cascading, remove_orphans, snapshot_tables
from ledgerline.sources.tables import read_bank, read_feed
from tests.conftest import data_root
from tests.helpers import assert_same_rows, d, edge_bank, rows_of


def _root(name="odd"):
    path = os.path.join(data_root(), name)
    return path if os.path.isdir(path) else os.path.join(data_root(), "sf0.001")


def test_ingest_requests(spark, scratch_dir):
    root = _root()
    stats = {r[0]: r[1:] for r in rows_of(jobs.ingest_requests(spark, root, scratch_dir))}
    for feed, (read, written, repeats, quarantined) in stats.items():
        assert read == written + repeats + quarantined
        raw = read_feed(spark, root, feed)
        assert written == raw.where("seq is not null").select("seq").distinct().count()
        clean = spark.read.parquet(os.path.join(scratch_dir, "clean", feed))
        assert clean.count() == clean.select("seq").distinct().count()
    again = {r[0]: r[1:] for r in rows_of(jobs.ingest_requests(spark, root, scratch_dir))}
    assert again == stats


def test_ingest_quarantines_rows_as_they_came(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "out")
    for feed in ("credit_requests", "balance_adjustments"):
        read_feed(spark, _root("sf0.001"), feed).write.parquet(os.path.join(root, f"{feed}.parquet"))
    # Amounts made up for the test: one keeps its value, one has too many decimals, one is no number.
    rows = [("1", 1, 1, "2.50"), ("2", 1, 1, "0.12345"), ("3", 1, 1, "ten"), (None, 1, 1, "1")]
    raw = spark.createDataFrame(rows, "seq string, account_id long, card_id long, amount string")
    raw.withColumn("requested_at", F.lit("2026-06-01 00:00:00")).write.parquet(os.path.join(root, "transfer_requests.parquet"))
    stats = {r[0]: r[1:] for r in rows_of(jobs.ingest_requests(spark, root, out))}
    assert stats["transfer_requests"] == (4, 1, 0, 3)
    bad = spark.read.parquet(os.path.join(out, "quarantine", "transfer_requests"))
    assert {(r.row.seq, r.row.amount, *r.reasons) for r in bad.collect()} == {
        ("2", "0.12345", "bad_amount"), ("3", "ten", "bad_amount"), (None, "1", "null_seq")}


def test_load_bank_tables(spark, scratch_dir):
    root = _root()
    stats = rows_of(jobs.load_bank_tables(spark, root, scratch_dir))
    assert all(read == kept + bad for _, read, kept, bad in stats)
    clean = read_bank(spark, os.path.join(scratch_dir, "clean"))
    assert rows_of(integrity.validate_bank_tables(clean)) == []


def test_bank_reports_batch(spark, scratch_dir):
    root = _root("sf0.001")
    out = rows_of(jobs.bank_reports_batch(spark, root, scratch_dir))
    bank = read_bank(spark, root)
    expected = {"banks_in_city": reports.banks_in_city(bank, jobs.DEFAULT_CITY).count(),
                "card_listing": reports.card_listing(bank).count(),
                "free_money": reports.free_money(bank).count()}
    got = dict(out)
    assert len(got) == 6 and all(got[k] == v for k, v in expected.items())
    assert rows_of(jobs.bank_reports_batch(spark, root, scratch_dir)) == out
    sorted_rows = rows_of(spark.read.parquet(os.path.join(scratch_dir, "cards_per_social_state_sorted")))
    names = [r[0] for r in sorted_rows]
    assert names == sorted(names, key=lambda x: (x is not None, x or ""))


def test_structural_writes_leave_no_orphans(spark, scratch_dir):
    bank = read_bank(spark, _root())
    pruned = remove_orphans(spark, bank, os.path.join(scratch_dir, "prune"))
    clean = read_bank(spark, os.path.join(scratch_dir, "prune", "tables"))
    assert rows_of(integrity.check_foreign_keys(clean).where(F.col("missing_id").isNotNull())) == []
    delete_cascading(spark, clean, "banks", [1], os.path.join(scratch_dir, "cascade"))
    after = read_bank(spark, os.path.join(scratch_dir, "cascade", "tables"))
    assert rows_of(integrity.check_foreign_keys(after)) == []
    assert after.accounts.where("bank_id = 1").count() == 0


def test_banking_day_close(spark, scratch_dir):
    root = _root("sf0.001")
    summary = rows_of(jobs.banking_day_close(spark, root, scratch_dir))
    steps = {r[0] for r in summary}
    assert steps == {"ingest", "credits", "transfers", "adjustments", "reports"}
    again = rows_of(jobs.banking_day_close(spark, root, scratch_dir))
    assert_same_rows(again, summary)


def test_each_day_gets_its_own_outcome(spark, scratch_dir):
    """Other requests at the same path are settled anew; the same ones are not applied twice."""
    root = os.path.join(scratch_dir, "bank")
    for name, table in snapshot_tables(edge_bank(spark)).items():
        table.write.parquet(os.path.join(root, f"{name}.parquet"))
    feed = os.path.join(root, "transfer_requests.parquet")

    def settle(rows):
        columns = "seq long, account_id long, card_id long, amount decimal(19,4), requested_at timestamp"
        at = datetime.datetime(2026, 6, 1)
        spark.createDataFrame([(*row, at) for row in rows], columns).write.mode("overwrite").parquet(feed)
        return [sorted(map(tuple, jobs.transfer_to_cards(spark, root).select("seq", "status").collect())) for _ in range(2)]

    assert settle([(1, 1, 1, d(10))]) == [[(1, "ok")]] * 2
    assert settle([(1, 1, 1, d(500)), (2, 1, 1, d(5))]) == [[(1, "insufficient_funds"), (2, "ok")]] * 2
    written = [
        spark.read.parquet(os.path.join(out, "cards")).where("id = 1").first()["balance"]
        for out in glob.glob(os.path.join(jobs._state(spark, "transfer_to_cards", root), "*"))
    ]
    assert sorted(written) == [d(65), d(70)]


def test_identity_numbers_are_dense_with_several_columns(spark):
    rows = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("key"), F.col("id").cast("string").alias("other"))
    numbered = assign_identity(rows, "key", F.lit(5))
    found = numbered.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
    assert tuple(found) == (5, 300_004, 300_000)
