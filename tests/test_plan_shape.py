"""Plan checks: no products of two tables, no Python in reports, filters reach the scan."""

import os

import pytest

from ledgerline.operators import guards, integrity, reports, settlement
from ledgerline.sources.tables import read_bank, read_feed
from tests.conftest import data_root
from tests.helpers import rows_of

ROOT = os.path.join(data_root(), "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    reports.card_listing, reports.underallocated_accounts, reports.cards_per_social_state,
    reports.cards_per_social_state_sorted, reports.free_money, reports.free_money_per_account,
    reports.banks_per_city, reports.account_allocation_status, reports.client_portfolio,
    reports.bank_exposure, reports.social_state_balances, integrity.validate_bank_tables,
    integrity.check_foreign_keys,
]


@pytest.mark.parametrize("build", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_reports_stay_in_the_jvm_without_products(spark, build):
    plan = _plan(build(read_bank(spark, ROOT)))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "EvalPython", "MapInPandas"):
        assert banned not in plan


def test_point_lookups_push_filters_into_the_scan(spark):
    bank = read_bank(spark, ROOT)
    plan = _plan(reports.card_position(bank, 5))
    assert "EqualTo(id,5)" in plan and "EqualTo(id,ScalarSubquery" in plan
    plan = _plan(reports.account_cards(bank, 7))
    assert "EqualTo(account_id,7)" in plan and "EqualTo(id,ScalarSubquery" in plan


def test_guards_have_no_python(spark):
    bank = read_bank(spark, ROOT)
    reqs = read_feed(spark, ROOT, "balance_adjustments")
    for df in (guards.guard_account_balance(bank, reqs), guards.guard_card_balance(bank, reqs),
               guards.bulk_adjust_all_or_nothing(bank, reqs)):
        plan = _plan(df)
        assert "MapInPandas" not in plan and "CartesianProduct" not in plan


def test_transfers_do_not_depend_on_partition_count(spark):
    bank = read_bank(spark, ROOT)
    reqs = read_feed(spark, ROOT, "transfer_requests")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(rows_of(settlement.transfer_to_cards(bank, reqs).statuses)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
