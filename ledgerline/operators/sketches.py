"""Estimates with stated error bounds, computed from mergeable sketches.

Each estimate is a fixed-size partial aggregate (HyperLogLog++ registers, a
KLL quantile sketch) built per input partition and merged after
one small shuffle, so the cost of the final merge does not grow with the
data: the states for one bank stay a few kilobytes however many accounts it
has, and hot banks need no special treatment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import dedupe_by_seq
from ledgerline.sources.tables import Bank

# HyperLogLog++ relative standard deviation: 1% gives 2^14 registers, so the
# promised 5% bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Size of a KLL sketch: a rank error of about 0.2% of n; up to that many balances are exact.
QUANTILE_SKETCH_SIZE = 2_000


def approx_distinct_clients_per_bank(bank: Bank, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct client ids holding an account at each bank."""
    estimates = bank.accounts.groupBy("bank_id").agg(
        F.approx_count_distinct("client_id", rsd).alias("clients")
    )
    return (
        bank.banks.select(F.col("id").alias("bank_id"))
        .join(estimates, "bank_id", "left")
        .select("bank_id", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"))
    )


def approx_balance_quantiles_per_bank(bank: Bank, size: int = QUANTILE_SKETCH_SIZE) -> DataFrame:
    """Estimated median, 90th and 99th percentile balance of each bank's accounts.

    Sketches hold whole thousandths, which 64 bits can take of any balance. A
    second pass then finds the balance that an answer stands for, so each is
    exactly one of the bank's balances.
    """
    accounts = bank.accounts.where(F.col("balance").isNotNull()).select(
        "bank_id", "balance", F.floor(F.col("balance").cast("decimal(23,4)") * 1_000).cast("bigint").alias("_units")
    )
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketches = accounts.groupBy("bank_id").agg(F.kll_sketch_agg_bigint("_units", size).alias("_sketch"))
    found = sketches.select(
        F.col("bank_id").alias("_bank"),
        *[F.kll_sketch_get_quantile_bigint("_sketch", F.lit(rank)).alias(f"_{name}") for name, rank in ranks.items()],
    )
    answers = [F.min(F.when(F.col("_units") == F.col(f"_{name}"), F.col("balance"))).alias(name) for name in ranks]
    return accounts.join(found, accounts["bank_id"].eqNullSafe(found["_bank"])).groupBy("bank_id").agg(*answers)


def approx_top_transfer_accounts(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts named by the most distinct transfer requests, with their counts.

    Counts are exact, which meets any error bound: after dropping redelivered
    copies the count per account is a partial aggregation (a hot account
    costs one row per input partition), and the top ``k`` is taken per
    partition before the final merge.
    """
    counts = (
        dedupe_by_seq(requests)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counts.orderBy(F.col("requests").desc(), F.col("account_id").asc()).limit(k)
