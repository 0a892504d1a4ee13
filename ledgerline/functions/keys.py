"""Key helpers: dropping redelivered requests and numbering new rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.writer import materialize

#: Tasks over which the rows of one key are dealt.
PLACES = 8


def dedupe_by_seq(feed: DataFrame) -> DataFrame:
    """Keep one row per ``seq``.

    Rows sharing a ``seq`` are redelivered copies of one request, so any
    representative is the request. Rows with a NULL ``seq`` cannot be ordered
    and are dropped here (ingest quarantines them). The shuffle is on ``seq``,
    which is unique apart from copies and therefore never skewed.
    """
    return feed.where(F.col("seq").isNotNull()).dropDuplicates(["seq"])


def join_busy(rows: DataFrame, table: DataFrame, key: str, order: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a much smaller table on ``key``, of which some values have very many rows.

    Each key's rows are dealt over ``PLACES`` tasks by ``order``, and the table is repeated for each place.
    """
    place = F.pmod(F.xxhash64(order), F.lit(PLACES)).cast("int")
    repeated = table.withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    return rows.withColumn("_place", place).join(repeated, [key, "_place"], how).drop("_place")


def assign_identity(df: DataFrame, order: str, start: Column, id_col: str = "id") -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ascending ``order`` without gaps.

    A global ``row_number`` would pull every row into one task. Instead the
    rows are range-partitioned on ``order`` and written, since ranges come from
    a sample and would differ if computed twice; each range is numbered locally,
    and a tiny table of per-range counts (one row per partition, so its size
    is bounded by the partition count) gives each range its offset.
    ``order`` must be unique for the numbering to be deterministic.
    """
    ranged = materialize(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "numbered-ranges")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(order))
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (start + F.col("_offset") + F.col("_local") - 1).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )
