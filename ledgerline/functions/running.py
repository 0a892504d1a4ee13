"""Running sums that no single task has to hold, however many rows share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of the order column that make a block.
BLOCK = 1 << 16


def running_sums(rows: DataFrame, keys: list[str], order: str, sums: dict[str, str]) -> DataFrame:
    """Add running sums: ``sums`` maps new columns to the columns they add up.

    Each is the sum over the rows with equal ``keys`` whose ``order`` is not
    above the row's own, NULLs counting as nothing; keys and order must not be
    NULL. A window over a key alone would bring all rows of a frequent key to
    one task. Rows are summed within blocks of ``BLOCK`` numbers of ``order``
    instead, and each block starts from the total of the earlier ones.
    """
    blocked = rows.withColumn("_block", F.floor(F.col(order) / F.lit(BLOCK)))
    group = [*keys, "_block"]
    totals = blocked.groupBy(group).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    earlier = Window.partitionBy(keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in sums])
    upto = Window.partitionBy(group).orderBy(order)
    joined = blocked.join(starts, group)
    for name, value in sums.items():
        here = F.coalesce(F.sum(value).over(upto), F.lit(0))
        joined = joined.withColumn(name, (here + F.coalesce(f"_before_{name}", F.lit(0))).cast(totals.schema[name].dataType))
    return joined.select(*rows.columns, *sums)
