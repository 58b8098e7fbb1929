"""Numbering rows in order without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], scratch: Scratch, name: str) -> DataFrame:
    """``df`` with ``position``: 0, 1, 2 ... within each group, ascending by ``order``, nulls first.

    Rows are dealt out by ranges of group and order, so a group of any size is spread over
    many tasks.  Each stored row then only needs the number of rows that its group has in
    earlier ranges.  Rows that are equal in all these columns are numbered in any order.
    """
    keys = [*groups, *order]
    # The row number within a task counts up in the order that the rows were sorted in.
    sorted_rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    stored = scratch.store(name, sorted_rows)
    part = F.shiftright("row", 33).alias("part")
    counts = stored.groupBy(*groups, part).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first_row"))
    # One row per group and range: at most as many as there are groups and tasks together.
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(*[F.col(g).alias(f"of_{g}") for g in groups], F.col("part").alias("of_part"), (earlier - F.col("first_row")).alias("shift"))
    same = (F.shiftright("row", 33) == F.col("of_part"))
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"of_{g}"))
    return stored.join(offsets, same).select(*df.columns, (F.col("row") + F.col("shift")).alias("position"))
