"""What a stream has stored, batch by batch, and its compaction.

Each micro-batch writes a folder of its own, which a replay of the batch overwrites,
so nothing counts twice.  Compaction merges finished batches into one table and then
switches readers to it in a single step.  Batches are filed in bundles of a hundred,
and readers only open the bundles after the last merged batch: reading and resuming
stay cheap however many batches there were.  Bundles before it are never opened
again; removing them is a retention decision for the operator.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.tables import read_if_present, read_latest, write_table

BUNDLE = 100
#: Rows that compaction reads in one task, so that merged files are about as large.
MERGED_ROWS = 1_000_000


class BatchStore:
    """The rows that a stream stored under ``root``, all of one schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, in place of what an earlier try of it stored."""
        rows.write.mode("overwrite").parquet(f"{self.root}/batches/{batch_id // BUNDLE}/batch={batch_id}")

    def _merged(self) -> tuple[DataFrame | None, int]:
        """The compacted rows and the last batch among them."""
        merged = read_latest(self.spark, self.root, "merged")
        last = None if merged is None else merged.agg(F.max("through")).first()[0]
        return merged, -1 if last is None else last

    def _since(self, last: int) -> DataFrame | None:
        """Batches after ``last``.  Batches are numbered without gaps, so the first missing bundle ends them."""
        bundles, number = [], max(last, 0) // BUNDLE
        while (bundle := read_if_present(self.spark, f"{self.root}/batches/{number}")) is not None:
            bundles.append(bundle)
            number += 1
        return reduce(DataFrame.unionByName, bundles).where(F.col("batch") > last) if bundles else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """All rows, or those of batches before a given one; None if nothing was stored yet.

        ``before`` must be a batch that is not finished, or the one after the last.
        """
        merged, last = self._merged()
        newer = self._since(last)
        if newer is not None and before is not None:
            newer = newer.where(F.col("batch") < before)
        parts = [df.drop(c) for df, c in ((merged, "through"), (newer, "batch")) if df is not None]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def compact(self, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> bool:
        """Merge finished batches into one table, with rows put together by ``merge``; False if there was nothing to do.

        The newest batch with rows stays as it is, because its stream may still be writing it.
        Readers see the earlier store until the merged one is complete, also if this fails.
        """
        _, last = self._merged()
        newer = self._since(last)
        filled = [] if newer is None else [r.batch for r in newer.select("batch").distinct().orderBy(F.desc("batch")).take(2)]
        if len(filled) < 2:
            return False
        rows = self.read(before=filled[0])
        # Tasks read several files each: rows that are only put together need not be shuffled for that.
        rows = rows.coalesce(-(-rows.count() // MERGED_ROWS))
        write_table(merge(rows).withColumn("through", F.lit(filled[1])), self.root, "merged")
        return True
