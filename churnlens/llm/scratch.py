"""Intermediate tables in the session's shared checkpoint folder.

Storing a step cuts its lineage: after an executor is lost, later steps read
the stored files again instead of recomputing everything before them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.tables import checkpoint_root

#: Rows up to which a side of a join is broadcast; larger sides are shuffled.
BROADCAST_ROWS = 300_000

#: The objects made since the innermost ``cleared`` began; None outside of all.
_MADE: ContextVar[list[Scratch] | None] = ContextVar("made", default=None)


class Scratch:
    """Writes tables under a folder of its own and removes only those."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self.made: set[str] = set()
        if (since := _MADE.get()) is not None:
            since.append(self)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_all(self) -> None:
        """Remove all tables stored by this object."""
        self.drop(*(path.removeprefix(f"{self.folder}/") for path in self.made))

    def drop(self, *names: str) -> None:
        """Remove tables stored by this object that no later step reads."""
        for path in (f"{self.folder}/{name}" for name in names):
            if path in self.made:
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
                self.made.discard(path)


@contextmanager
def cleared() -> Iterator[None]:
    """Removes at its end what was stored by ``Scratch`` objects that were made within it.

    Store what is wanted of their tables before, by an object made outside.
    """
    since: list[Scratch] = []
    outer = _MADE.set(since)
    try:
        yield
    finally:
        _MADE.reset(outer)
        for scratch in since:
            scratch.drop_all()


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows, else as it is.

    Give it a stored table: its rows are counted here.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def labelled_sample(docs: DataFrame, labelled: DataFrame, column: str, size: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``size`` rows of ``docs`` labelled 0 or 1 in ``column``.

    They are chosen by a hash of their ids, before any text is read, and a null text is empty.
    """
    usable = labelled.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(column).cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
