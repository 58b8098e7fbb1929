import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from churnlens.sources.staging import staged_schema


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("churnlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="churnlens-case-")


EXTRACTED = dt.datetime(2025, 1, 2, 3, 4, 5)


def staged_frame(spark, feed, rows):
    """A staged feed built from text tuples; ``extracted_at`` is appended when missing."""
    width = len(staged_schema(feed)) - 1
    full = [tuple(r) if len(r) == width + 1 else tuple(r) + (EXTRACTED,) for r in rows]
    return spark.createDataFrame(full, staged_schema(feed))
