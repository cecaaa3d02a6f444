"""Reading the corpus tables and running Python steps over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import checkpoint_root, run_dir, ship_package

#: Rows per Arrow batch: texts can be long, so batches are kept short.
BATCH_ROWS = 256


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A stored table of the corpus."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def map_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with short batches, so that memory does not grow with text length."""
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.mapInArrow(step, schema)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each query made inside as soon as it ends.

    For jobs that store the rows of every step: otherwise these files stay until the
    driver collects its garbage, and fill the disks of a long job.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so later steps do not recompute them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, as compressed Parquet: a third of the size for texts, but without their partitioning."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
