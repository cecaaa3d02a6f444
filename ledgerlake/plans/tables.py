"""Stored results: tables that each run replaces in full, and copies that only one run reads.

A new version is written aside and then takes the old one's place by renaming
folders, so readers see one version or the other, and a run that fails leaves the old one
as it was. The folder that was replaced is kept beside it, as ``<table>__replaced_<id>``;
how long is for the storage's retention rules to say. On object stores without
folder renames the change of place is not atomic.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import run_dir, warehouse_root


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to write to, which takes the place of ``path`` when the block ends without an error."""
    jvm, run = spark.sparkContext._jvm, uuid.uuid4().hex
    place = lambda p: jvm.org.apache.hadoop.fs.Path(p)
    aside, path = f"{path.rstrip('/')}__new_{run}", path.rstrip("/")
    fs = place(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(old: str, new: str) -> None:
        if not fs.rename(place(old), place(new)):
            raise OSError(f"could not rename {old} to {new}")

    try:
        yield aside
    except BaseException:
        fs.delete(place(aside), True)  # made by this run
        raise
    if fs.exists(place(path)):
        move(path, f"{path}__replaced_{run}")
    move(aside, path)


def replace_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it as stored."""
    with replacing(spark, path) as aside:
        df.write.parquet(aside)
    return spark.read.schema(df.schema).parquet(path)


def materialize(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace the lasting ``table`` with ``df`` and return it as stored."""
    return replace_and_read(spark, df, f"{warehouse_root(spark)}/tables/{table}")


def stored_copy(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written once to a folder of this run, so that later steps do not compute it again."""
    path = f"{run_dir(spark, 'copies')}/{name}"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
