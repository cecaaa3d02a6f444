"""Keyed upserts into Parquet tables without a table format.

Plain Parquet has no ``MERGE``. A keyed table is therefore stored hash-bucketed:
a ``bucket`` partition column holds ``pmod(xxhash64(key), buckets)``, so all
versions of a key live in one bucket folder. An upsert

1. tags the incoming rows with their bucket and finds the touched buckets;
2. reads only those buckets of the stored table (partition pruning);
3. keeps the winning row per key among stored and incoming rows;
4. checkpoints the result (cutting the lineage back to the files it replaces)
   and overwrites just the touched buckets with dynamic partition overwrite.

Untouched buckets are never read or rewritten, and re-running the same upsert
leaves the table as it was, because the stored winners win again. The
checkpoint lives in ``spark.checkpoint.dir``, so a lost executor can be
recovered from it during the final write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "bucket"


MAX_PRUNED_BUCKETS = 10_000


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int,
                key_range: int | None = None) -> DataFrame:
    """Tag rows with their storage bucket.

    By default a hash of the key modulo ``buckets``. With ``key_range`` (one
    integer key, such as a serial id) the bucket is ``key // key_range``, so
    new keys land in new buckets and a merge of recent rows touches few of them.
    """
    if key_range:
        return df.withColumn(BUCKET, F.floor(F.col(keys[0]) / F.lit(key_range)).cast("long"))
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def write_keyed(df: DataFrame, path: str, keys: Sequence[str], buckets: int,
                key_range: int | None = None) -> None:
    """Write ``df`` as a new bucketed table at ``path`` (replacing any table there)."""
    (with_bucket(df, keys, buckets, key_range).write.mode("overwrite")
     .partitionBy(BUCKET).parquet(path))


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET)


def upsert(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str],
           order: Sequence[Column], buckets: int, prefer_stored_on_tie: bool = True) -> None:
    """Upsert ``incoming`` into the bucketed table at ``path``.

    Per key the row first under ``order`` wins; on a full tie the stored row
    wins when ``prefer_stored_on_tie`` (which makes a repeated upsert a no-op).
    ``incoming`` must have the stored table's columns.
    """
    if not table_exists(spark, path):
        write_keyed(incoming, path, keys, buckets)
        return
    # Computed once: the touched buckets and the merge both read this copy.
    tagged = with_bucket(incoming, keys, buckets).checkpoint(eager=True)
    touched = [r[0] for r in tagged.select(BUCKET).distinct().collect()]  # at most `buckets`
    if not touched:
        return
    stored = spark.read.parquet(path).filter(F.col(BUCKET).isin(touched))
    cols = stored.columns
    src = "__from_stored"
    both = (stored.withColumn(src, F.lit(1 if prefer_stored_on_tie else 0))
            .unionByName(tagged.select(*cols).withColumn(src, F.lit(0 if prefer_stored_on_tie else 1))))
    w = Window.partitionBy(*keys).orderBy(*order, F.col(src).desc())
    merged = (both.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
              .drop("__rn", src))
    frozen = merged.checkpoint(eager=True)
    (frozen.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def insert_new(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str],
               buckets: int, key_range: int | None = None) -> None:
    """Insert-only merge: append rows whose key is not stored yet.

    The incoming rows are tagged and checkpointed once; only the key columns of
    the buckets they touch are read for the anti-join (all buckets when more
    than ``MAX_PRUNED_BUCKETS`` are touched), and the new rows are appended as
    new files into their buckets.
    """
    if not table_exists(spark, path):
        write_keyed(incoming, path, keys, buckets, key_range)
        return
    tagged = with_bucket(incoming, keys, buckets, key_range).checkpoint(eager=True)
    touched = [r[0] for r in tagged.select(BUCKET).distinct()
               .limit(MAX_PRUNED_BUCKETS + 1).collect()]
    if not touched:
        return
    present = spark.read.parquet(path)
    if len(touched) <= MAX_PRUNED_BUCKETS:
        present = present.filter(F.col(BUCKET).isin(touched))
    present = present.select(*keys, BUCKET)
    cond = [tagged[k].eqNullSafe(present[k]) for k in keys] + [tagged[BUCKET] == present[BUCKET]]
    frozen = tagged.join(present, cond, "left_anti").checkpoint(eager=True)
    frozen.write.mode("append").partitionBy(BUCKET).parquet(path)
