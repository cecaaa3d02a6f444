"""Writers: partitioned bronze appends, full-refresh tables, keyed broker
messages and relational appends.

The broker and database writers take their connection settings as
arguments; with none given, messages are written as Parquet files in the
broker's record layout, which is what local runs and tests use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` in full."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_partitioned(df: DataFrame, path: str, partition_by: list[str],
                       fmt: str = "parquet") -> None:
    """Append rows by partition (ingest day, and ticker for prices); empty input writes nothing."""
    if df.isEmpty():
        return
    df.write.mode("append").format(fmt).partitionBy(*partition_by).save(path)


def publish_messages(messages: DataFrame, kafka_options: Mapping[str, str] | None = None,
                     path: str | None = None) -> None:
    """Publish ``topic, key, value`` rows.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and so on) the rows go to
    the broker with ``acks=all``; otherwise they are appended as Parquet files
    at ``path``.
    """
    out = messages.select("topic", F.col("key").cast("binary"), F.col("value").cast("binary"))
    if kafka_options:
        opts = {"kafka.acks": "all", **kafka_options}
        out.write.format("kafka").options(**opts).save()
    else:
        out.write.mode("append").parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str,
                properties: Mapping[str, str] | None = None) -> None:
    """Append rows to a relational table over JDBC."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
