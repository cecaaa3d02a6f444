"""Quote snapshots from downloaded one-minute bars, and their publication.

:func:`latest_complete_bars` keeps, per download and ticker, the latest bar
with every value present, and normalises it into a quote snapshot.
:func:`quote_messages` encodes snapshots as keyed JSON quote messages;
:func:`publish_quotes` appends them to the relational prices table and the
broker.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import iso_utc
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.session import run_dir, ship_package
from ledgerlake.sources.bronze import read_raw_bars
from ledgerlake.sources.sinks import publish_messages

BAR_VALUES = ["open", "high", "low", "close", "volume"]


@F.pandas_udf(S.PRICE)
def round4_binary(values: pd.Series) -> pd.Series:
    """Round doubles to four places, half to even on the exact binary value.

    Spark's ``bround`` on a double rounds its shortest decimal text instead:
    ``0.00015`` is stored just below the tie, so the exact rounding is
    ``0.0001`` while the text's half-to-even rounding is ``0.0002``. Python's
    ``round`` works on the exact binary value.
    """
    from decimal import Decimal
    def exact(v):
        if v is None or v != v:
            return None
        return Decimal(repr(round(float(v), 4)))

    return values.map(exact)


def latest_complete_bars(bars: DataFrame) -> DataFrame:
    """One quote snapshot per (poll, ticker) from its latest complete bar."""
    ship_package(bars.sparkSession)
    complete = bars
    for c in BAR_VALUES:
        complete = complete.filter(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    latest = first_per_key(complete, ["poll_id", "ticker"], [F.col("bar_time").desc()])
    return latest.select(
        "poll_id", "ticker",
        round4_binary("open").alias("open_price"),
        round4_binary("high").alias("high_price"),
        round4_binary("low").alias("low_price"),
        round4_binary("close").alias("close_price"),
        F.col("volume").cast("long").alias("volume"),
        F.col("polled_at").alias("fetched_at"),
    )


def _json_text(c) -> F.Column:
    """A JSON string literal for ``c`` (quotes and escapes included)."""
    return F.regexp_extract(F.to_json(F.struct(c.alias("v"))), r'^\{"v":(.*)\}$', 1)


def _short_decimal(c) -> F.Column:
    """Four-place decimal text without trailing zeros, keeping one fraction digit."""
    trimmed = F.regexp_replace(c.cast("string"), r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def quote_messages(snapshots: DataFrame, topic: str = S.PRICES_TOPIC) -> DataFrame:
    """Keyed JSON quote messages (``poll_id, topic, key, value``), one per snapshot."""
    parts = [F.lit('{"ticker": '), _json_text(F.col("ticker"))]
    for c in ("open_price", "high_price", "low_price", "close_price"):
        parts += [F.lit(f', "{c}": '), _json_text(_short_decimal(F.col(c)))]
    parts += [F.lit(', "volume": '), F.col("volume").cast("string"),
              F.lit(', "fetched_at": '), _json_text(iso_utc(F.col("fetched_at"))), F.lit("}")]
    return snapshots.select(
        "poll_id", F.lit(topic).alias("topic"),
        F.encode(F.col("ticker"), "UTF-8").alias("key"),
        F.concat(*parts).alias("value"),
    )


def publish_quotes(snapshots: DataFrame, prices_table: str, messages_path: str | None = None,
                   kafka_options: dict | None = None) -> DataFrame:
    """Append snapshots to the relational prices table, then publish them.

    The snapshots are checkpointed first, so both writes see the same rows even
    if an executor is lost in between. Returns the published messages.
    """
    frozen = snapshots.checkpoint(eager=True)
    (frozen.select("ticker", "open_price", "high_price", "low_price", "close_price",
                   "volume", "fetched_at").write.mode("append").parquet(prices_table))
    messages = quote_messages(frozen)
    publish_messages(messages, kafka_options, messages_path)
    return messages


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

def latest_complete_bars_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_complete_bars(read_raw_bars(spark, source_dir))


def quote_publish_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "quote_publish")
    return publish_quotes(latest_complete_bars(read_raw_bars(spark, source_dir)),
                          f"{root}/market_prices", f"{root}/messages")
