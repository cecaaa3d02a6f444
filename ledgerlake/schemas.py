"""Declared schemas of every table the warehouse reads or writes.

Nothing is inferred: bronze is read with these schemas, and every silver and
gold operator ends in a ``select`` that casts to its declared output types.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()
DATE = T.DateType()
DOUBLE = T.DoubleType()
BOOL = T.BooleanType()
BINARY = T.BinaryType()

# Prices and share counts: the source column is NUMERIC(10,4); 18 digits hold
# every value and keep products exact.
PRICE = T.DecimalType(18, 4)
# Account balances: NUMERIC(15,2) at the source.
BALANCE = T.DecimalType(18, 2)
MONEY = T.DecimalType(38, 2)
PCT1 = T.DecimalType(38, 1)
AVG9 = T.DecimalType(22, 9)
WHOLE = T.DecimalType(38, 0)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINEAGE = (
    ("_ingested_at", TS),
    ("_kafka_topic", STR),
    ("_kafka_partition", LONG),
    ("_kafka_offset", LONG),
)
LINEAGE_COLUMNS = [n for n, _ in LINEAGE]
MESSAGE_ID = ["_kafka_topic", "_kafka_partition", "_kafka_offset"]

# Row-image fields of each change topic, as the connector emits them.
TRADE_FIELDS = (
    ("trade_id", LONG), ("account_id", LONG), ("ticker", STR),
    ("trade_type", STR), ("quantity", LONG), ("price", STR), ("traded_at", LONG),
)
POSITION_FIELDS = (
    ("position_id", LONG), ("account_id", LONG), ("ticker", STR),
    ("shares_held", STR), ("avg_buy_price", STR), ("last_updated", LONG),
)
ACCOUNT_FIELDS = (
    ("account_id", LONG), ("owner_name", STR), ("email", STR),
    ("balance", STR), ("created_at", LONG),
)
PRICE_FIELDS = (
    ("ticker", STR), ("open_price", STR), ("high_price", STR),
    ("low_price", STR), ("close_price", STR), ("volume", LONG), ("fetched_at", STR),
)

BRONZE_TRADES = struct(*TRADE_FIELDS, *LINEAGE, ("_cdc_op", STR))
BRONZE_POSITIONS = struct(*POSITION_FIELDS, *LINEAGE, ("_cdc_op", STR))
BRONZE_ACCOUNTS = struct(*ACCOUNT_FIELDS, *LINEAGE, ("_cdc_op", STR))
BRONZE_PRICES = struct(*PRICE_FIELDS, *LINEAGE)

# Broker topics and the bronze table each one feeds.
TRADES_TOPIC = "ledgerdb.public.trades"
POSITIONS_TOPIC = "ledgerdb.public.positions"
ACCOUNTS_TOPIC = "ledgerdb.public.accounts"
PRICES_TOPIC = "market_prices"

# table name -> (topic, row-image fields, carries a change op)
TOPIC_TABLES = {
    "trades": (TRADES_TOPIC, TRADE_FIELDS, True),
    "positions": (POSITIONS_TOPIC, POSITION_FIELDS, True),
    "accounts": (ACCOUNTS_TOPIC, ACCOUNT_FIELDS, True),
    "market_prices": (PRICES_TOPIC, PRICE_FIELDS, False),
}
BRONZE_SCHEMAS = {
    "trades": BRONZE_TRADES,
    "positions": BRONZE_POSITIONS,
    "accounts": BRONZE_ACCOUNTS,
    "market_prices": BRONZE_PRICES,
}

# The broker's record layout (Spark's Kafka source schema with headers).
KAFKA_MESSAGE = T.StructType([
    T.StructField("key", BINARY, True),
    T.StructField("value", BINARY, True),
    T.StructField("topic", STR, True),
    T.StructField("partition", INT, True),
    T.StructField("offset", LONG, True),
    T.StructField("timestamp", TS, True),
    T.StructField("timestampType", INT, True),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", STR, True),
        T.StructField("value", BINARY, True),
    ])), True),
])

POSITION_IMAGE = struct(*POSITION_FIELDS)
POSITION_CHANGES = struct(
    ("op", STR), ("ts_ms", LONG), ("before", POSITION_IMAGE), ("after", POSITION_IMAGE),
)

RAW_BARS = struct(
    ("poll_id", LONG), ("polled_at", TS), ("ticker", STR), ("bar_time", TS),
    ("open", DOUBLE), ("high", DOUBLE), ("low", DOUBLE), ("close", DOUBLE),
    ("volume", DOUBLE),
)
