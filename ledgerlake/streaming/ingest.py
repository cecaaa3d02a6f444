"""Broker -> bronze ingest with Structured Streaming.

One streaming query per bronze table, each with its own checkpoint, so one
table's progress never commits another's; a fifth query writes the rejects.
Each query:

* reads the broker records (the Kafka source, or files in the same layout) and
  keeps its topic;
* decodes the value: UTF-8 check, a strict JSON parse into a variant, and a
  type check of every declared field against the variant's own type;
* stamps lineage and the change op from the last ``__op`` header;
* appends, per micro-batch, the messages whose broker partition and offset the
  table does not hold yet, partitioned by ingest day (and ticker for quotes).

The table itself is the record of what was ingested. Messages may therefore
come in any order and any time apart, be read twice, or be replayed after a
failure halfway through a batch: each is stored exactly once.

The decoding is a pure DataFrame function (:func:`decode`) and works on a
static DataFrame too, which is how the backlog is audited in batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas as S
from ledgerlake.operators.upsert import table_exists
from ledgerlake.session import ensure_utc, lasting_dir
from ledgerlake.sources.bronze import read_messages, stream_path

MESSAGE_KEY = ["topic", "partition", "offset"]
_LONG_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "VOID")
REJECT_COLUMNS = ["topic", "partition", "offset", "reason", "raw_value"]
INGEST_TABLES = tuple(S.TOPIC_TABLES)


def message_stream(spark: SparkSession, path: str | None = None, glob: str | None = None,
                   kafka_options: Mapping[str, str] | None = None,
                   max_files_per_trigger: int | None = None,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The broker records as a stream.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ...)
    this is Spark's Kafka source from the earliest offset with headers, with
    ``max_offsets_per_trigger`` bounding a micro-batch; otherwise a file stream
    of Parquet files in the same record layout at ``path`` (optionally
    filtered by the file-name pattern ``glob``).
    """
    ensure_utc(spark)
    if kafka_options:
        opts = {"startingOffsets": "earliest", "includeHeaders": "true", **kafka_options}
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(S.KAFKA_MESSAGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def change_op(headers: Column) -> Column:
    """Text of the last ``__op`` header, or ``""`` when there is none."""
    ops = F.filter(headers, lambda h: h["key"] == "__op")
    return F.coalesce(F.try_element_at(ops, F.lit(-1))["value"].cast("string"), F.lit(""))


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _field_fits(v: Column, name: str, dtype: T.DataType) -> Column:
    t = _field_type(v, name)
    if isinstance(dtype, T.LongType):
        return t.isNull() | t.isin(*_LONG_TYPES)
    return t.isNull() | ~(t.startswith("OBJECT") | t.startswith("ARRAY"))


def _parse(messages: DataFrame) -> DataFrame:
    """Add ``__text`` (NULL unless valid UTF-8) and ``__v`` (NULL unless one whole JSON value).

    The parser stops after the first value. Text that is one element of an array
    as well as one field of an object has nothing after its value. Of repeated
    field names the last counts.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("__text")
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return (messages.withColumn("__text", F.try_validate_utf8(F.col("value").cast("string")))
            .withColumn("__v", F.when(element.isNotNull(), F.variant_get(field, "$.v", "variant"))))


def _reason(fits: Column) -> Column:
    return (F.when(F.col("value").isNull(), "null_value")
            .when(F.col("__text").isNull(), "invalid_utf8")
            .when(F.col("__v").isNull(), "invalid_json")
            .when(~F.schema_of_variant(F.col("__v")).startswith("OBJECT"), "not_object")
            .when(~fits, "type_mismatch"))


def _all_fit(fields) -> Column:
    return reduce(lambda a, b: a & b, [_field_fits(F.col("__v"), name, dtype) for name, dtype in fields])


def decode(messages: DataFrame, fields) -> DataFrame:
    """Add ``__reason`` (NULL when the value decodes) and the typed declared fields.

    Reasons, first match wins: ``null_value``, ``invalid_utf8``,
    ``invalid_json``, ``not_object``, ``type_mismatch``. Fields are taken by
    exact name; missing or JSON-null fields are NULL; other fields are dropped.
    """
    typed = [F.when(F.col("__reason").isNull(),
                    F.try_variant_get(F.col("__v"), f"$.{name}", dtype.simpleString())).alias(name)
             for name, dtype in fields]
    return _parse(messages).withColumn("__reason", _reason(_all_fit(fields))).select("*", *typed)


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset)."""
    return messages.dropDuplicates(MESSAGE_KEY)


def bronze_rows(messages: DataFrame, table: str, ingested_at: Column | None = None) -> DataFrame:
    """Decoded bronze rows of ``table``'s topic, with lineage and (for changes) the op."""
    topic, fields, has_op = S.TOPIC_TABLES[table]
    decoded = decode(messages.filter(F.col("topic") == topic), fields)
    good = decoded.filter(F.col("__reason").isNull())
    cols = [F.col(n) for n, _ in fields] + [
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("_ingested_at"),
        F.col("topic").alias("_kafka_topic"),
        F.col("partition").cast("long").alias("_kafka_partition"),
        F.col("offset").alias("_kafka_offset"),
    ]
    if has_op:
        cols.append(change_op(F.col("headers")).alias("_cdc_op"))
    return good.select(*cols)


def reject_rows(messages: DataFrame) -> DataFrame:
    """Records of the four ingested topics that yield no bronze row, with the reason."""
    topics = {topic: fields for topic, fields, _ in S.TOPIC_TABLES.values()}
    fits = reduce(lambda a, b: a & b, [(F.col("topic") != topic) | _all_fit(fields)
                                       for topic, fields in topics.items()])
    return (_parse(messages.filter(F.col("topic").isin(*topics))).withColumn("reason", _reason(fits))
            .filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", F.col("value").alias("raw_value")))


#: Folder columns of the stored tables.
STORAGE_PARTITIONS = {"trades": ["ingested_day"], "positions": ["ingested_day"], "accounts": [],
                      "market_prices": ["ingested_day", "ticker_partition"]}
WRITERS_PER_TICKER = 4


def with_folders(df: DataFrame, table: str) -> DataFrame:
    """Bronze rows with the folder columns of their stored table."""
    for folder in STORAGE_PARTITIONS[table]:
        df = df.withColumn(folder, F.to_date("_ingested_at") if folder == "ingested_day" else F.col("ticker"))
    return df


@dataclass(frozen=True)
class IngestLayout:
    """Where one ingest deployment keeps its tables and checkpoints."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def rejects(self) -> str:
        return f"{self.root}/bronze/_rejects"


def _within(spans: Sequence[Row], log: list[str], offset: str) -> Column:
    """Whether a position lies in one of the ``spans``; a balanced tree, as brokers may have many partitions."""
    if len(spans) == 1:
        same = [F.col(c) == F.lit(spans[0][c]) for c in log]
        return reduce(Column.__and__, same, F.col(offset).between(spans[0].lowest, spans[0].highest))
    half = len(spans) // 2
    return _within(spans[:half], log, offset) | _within(spans[half:], log, offset)


def append_new(rows: DataFrame, path: str, schema: T.StructType, position: list[str],
               partition_by: list[str], elsewhere: DataFrame | None = None) -> None:
    """Append the rows whose broker position neither the table at ``path`` nor ``elsewhere`` holds yet.

    Of both only positions are read, and only where a broker partition's offsets
    lie in the range that ``rows`` has of it. New messages lie beyond all stored
    ones, so that files are skipped by their statistics.
    """
    *log, offset = position
    rows = rows.persist()
    try:
        spans = rows.groupBy(*log).agg(F.min(offset).alias("lowest"), F.max(offset).alias("highest")).collect()
        if not spans:  # one row per broker partition
            return
        held = rows.sparkSession.read.schema(schema).parquet(path).select(*position)
        if elsewhere is not None:
            held = held.unionByName(elsewhere.select(*position))
        held = held.filter(_within(spans, log, offset))
        new = rows.join(held, position, "left_anti").select(*rows.columns)
        if "ticker_partition" in partition_by:
            # A few writers per ticker: neither a file per task and ticker nor one task for a busy ticker.
            new = new.repartition(*partition_by, F.col(offset) % WRITERS_PER_TICKER)
        new.write.mode("append").partitionBy(*partition_by).parquet(path)
    finally:
        rows.unpersist()


def _start(source: DataFrame, name: str, rows_of, path: str, schema: T.StructType, position: list[str],
           partition_by: list[str], checkpoint: str, trigger: Mapping | None,
           elsewhere: DataFrame | None = None) -> StreamingQuery:
    spark = source.sparkSession
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)

    def each_batch(batch: DataFrame, _: int) -> None:
        append_new(rows_of(dedupe_messages(batch)), path, schema, position, partition_by, elsewhere)

    return (source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def start_table_stream(source: DataFrame, table: str, layout: IngestLayout,
                       trigger: Mapping | None = None, ingested_at: Column | None = None,
                       elsewhere: DataFrame | None = None) -> StreamingQuery:
    """Start the ingest query of one bronze table (its own checkpoint).

    ``ingested_at`` stamps all rows with one time, ``elsewhere`` holds bronze rows
    of the same topic that are stored already and not to be stored again.
    """
    return _start(source.filter(F.col("topic") == S.TOPIC_TABLES[table][0]), f"ingest_{table}",
                  lambda batch: with_folders(bronze_rows(batch, table, ingested_at), table), layout.table(table),
                  stored_schema(table), ["_kafka_partition", "_kafka_offset"], STORAGE_PARTITIONS[table],
                  layout.checkpoint(table), trigger, elsewhere)


def start_rejects_stream(source: DataFrame, layout: IngestLayout,
                         trigger: Mapping | None = None) -> StreamingQuery:
    """Start the query that stores undecodable messages of all topics with the reason."""
    return _start(source, "ingest_rejects", reject_rows, layout.rejects, REJECTS, MESSAGE_KEY, ["topic"],
                  layout.checkpoint("_rejects"), trigger)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries end; when one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [q for q in running if not q.awaitTermination(1)]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_ingest(spark: SparkSession, make_source, layout: IngestLayout,
               tables=INGEST_TABLES, with_rejects: bool = True,
               trigger: Mapping | None = None, shuffle_partitions: int | None = None,
               ingested_at: Column | None = None, elsewhere: Mapping[str, DataFrame] | None = None) -> None:
    """Run the table streams (and the rejects stream) side by side until they stop.

    ``make_source()`` returns a fresh broker stream per query. With the default
    trigger the queries flush every 30 seconds and run until stopped; with
    ``{"availableNow": True}`` they drain what is available and stop. A query
    that fails stops the others and raises. For ``ingested_at`` and ``elsewhere``
    (by table) see :func:`start_table_stream`.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    queries: list[StreamingQuery] = []
    try:
        for table in tables:
            queries.append(start_table_stream(make_source(), table, layout, trigger, ingested_at,
                                              (elsewhere or {}).get(table)))
        if with_rejects:
            queries.append(start_rejects_stream(make_source(), layout, trigger))
    except Exception:
        for q in queries:
            q.stop()
        raise
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    await_all(queries)


BRONZE_COLUMNS = {t: [f.name for f in S.BRONZE_SCHEMAS[t].fields] for t in INGEST_TABLES}


def read_ingested(spark: SparkSession, layout: IngestLayout, table: str) -> DataFrame:
    """The bronze table an ingest wrote, in its declared columns."""
    return spark.read.schema(stored_schema(table)).parquet(layout.table(table)) \
        .select(*BRONZE_COLUMNS[table])


def stored_schema(table: str) -> T.StructType:
    """The stored bronze table's schema, folder columns included."""
    return T.StructType(S.BRONZE_SCHEMAS[table].fields + [
        T.StructField(c, S.DATE if c == "ingested_day" else S.STR) for c in STORAGE_PARTITIONS[table]])


REJECTS = T.StructType([
    T.StructField("partition", S.INT), T.StructField("offset", S.LONG),
    T.StructField("reason", S.STR), T.StructField("raw_value", S.BINARY),
    T.StructField("topic", S.STR),
])


def read_rejects(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.schema(REJECTS).parquet(layout.rejects).select(*REJECT_COLUMNS)


INGEST_SUMMARY = T.StructType([T.StructField("table_name", S.STR),
                               T.StructField("rows_written", S.LONG),
                               T.StructField("rejected", S.LONG)])


def ingest_summary(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Rows written per bronze table and distinct rejected messages of its topic."""
    written = None
    for table in INGEST_TABLES:
        row = read_ingested(spark, layout, table).agg(F.count(F.lit(1)).alias("rows_written")) \
            .select(F.lit(table).alias("table_name"), F.lit(S.TOPIC_TABLES[table][0]).alias("topic"),
                    "rows_written")
        written = row if written is None else written.unionByName(row)
    rejected = (read_rejects(spark, layout).select("topic", "partition", "offset").distinct()
                .groupBy("topic").agg(F.count(F.lit(1)).alias("rejected")))
    return written.join(rejected, "topic", "left").select(
        "table_name", F.col("rows_written").cast("long"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"))


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

def _drain(spark: SparkSession, source_dir: str, tables, with_rejects: bool) -> IngestLayout:
    layout = IngestLayout(lasting_dir(spark, "ingest"))
    run_ingest(spark, lambda: message_stream(spark, stream_path(source_dir, "topic_messages")),
               layout, tables, with_rejects, trigger={"availableNow": True},
               shuffle_partitions=spark.sparkContext.defaultParallelism)
    return layout


def ingest_trades_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_ingested(spark, _drain(spark, source_dir, ("trades",), False), "trades")


def ingest_positions_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_ingested(spark, _drain(spark, source_dir, ("positions",), False), "positions")


def ingest_accounts_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_ingested(spark, _drain(spark, source_dir, ("accounts",), False), "accounts")


def ingest_prices_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_ingested(spark, _drain(spark, source_dir, ("market_prices",), False),
                         "market_prices")


def bronze_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_summary(spark, _drain(spark, source_dir, INGEST_TABLES, True))


def ingest_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the backlog through the checkpointed rejects stream; return the rejects table."""
    return read_rejects(spark, _drain(spark, source_dir, (), True))


def backlog_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rejects of the stored backlog, computed as a batch (no stream, no writes)."""
    return reject_rows(dedupe_messages(read_messages(spark, source_dir)))
