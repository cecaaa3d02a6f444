-- Rows, distinct messages and ingest range per table and change op.
WITH u AS (
    SELECT 'trades' AS table_name, _cdc_op, _kafka_topic, _kafka_partition, _kafka_offset, _ingested_at FROM bronze_trades
    UNION ALL SELECT 'positions', _cdc_op, _kafka_topic, _kafka_partition, _kafka_offset, _ingested_at FROM bronze_positions
    UNION ALL SELECT 'accounts', _cdc_op, _kafka_topic, _kafka_partition, _kafka_offset, _ingested_at FROM bronze_accounts
)
SELECT table_name, _cdc_op AS cdc_op, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (_kafka_topic, _kafka_partition, _kafka_offset)) AS BIGINT) AS messages,
       timezone('UTC', min(_ingested_at)) AS first_ingested_at,
       timezone('UTC', max(_ingested_at)) AS last_ingested_at
FROM u GROUP BY table_name, _cdc_op
