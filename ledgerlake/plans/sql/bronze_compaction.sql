-- Rows per storage partition, and how many of them are the first of their message.
WITH r AS (
    SELECT 'trades' AS table_name, timezone('UTC', _ingested_at) AS t, '' AS ticker,
           _kafka_topic AS kt, _kafka_partition AS kp, _kafka_offset AS ko FROM bronze_trades
    UNION ALL SELECT 'positions', timezone('UTC', _ingested_at), '', _kafka_topic, _kafka_partition, _kafka_offset
    FROM bronze_positions
    UNION ALL SELECT 'accounts', timezone('UTC', _ingested_at), '', _kafka_topic, _kafka_partition, _kafka_offset
    FROM bronze_accounts
    UNION ALL SELECT 'market_prices', timezone('UTC', _ingested_at), ticker, _kafka_topic, _kafka_partition, _kafka_offset
    FROM bronze_prices
), n AS (SELECT *, row_number() OVER (PARTITION BY table_name, kt, kp, ko ORDER BY t) AS k FROM r)
SELECT table_name, CASE WHEN table_name <> 'accounts' THEN CAST(t AS DATE) END AS ingested_day, ticker,
       count(*) AS rows_before, count(*) FILTER (k = 1) AS rows_after
FROM n GROUP BY ALL
