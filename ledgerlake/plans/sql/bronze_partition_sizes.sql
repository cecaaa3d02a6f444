-- Rows per storage partition and their share of the table.
WITH p AS (
    SELECT 'trades' AS table_name, CAST(timezone('UTC', _ingested_at) AS DATE) AS ingested_day, '' AS ticker FROM bronze_trades
    UNION ALL SELECT 'positions', CAST(timezone('UTC', _ingested_at) AS DATE), '' FROM bronze_positions
    UNION ALL SELECT 'accounts', CAST(NULL AS DATE), '' FROM bronze_accounts
    UNION ALL SELECT 'market_prices', CAST(timezone('UTC', _ingested_at) AS DATE), ticker FROM bronze_prices
), c AS (SELECT table_name, ingested_day, ticker, count(*) AS n FROM p GROUP BY ALL)
SELECT table_name, ingested_day, ticker, CAST(n AS BIGINT) AS rows,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY table_name) AS share
FROM c
