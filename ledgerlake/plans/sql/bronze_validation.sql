-- Daily bronze gate as of 2026-06-01 00:00 UTC with a 24-hour threshold.
WITH c AS (
    SELECT 'trades' AS table_name, count(*) AS n, max(_ingested_at) AS last FROM bronze_trades
    UNION ALL SELECT 'positions', count(*), max(_ingested_at) FROM bronze_positions
    UNION ALL SELECT 'accounts', count(*), max(_ingested_at) FROM bronze_accounts
    UNION ALL SELECT 'market_prices', count(*), max(_ingested_at) FROM bronze_prices
), a AS (
    SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(last)) / 1000000) AS BIGINT) AS age FROM c
)
SELECT table_name, CAST(n AS BIGINT) AS row_count, timezone('UTC', last) AS last_ingested_at, age AS age_seconds,
       CASE WHEN n = 0 THEN 'EMPTY' ELSE 'OK' END AS health,
       CASE WHEN n = 0 OR age > 86400 THEN 'STALE' ELSE 'FRESH' END AS freshness
FROM a
