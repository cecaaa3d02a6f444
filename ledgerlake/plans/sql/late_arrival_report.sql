-- Ingest lag against event time per table and UTC event date.
WITH e AS (
    SELECT 'trades' AS table_name, traded_at AS ev, epoch_us(_ingested_at) AS ing FROM bronze_trades
        WHERE traded_at IS NOT NULL AND _cdc_op IS DISTINCT FROM 'r'
    UNION ALL SELECT 'positions', last_updated, epoch_us(_ingested_at) FROM bronze_positions
        WHERE last_updated IS NOT NULL AND _cdc_op IS DISTINCT FROM 'r'
    UNION ALL SELECT 'accounts', created_at, epoch_us(_ingested_at) FROM bronze_accounts
        WHERE created_at IS NOT NULL AND _cdc_op IS DISTINCT FROM 'r'
    UNION ALL SELECT 'market_prices', epoch_us(CAST(fetched_at AS TIMESTAMPTZ)), epoch_us(_ingested_at) FROM bronze_prices
        WHERE fetched_at IS NOT NULL
)
SELECT table_name, CAST(make_timestamp(ev) AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ing - ev > 3600000000) AS BIGINT) AS late_rows,
       CAST(floor(max(ing - ev) / 1000000) AS BIGINT) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE ing - ev < 0) AS BIGINT) AS negative_lag_rows
FROM e GROUP BY 1, 2
