-- uses: warehouse_refresh
-- Bronze row counts as read, then the eight rebuilt tables.
SELECT 'bronze' AS layer, 'trades' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_trades
UNION ALL SELECT 'bronze', 'positions', CAST(count(*) AS BIGINT) FROM bronze_positions
UNION ALL SELECT 'bronze', 'accounts', CAST(count(*) AS BIGINT) FROM bronze_accounts
UNION ALL SELECT 'bronze', 'market_prices', CAST(count(*) AS BIGINT) FROM bronze_prices
UNION ALL SELECT CASE WHEN table_name LIKE 'silver%' THEN 'silver' ELSE 'gold' END, table_name, row_count
FROM warehouse_refresh
