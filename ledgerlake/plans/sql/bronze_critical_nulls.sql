-- Nulls in each bronze table's critical fields.
SELECT 'trades' AS table_name, 'trade_id' AS column_name, CAST(count(*) FILTER (WHERE trade_id IS NULL) AS BIGINT) AS null_count, false AS column_missing FROM bronze_trades
UNION ALL SELECT 'trades', 'ticker', CAST(count(*) FILTER (WHERE ticker IS NULL) AS BIGINT), false FROM bronze_trades
UNION ALL SELECT 'trades', 'price', CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT), false FROM bronze_trades
UNION ALL SELECT 'positions', 'position_id', CAST(count(*) FILTER (WHERE position_id IS NULL) AS BIGINT), false FROM bronze_positions
UNION ALL SELECT 'positions', 'ticker', CAST(count(*) FILTER (WHERE ticker IS NULL) AS BIGINT), false FROM bronze_positions
UNION ALL SELECT 'accounts', 'account_id', CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT), false FROM bronze_accounts
UNION ALL SELECT 'accounts', 'email', CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT), false FROM bronze_accounts
UNION ALL SELECT 'market_prices', 'ticker', CAST(count(*) FILTER (WHERE ticker IS NULL) AS BIGINT), false FROM bronze_prices
UNION ALL SELECT 'market_prices', 'close_price', CAST(count(*) FILTER (WHERE close_price IS NULL) AS BIGINT), false FROM bronze_prices
