-- uses: silver_trades, silver_positions, silver_accounts, silver_market_prices, portfolio_summary, trading_activity, price_analytics, account_performance
-- Row counts of the eight rebuilt tables.
SELECT 'silver_trades' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_trades
UNION ALL SELECT 'silver_positions', CAST(count(*) AS BIGINT) FROM silver_positions
UNION ALL SELECT 'silver_accounts', CAST(count(*) AS BIGINT) FROM silver_accounts
UNION ALL SELECT 'silver_market_prices', CAST(count(*) AS BIGINT) FROM silver_market_prices
UNION ALL SELECT 'gold_portfolio_summary', CAST(count(*) AS BIGINT) FROM portfolio_summary
UNION ALL SELECT 'gold_trading_activity', CAST(count(*) AS BIGINT) FROM trading_activity
UNION ALL SELECT 'gold_price_analytics', CAST(count(*) AS BIGINT) FROM price_analytics
UNION ALL SELECT 'gold_account_performance', CAST(count(*) AS BIGINT) FROM account_performance
