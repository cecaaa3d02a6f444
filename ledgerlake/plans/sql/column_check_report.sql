-- uses: silver_trades, silver_positions, silver_accounts, silver_market_prices, portfolio_summary, trading_activity, price_analytics, account_performance
-- The thirty declared column checks.
WITH r AS (
    SELECT 'silver_trades' AS table_name, 'not_null' AS check_name, 'trade_id' AS column_name, count(*) FILTER (WHERE trade_id IS NULL) AS failures FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'not_null', 'trade_type', count(*) FILTER (WHERE trade_type IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'not_null', 'price', count(*) FILTER (WHERE price IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'not_null', 'traded_at', count(*) FILTER (WHERE traded_at IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'unique', 'trade_id',
        (SELECT count(*) FROM (SELECT trade_id FROM silver_trades WHERE trade_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'silver_trades', 'accepted_values', 'ticker',
        (SELECT count(DISTINCT ticker) FROM silver_trades WHERE ticker IS NOT NULL
            AND ticker NOT IN (SELECT ticker FROM silver_market_prices WHERE ticker IS NOT NULL))
    UNION ALL SELECT 'silver_trades', 'accepted_values', 'trade_type',
        (SELECT count(DISTINCT trade_type) FROM silver_trades WHERE trade_type IS NOT NULL AND trade_type NOT IN ('BUY', 'SELL'))
    UNION ALL SELECT 'silver_positions', 'not_null', 'position_id', count(*) FILTER (WHERE position_id IS NULL) FROM silver_positions
    UNION ALL SELECT 'silver_positions', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM silver_positions
    UNION ALL SELECT 'silver_positions', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM silver_positions
    UNION ALL SELECT 'silver_positions', 'not_null', 'shares_held', count(*) FILTER (WHERE shares_held IS NULL) FROM silver_positions
    UNION ALL SELECT 'silver_positions', 'not_null', 'avg_buy_price', count(*) FILTER (WHERE avg_buy_price IS NULL) FROM silver_positions
    UNION ALL SELECT 'silver_accounts', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM silver_accounts
    UNION ALL SELECT 'silver_accounts', 'not_null', 'email', count(*) FILTER (WHERE email IS NULL) FROM silver_accounts
    UNION ALL SELECT 'silver_accounts', 'unique', 'account_id',
        (SELECT count(*) FROM (SELECT account_id FROM silver_accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'silver_accounts', 'unique', 'email',
        (SELECT count(*) FROM (SELECT email FROM silver_accounts WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'silver_market_prices', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM silver_market_prices
    UNION ALL SELECT 'silver_market_prices', 'not_null', 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM silver_market_prices
    UNION ALL SELECT 'silver_market_prices', 'not_null', 'fetched_at', count(*) FILTER (WHERE fetched_at IS NULL) FROM silver_market_prices
    UNION ALL SELECT 'gold_portfolio_summary', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM portfolio_summary
    UNION ALL SELECT 'gold_portfolio_summary', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM portfolio_summary
    UNION ALL SELECT 'gold_portfolio_summary', 'not_null', 'current_price', count(*) FILTER (WHERE current_price IS NULL) FROM portfolio_summary
    UNION ALL SELECT 'gold_trading_activity', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM trading_activity
    UNION ALL SELECT 'gold_trading_activity', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM trading_activity
    UNION ALL SELECT 'gold_price_analytics', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM price_analytics
    UNION ALL SELECT 'gold_price_analytics', 'not_null', 'price_date', count(*) FILTER (WHERE price_date IS NULL) FROM price_analytics
    UNION ALL SELECT 'gold_account_performance', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM account_performance
    UNION ALL SELECT 'gold_account_performance', 'unique', 'account_id',
        (SELECT count(*) FROM (SELECT account_id FROM account_performance WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
