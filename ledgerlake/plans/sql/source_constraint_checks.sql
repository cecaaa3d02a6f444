-- uses: silver_trades, silver_positions, silver_accounts
-- Source row rules over the silver tables.
WITH r AS (
    SELECT 'silver_trades' AS table_name, 'valid_side' AS rule, count(*) FILTER (WHERE trade_type IS NOT NULL AND trade_type NOT IN ('BUY', 'SELL')) AS failures FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'positive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'required_account_id', count(*) FILTER (WHERE account_id IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'required_ticker', count(*) FILTER (WHERE ticker IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'required_trade_type', count(*) FILTER (WHERE trade_type IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'required_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'required_price', count(*) FILTER (WHERE price IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_trades', 'required_traded_at', count(*) FILTER (WHERE traded_at IS NULL) FROM silver_trades
    UNION ALL SELECT 'silver_positions', 'required_account_id', count(*) FILTER (WHERE account_id IS NULL) FROM silver_positions
    UNION ALL SELECT 'silver_positions', 'required_ticker', count(*) FILTER (WHERE ticker IS NULL) FROM silver_positions
    UNION ALL SELECT 'silver_positions', 'required_last_updated', count(*) FILTER (WHERE last_updated IS NULL) FROM silver_positions
    UNION ALL SELECT 'silver_accounts', 'required_owner_name', count(*) FILTER (WHERE owner_name IS NULL) FROM silver_accounts
    UNION ALL SELECT 'silver_accounts', 'required_email', count(*) FILTER (WHERE email IS NULL) FROM silver_accounts
    UNION ALL SELECT 'silver_accounts', 'required_balance', count(*) FILTER (WHERE balance IS NULL) FROM silver_accounts
    UNION ALL SELECT 'silver_accounts', 'required_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM silver_accounts
)
SELECT table_name, rule, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
