-- uses: silver_trades, silver_positions, silver_accounts
-- Source key constraints over the silver tables.
WITH r AS (
    SELECT 'trades_pk' AS constraint_name, 'silver_trades' AS table_name,
           (SELECT count(*) FROM (SELECT trade_id FROM silver_trades WHERE trade_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'positions_pk', 'silver_positions',
           (SELECT count(*) FROM (SELECT position_id FROM silver_positions WHERE position_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'accounts_pk', 'silver_accounts',
           (SELECT count(*) FROM (SELECT account_id FROM silver_accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'accounts_email_unique', 'silver_accounts',
           (SELECT count(*) FROM (SELECT email FROM silver_accounts WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'positions_account_ticker_unique', 'silver_positions',
           (SELECT count(*) FROM (SELECT account_id, ticker FROM silver_positions
                                  WHERE account_id IS NOT NULL AND ticker IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
    UNION ALL SELECT 'trades_account_fk', 'silver_trades',
           (SELECT count(*) FROM silver_trades t WHERE t.account_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM silver_accounts a WHERE a.account_id = t.account_id))
    UNION ALL SELECT 'positions_account_fk', 'silver_positions',
           (SELECT count(*) FROM silver_positions p WHERE p.account_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM silver_accounts a WHERE a.account_id = p.account_id))
)
SELECT constraint_name, table_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
