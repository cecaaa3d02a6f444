-- uses: silver_positions, position_ledger
-- Captured open positions against replayed open holdings, keys compared null-safely.
WITH l AS (SELECT * FROM position_ledger WHERE shares_held > 0)
SELECT coalesce(c.account_id, l.account_id) AS account_id,
       CASE WHEN c.account_id IS NOT NULL OR c.ticker IS NOT NULL OR c.shares_held IS NOT NULL
            THEN c.ticker ELSE l.ticker END AS ticker,
       c.shares_held AS captured_shares, c.avg_buy_price AS captured_cost,
       l.shares_held AS ledger_shares, l.avg_buy_price AS ledger_cost,
       CASE WHEN c.shares_held IS NULL THEN 'LEDGER_ONLY'
            WHEN l.shares_held IS NULL THEN 'CAPTURED_ONLY'
            WHEN c.shares_held <> l.shares_held THEN 'SHARES_DIFFER'
            WHEN c.avg_buy_price IS DISTINCT FROM l.avg_buy_price THEN 'COST_DIFFER'
            ELSE 'MATCH' END AS status
FROM silver_positions c
FULL OUTER JOIN l ON c.account_id IS NOT DISTINCT FROM l.account_id AND c.ticker IS NOT DISTINCT FROM l.ticker
