-- uses: silver_trades
-- Holdings replayed with a recursive CTE (amounts in 0.0001 units); s and c are the holding before trade n.
WITH RECURSIVE t AS (
    SELECT trade_id, account_id, ticker, trade_type = 'BUY' AS is_buy,
           CAST(quantity AS HUGEINT) * 10000 AS q, CAST(price * 10000 AS HUGEINT) AS p, price, traded_at AS ts,
           row_number() OVER (PARTITION BY account_id, ticker ORDER BY traded_at, trade_id) AS n
    FROM silver_trades
    WHERE trade_type IN ('BUY', 'SELL') AND quantity > 0 AND price IS NOT NULL AND traded_at IS NOT NULL
), r AS (
    SELECT *, CAST(0 AS HUGEINT) AS s, CAST(0 AS HUGEINT) AS c FROM t WHERE n = 1
    UNION ALL
    SELECT t.*,
           CASE WHEN r.is_buy THEN r.s + r.q ELSE greatest(r.s - r.q, 0) END,
           CASE WHEN r.is_buy THEN (2 * (r.s * r.c + r.q * r.p) + (r.s + r.q)) // (2 * (r.s + r.q)) ELSE r.c END
    FROM r JOIN t ON t.account_id IS NOT DISTINCT FROM r.account_id
                 AND t.ticker IS NOT DISTINCT FROM r.ticker AND t.n = r.n + 1
), sale AS (
    SELECT *, CAST(CAST(least(s, q) AS DECIMAL(20,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) AS sold,
           CAST(CAST(c AS DECIMAL(20,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) AS cost
    FROM r WHERE NOT is_buy AND s > 0
)
SELECT trade_id, account_id, ticker, ts AS sold_at, sold AS shares_sold,
       CAST(CAST(q - least(s, q) AS DECIMAL(20,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) AS shares_uncovered,
       price AS sale_price, cost AS avg_buy_price,
       CAST(round(sold * price, 2) AS DECIMAL(38,2)) AS proceeds,
       CAST(round(sold * cost, 2) AS DECIMAL(38,2)) AS cost_basis,
       CAST(round((price - cost) * sold, 2) AS DECIMAL(38,2)) AS realized_pnl
FROM sale
