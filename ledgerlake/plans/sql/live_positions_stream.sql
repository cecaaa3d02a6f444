-- uses: silver_trades
-- With the whole table in one batch the live holdings equal one replay of all trades.
WITH RECURSIVE t AS (
    SELECT account_id, ticker, trade_type = 'BUY' AS is_buy,
           CAST(quantity AS HUGEINT) * 10000 AS q, CAST(price * 10000 AS HUGEINT) AS p,
           traded_at AS ts,
           row_number() OVER (PARTITION BY account_id, ticker ORDER BY traded_at, trade_id) AS n
    FROM silver_trades
    WHERE trade_type IN ('BUY', 'SELL') AND quantity > 0 AND price IS NOT NULL AND traded_at IS NOT NULL
), r AS (
    SELECT account_id, ticker, CAST(0 AS BIGINT) AS n, false AS have, CAST(0 AS HUGEINT) AS s,
           CAST(0 AS HUGEINT) AS c, CAST(NULL AS TIMESTAMP) AS last
    FROM t WHERE n = 1
    UNION ALL
    SELECT r.account_id, r.ticker, t.n,
           t.is_buy OR r.have,
           CASE WHEN t.is_buy THEN r.s + t.q WHEN r.have THEN greatest(r.s - t.q, 0) ELSE r.s END,
           CASE WHEN NOT t.is_buy THEN r.c
                WHEN NOT r.have THEN t.p
                ELSE (2 * (r.s * r.c + t.q * t.p) + (r.s + t.q)) // (2 * (r.s + t.q)) END,
           CASE WHEN t.is_buy OR r.have THEN t.ts ELSE r.last END
    FROM r JOIN t ON t.account_id IS NOT DISTINCT FROM r.account_id
                 AND t.ticker IS NOT DISTINCT FROM r.ticker AND t.n = r.n + 1
), f AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, ticker ORDER BY n DESC) AS k FROM r)
    WHERE k = 1 AND have
)
SELECT account_id, ticker,
       CAST(CAST(s AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) AS shares_held,
       CAST(CAST(c AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) AS avg_buy_price,
       last AS last_updated
FROM f
