-- uses: silver_trades, silver_market_prices
-- Holdings replayed with a recursive CTE (amounts in 0.0001 units); s and c are the holding before trade n.
WITH RECURSIVE t AS (
    SELECT account_id, ticker, trade_type = 'BUY' AS is_buy,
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
), e AS (
    SELECT *, date_trunc('month', ts) AS m, CASE WHEN is_buy THEN q ELSE 0 END AS bought,
           CASE WHEN is_buy THEN 0 ELSE least(s, q) END AS sold,
           CASE WHEN is_buy THEN (2 * (s * c + q * p) + (s + q)) // (2 * (s + q)) ELSE c END AS cost,
           CAST(CAST(c AS DECIMAL(20,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) AS paid
    FROM r
), g AS (
    SELECT account_id, ticker, m, arg_min(s, n) AS opening, sum(bought) AS bought, sum(sold) AS sold,
           arg_max(s + bought - sold, n) AS closing, arg_max(cost, n) AS cost,
           sum(round((price - paid) * CAST(sold // 10000 AS DECIMAL(18,4)), 2)) AS pnl
    FROM e GROUP BY account_id, ticker, m
), months AS (
    SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM e
), h AS (
    SELECT months.month, g.*, months.month = g.m AS traded
    FROM (SELECT *, lead(m) OVER (PARTITION BY account_id, ticker ORDER BY m) AS next_m FROM g) g
    JOIN months ON months.month >= g.m AND (next_m IS NULL OR months.month < next_m)
), q AS (
    SELECT month, ticker, close_price FROM months JOIN silver_market_prices ON fetched_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, ticker
                               ORDER BY fetched_at DESC, _ingested_at DESC, close_price DESC) = 1
), o AS (
    SELECT account_id, month, ticker, CASE WHEN traded THEN opening ELSE closing END AS opening,
           CASE WHEN traded THEN bought ELSE 0 END AS bought, CASE WHEN traded THEN sold ELSE 0 END AS sold,
           closing, cost, CASE WHEN traded THEN pnl ELSE 0 END AS pnl
    FROM h
)
SELECT account_id, CAST(o.month AS DATE) AS month, o.ticker,
       CAST(opening // 10000 AS DECIMAL(18,4)) AS opening_shares,
       CAST(bought // 10000 AS DECIMAL(18,4)) AS shares_bought, CAST(sold // 10000 AS DECIMAL(18,4)) AS shares_sold,
       CAST(closing // 10000 AS DECIMAL(18,4)) AS closing_shares,
       CAST(CAST(cost AS DECIMAL(20,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) AS avg_buy_price,
       CAST(pnl AS DECIMAL(38,2)) AS realized_pnl, close_price AS closing_price,
       CAST(round(CAST(closing // 10000 AS DECIMAL(18,4)) * close_price, 2) AS DECIMAL(38,2)) AS closing_value
FROM o LEFT JOIN q ON q.month = o.month AND q.ticker = o.ticker
WHERE opening > 0 OR bought > 0 OR sold > 0
