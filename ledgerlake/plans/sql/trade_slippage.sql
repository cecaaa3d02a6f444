-- uses: silver_trades, silver_market_prices
-- Each trade with the newest quote of its ticker at or before it.
WITH q AS (
    SELECT ticker, fetched_at, close_price,
           row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY _ingested_at DESC, close_price DESC) AS k
    FROM silver_market_prices
), j AS (
    SELECT t.*, q.close_price AS quote_price, q.fetched_at AS quote_at,
           CAST((t.price - q.close_price) * 10000 AS HUGEINT) AS gap, CAST(q.close_price * 10000 AS HUGEINT) AS base
    FROM silver_trades t
    ASOF LEFT JOIN (SELECT * FROM q WHERE k = 1) q ON t.ticker = q.ticker AND t.traded_at >= q.fetched_at
)
SELECT trade_id, account_id, ticker, trade_type, quantity, price, traded_at, quote_price, quote_at,
       CASE WHEN base <> 0 THEN
           CAST(sign(gap) * sign(base) * ((20000 * abs(gap) + abs(base)) // (2 * abs(base))) AS DECIMAL(38,0))
           * CAST('0.01' AS DECIMAL(2,2)) END::DECIMAL(38,2) AS price_gap_pct,
       CASE trade_type WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END
           * CAST(round((price - quote_price) * quantity, 2) AS DECIMAL(36,2))::DECIMAL(38,2) AS slippage
FROM j
