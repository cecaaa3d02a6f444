-- uses: silver_market_prices
-- Newest close per ticker and the exact mean close of its seven newest snapshots.
WITH ranked AS (
    SELECT ticker, close_price, fetched_at,
           row_number() OVER (PARTITION BY ticker
                              ORDER BY fetched_at DESC, _ingested_at DESC, close_price DESC) AS rn
    FROM silver_market_prices
), agg AS (
    SELECT ticker,
           max(CASE WHEN rn = 1 THEN close_price END) AS current_price,
           max(CASE WHEN rn = 1 THEN fetched_at END) AS price_as_of,
           count(*) AS n,
           CAST(sum(close_price) * 10000 AS HUGEINT) AS s
    FROM ranked WHERE rn <= 7 GROUP BY ticker
)
SELECT ticker, current_price, price_as_of, CAST(n AS BIGINT) AS snapshots_used,
       CAST(CAST(sign(s) * ((2 * abs(s) * 100000 + n) // (2 * n)) AS DECIMAL(38,0))
            * CAST('0.000000001' AS DECIMAL(10,9)) AS DECIMAL(22,9)) AS price_7day_avg
FROM agg
