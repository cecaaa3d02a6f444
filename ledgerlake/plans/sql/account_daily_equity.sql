-- uses: silver_trades, silver_market_prices
-- End-of-day value per account from trades replayed with a recursive CTE.
WITH RECURSIVE t AS (
    SELECT account_id, ticker, trade_type = 'BUY' AS is_buy,
           CAST(quantity AS HUGEINT) * 10000 AS q, CAST(price * 10000 AS HUGEINT) AS p,
           CAST(traded_at AS DATE) AS day,
           row_number() OVER (PARTITION BY account_id, ticker ORDER BY traded_at, trade_id) AS n
    FROM silver_trades
    WHERE trade_type IN ('BUY', 'SELL') AND quantity > 0 AND price IS NOT NULL AND traded_at IS NOT NULL
), r AS (
    SELECT account_id, ticker, CAST(0 AS BIGINT) AS n, CAST(NULL AS DATE) AS day, false AS have,
           CAST(0 AS HUGEINT) AS s, CAST(0 AS HUGEINT) AS c
    FROM t WHERE n = 1
    UNION ALL
    SELECT r.account_id, r.ticker, t.n, t.day, t.is_buy OR r.have,
           CASE WHEN t.is_buy THEN r.s + t.q WHEN r.have THEN greatest(r.s - t.q, 0) ELSE r.s END,
           CASE WHEN NOT t.is_buy THEN r.c
                WHEN NOT r.have OR r.s = 0 THEN t.p
                ELSE (2 * (r.s * r.c + t.q * t.p) + (r.s + t.q)) // (2 * (r.s + t.q)) END
    FROM r JOIN t ON t.account_id IS NOT DISTINCT FROM r.account_id
                 AND t.ticker IS NOT DISTINCT FROM r.ticker AND t.n = r.n + 1
), daily AS (
    SELECT account_id, ticker, day, s, c FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id, ticker, day ORDER BY n DESC) AS k
        FROM r WHERE n > 0) WHERE k = 1 AND have
), closes AS (
    SELECT ticker, qday, close FROM (
        SELECT ticker, CAST(fetched_at AS DATE) AS qday, close_price AS close,
               row_number() OVER (PARTITION BY ticker, CAST(fetched_at AS DATE)
                                  ORDER BY fetched_at DESC, _ingested_at DESC, close_price DESC) AS k
        FROM silver_market_prices) WHERE k = 1
), cal AS (
    SELECT DISTINCT qday AS d FROM closes
), last_day AS (
    SELECT max(d) AS m FROM cal
), held AS (
    SELECT account_id, ticker, s, c, CAST(g AS DATE) AS d
    FROM (SELECT *, coalesce(lead(day) OVER (PARTITION BY account_id, ticker ORDER BY day) - 1,
                             (SELECT m FROM last_day)) AS until FROM daily) x,
         LATERAL unnest(generate_series(CAST(x.day AS TIMESTAMP), CAST(x.until AS TIMESTAMP), INTERVAL 1 DAY)) AS u(g)
    WHERE s > 0 AND x.day <= x.until
), marks AS (
    SELECT ticker, close, CAST(g AS DATE) AS d
    FROM (SELECT *, coalesce(lead(qday) OVER (PARTITION BY ticker ORDER BY qday) - 1,
                             (SELECT m FROM last_day)) AS until FROM closes) y,
         LATERAL unnest(generate_series(CAST(y.qday AS TIMESTAMP), CAST(y.until AS TIMESTAMP), INTERVAL 1 DAY)) AS u(g)
), v AS (
    SELECT h.account_id, h.d,
           CAST(h.s AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS sh,
           CAST(h.c AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS co, m.close
    FROM held h JOIN marks m ON h.ticker = m.ticker AND h.d = m.d
    WHERE h.d IN (SELECT d FROM cal)
)
SELECT account_id, d AS equity_date, CAST(count(*) AS BIGINT) AS positions_held,
       CAST(sum(ROUND(sh * close, 2)) AS DECIMAL(38,2)) AS market_value,
       CAST(sum(ROUND(sh * co, 2)) AS DECIMAL(38,2)) AS cost_basis,
       CAST(sum(ROUND((close - co) * sh, 2)) AS DECIMAL(38,2)) AS unrealized_pnl
FROM v GROUP BY account_id, d
