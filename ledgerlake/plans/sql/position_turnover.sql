-- uses: silver_trades
-- Shares replayed with a recursive CTE; a period runs from a BUY on no shares to the SELL that brings them to 0.
WITH RECURSIVE t AS (
    SELECT account_id, ticker, trade_type = 'BUY' AS is_buy, CAST(quantity AS HUGEINT) AS q, traded_at AS ts,
           row_number() OVER (PARTITION BY account_id, ticker ORDER BY traded_at, trade_id) AS n
    FROM silver_trades
    WHERE trade_type IN ('BUY', 'SELL') AND quantity > 0 AND price IS NOT NULL AND traded_at IS NOT NULL
), r AS (
    SELECT *, CAST(0 AS HUGEINT) AS before, CASE WHEN is_buy THEN q ELSE 0 END AS after FROM t WHERE n = 1
    UNION ALL
    SELECT t.*, r.after, CASE WHEN t.is_buy THEN r.after + t.q ELSE greatest(r.after - t.q, 0) END
    FROM r JOIN t ON t.account_id IS NOT DISTINCT FROM r.account_id
                 AND t.ticker IS NOT DISTINCT FROM r.ticker AND t.n = r.n + 1
), p AS (
    SELECT account_id, ticker, before = 0 AS opens, ts,
           lead(ts) OVER (PARTITION BY account_id, ticker ORDER BY n) AS closed_at
    FROM r WHERE (before = 0) <> (after = 0)
), d AS (
    SELECT *, (epoch_us(closed_at) - epoch_us(ts)) / 1000000 AS lasted FROM p WHERE opens
)
SELECT account_id, ticker, count(closed_at) AS times_flat, min(lasted) AS shortest_held_seconds,
       max(lasted) AS longest_held_seconds,
       CASE WHEN count(closed_at) > 0
            THEN CAST(sum(CAST(epoch_us(closed_at) - epoch_us(ts) AS BIGINT)) AS DOUBLE) / 1000000 / count(closed_at)
       END AS avg_held_seconds,
       max(CASE WHEN closed_at IS NULL THEN ts END) AS open_since
FROM d GROUP BY account_id, ticker
