-- Open positions from change envelopes: latest live image per (account, ticker).
WITH a AS (
    SELECT "after".*, ts_ms FROM position_changes
    WHERE op IN ('r', 'c', 'u') AND "after" IS NOT NULL
      AND "after".position_id IS NOT NULL AND "after".shares_held IS NOT NULL
), l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, ticker
                   ORDER BY last_updated DESC NULLS LAST, ts_ms DESC) AS rn FROM a) WHERE rn = 1
)
SELECT position_id, account_id, ticker, CAST(shares_held AS DECIMAL(18,4)) AS shares_held,
       CAST(avg_buy_price AS DECIMAL(18,4)) AS avg_buy_price, make_timestamp(last_updated) AS last_updated
FROM l WHERE CAST(shares_held AS DECIMAL(18,4)) > 0
