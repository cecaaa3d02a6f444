-- uses: silver_trades
-- Order flow per ticker and UTC trade date.
WITH t AS (
    SELECT *, ROUND(quantity * price, 2) AS v, CAST(traded_at AS DATE) AS d
    FROM silver_trades WHERE traded_at IS NOT NULL
)
SELECT ticker, d AS trade_date,
       CAST(count(*) AS BIGINT) AS trades,
       CAST(count(*) FILTER (WHERE trade_type = 'BUY') AS BIGINT) AS buys,
       CAST(count(*) FILTER (WHERE trade_type = 'SELL') AS BIGINT) AS sells,
       CAST(coalesce(sum(quantity) FILTER (WHERE trade_type = 'BUY'), 0) AS BIGINT) AS shares_bought,
       CAST(coalesce(sum(quantity) FILTER (WHERE trade_type = 'SELL'), 0) AS BIGINT) AS shares_sold,
       CAST(coalesce(sum(quantity) FILTER (WHERE trade_type = 'BUY'), 0)
            - coalesce(sum(quantity) FILTER (WHERE trade_type = 'SELL'), 0) AS BIGINT) AS net_shares,
       CAST(coalesce(sum(v) FILTER (WHERE trade_type IN ('BUY', 'SELL')), 0) AS DECIMAL(38,2)) AS traded_value,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM t GROUP BY ticker, d
