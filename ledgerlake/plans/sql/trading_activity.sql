-- uses: silver_trades, silver_accounts
-- Buy and sell statistics per account and ticker, exact decimals.
WITH t AS (
    SELECT *, ROUND(quantity * price, 2) AS trade_value FROM silver_trades
), g AS (
    SELECT account_id, ticker,
           count(*) AS total_trades,
           count(*) FILTER (WHERE trade_type = 'BUY') AS total_buys,
           count(*) FILTER (WHERE trade_type = 'SELL') AS total_sells,
           coalesce(sum(quantity) FILTER (WHERE trade_type = 'BUY'), 0) AS total_shares_bought,
           coalesce(sum(quantity) FILTER (WHERE trade_type = 'SELL'), 0) AS total_shares_sold,
           CAST(sum(price) FILTER (WHERE trade_type = 'BUY') * 10000 AS HUGEINT) AS bs,
           count(price) FILTER (WHERE trade_type = 'BUY') AS bn,
           CAST(sum(price) FILTER (WHERE trade_type = 'SELL') * 10000 AS HUGEINT) AS ss,
           count(price) FILTER (WHERE trade_type = 'SELL') AS sn,
           coalesce(sum(trade_value) FILTER (WHERE trade_type = 'BUY'), 0) AS total_spent,
           coalesce(sum(trade_value) FILTER (WHERE trade_type = 'SELL'), 0) AS total_received,
           min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
    FROM t GROUP BY account_id, ticker
), w AS (
    SELECT g.*, a.owner_name,
           sum(total_trades) OVER (PARTITION BY g.account_id) AS acct_total,
           rank() OVER (ORDER BY total_trades DESC) AS activity_rank
    FROM g JOIN silver_accounts a ON g.account_id = a.account_id
)
SELECT account_id, owner_name, ticker,
       CAST(total_trades AS BIGINT) AS total_trades,
       CAST(total_buys AS BIGINT) AS total_buys,
       CAST(total_sells AS BIGINT) AS total_sells,
       CAST(total_shares_bought AS BIGINT) AS total_shares_bought,
       CAST(total_shares_sold AS BIGINT) AS total_shares_sold,
       CASE WHEN bn > 0 THEN CAST(CAST(sign(bs) * ((2 * abs(bs) + bn) // (2 * bn)) AS DECIMAL(38,0))
                                  * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) END AS avg_buy_price,
       CASE WHEN sn > 0 THEN CAST(CAST(sign(ss) * ((2 * abs(ss) + sn) // (2 * sn)) AS DECIMAL(38,0))
                                  * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) END AS avg_sell_price,
       CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       CAST(total_received AS DECIMAL(38,2)) AS total_received,
       first_trade_at, last_trade_at,
       CAST(activity_rank AS INTEGER) AS activity_rank,
       CAST(CAST((2 * CAST(total_trades AS HUGEINT) * 1000 + acct_total) // (2 * acct_total) AS DECIMAL(38,0))
            * CAST('0.1' AS DECIMAL(2,1)) AS DECIMAL(38,1)) AS pct_of_account_trades
FROM w
