-- uses: trading_activity
-- Lifetime totals per account that traded.
SELECT account_id, max(owner_name) AS owner_name,
       CAST(count(*) AS BIGINT) AS tickers_traded,
       CAST(sum(total_trades) AS BIGINT) AS lifetime_trades,
       CAST(sum(total_buys) AS BIGINT) AS lifetime_buys,
       CAST(sum(total_sells) AS BIGINT) AS lifetime_sells,
       CAST(sum(total_spent) AS DECIMAL(38,2)) AS lifetime_spent,
       CAST(sum(total_received) AS DECIMAL(38,2)) AS lifetime_received,
       min(first_trade_at) AS first_ever_trade, max(last_trade_at) AS last_ever_trade
FROM trading_activity GROUP BY account_id
