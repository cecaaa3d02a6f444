-- uses: portfolio_summary, trading_activity
-- Account roll-up of positions and lifetime activity, labelled and ranked.
WITH h AS (
    SELECT account_id, max(owner_name) AS owner_name, max(email) AS email,
           count(DISTINCT ticker) AS stocks_held,
           sum(total_invested) AS ti, sum(market_value) AS mv, sum(unrealized_pnl) AS up,
           max(pnl_pct) AS best, min(pnl_pct) AS worst,
           count(*) FILTER (WHERE position_status = 'PROFIT') AS pp,
           count(*) FILTER (WHERE position_status = 'LOSS') AS lp
    FROM portfolio_summary GROUP BY account_id
), l AS (
    SELECT account_id, sum(total_trades) AS lt, sum(total_spent) AS ls, sum(total_received) AS lr,
           min(first_trade_at) AS fe, max(last_trade_at) AS le
    FROM trading_activity GROUP BY account_id
), r AS (
    SELECT h.*, l.lt, l.ls, l.lr, l.fe, l.le,
           CASE WHEN ti <> 0 THEN CAST(CAST(sign(CAST(up * 100 AS HUGEINT)) * sign(CAST(ti * 100 AS HUGEINT))
                * ((2 * abs(CAST(up * 100 AS HUGEINT)) * 10000 + abs(CAST(ti * 100 AS HUGEINT)))
                   // (2 * abs(CAST(ti * 100 AS HUGEINT)))) AS DECIMAL(38,0))
                * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS ret
    FROM h LEFT JOIN l ON h.account_id = l.account_id
)
SELECT account_id, owner_name, email, CAST(stocks_held AS BIGINT) AS stocks_held,
       CAST(ti AS DECIMAL(38,2)) AS total_invested, CAST(mv AS DECIMAL(38,2)) AS total_market_value,
       CAST(up AS DECIMAL(38,2)) AS total_unrealized_pnl, ret AS portfolio_return_pct,
       best AS best_position_pnl_pct, worst AS worst_position_pnl_pct,
       CAST(pp AS BIGINT) AS profitable_positions, CAST(lp AS BIGINT) AS losing_positions,
       CAST(lt AS BIGINT) AS lifetime_trades, CAST(ls AS DECIMAL(38,2)) AS lifetime_spent,
       CAST(lr AS DECIMAL(38,2)) AS lifetime_received, fe AS first_ever_trade, le AS last_ever_trade,
       CASE WHEN ret >= 5 THEN 'STRONG GAIN' WHEN ret >= 0 THEN 'SLIGHT GAIN'
            WHEN ret >= -5 THEN 'SLIGHT LOSS' ELSE 'SIGNIFICANT LOSS' END AS performance_label,
       CAST(rank() OVER (ORDER BY ret DESC NULLS LAST) AS INTEGER) AS performance_rank
FROM r
