-- uses: position_ledger, silver_accounts, latest_quote_board
-- Replayed open holdings marked to the newest quote.
WITH j AS (
    SELECT a.account_id, a.owner_name, a.email, p.ticker, p.shares_held, p.avg_buy_price,
           b.current_price, b.price_as_of, b.price_7day_avg,
           CAST((b.current_price - p.avg_buy_price) * 10000 AS HUGEINT) AS pn,
           CAST(p.avg_buy_price * 10000 AS HUGEINT) AS cd
    FROM position_ledger p
    JOIN silver_accounts a ON p.account_id = a.account_id
    JOIN latest_quote_board b ON p.ticker = b.ticker
    WHERE p.shares_held > 0
)
SELECT account_id, owner_name, email, ticker, shares_held, avg_buy_price, current_price,
       price_as_of, price_7day_avg,
       CAST(ROUND(shares_held * avg_buy_price, 2) AS DECIMAL(38,2)) AS total_invested,
       CAST(ROUND(shares_held * current_price, 2) AS DECIMAL(38,2)) AS market_value,
       CAST(ROUND((current_price - avg_buy_price) * shares_held, 2) AS DECIMAL(38,2)) AS unrealized_pnl,
       CASE WHEN cd <> 0 THEN CAST(CAST(sign(pn) * sign(cd) * ((2 * abs(pn) * 10000 + abs(cd)) // (2 * abs(cd)))
                                        AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS pnl_pct,
       CASE WHEN current_price > avg_buy_price THEN 'PROFIT'
            WHEN current_price < avg_buy_price THEN 'LOSS' ELSE 'BREAKEVEN' END AS position_status
FROM j
