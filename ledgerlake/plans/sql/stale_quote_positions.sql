-- uses: silver_positions, latest_quote_board
-- Open positions whose newest quote lags the market's newest quote by over 24 hours, or is missing.
WITH j AS (
    SELECT p.account_id, p.ticker, p.shares_held, b.current_price, b.price_as_of,
           CAST(floor((epoch_us((SELECT max(fetched_at) FROM silver_market_prices)) - epoch_us(b.price_as_of)) / 1000000) AS BIGINT)
               AS quote_age_seconds
    FROM silver_positions p LEFT JOIN latest_quote_board b ON p.ticker = b.ticker
)
SELECT account_id, ticker, shares_held, current_price, price_as_of, quote_age_seconds,
       CASE WHEN price_as_of IS NULL THEN 'NO_QUOTE' ELSE 'STALE' END AS status
FROM j WHERE price_as_of IS NULL OR quote_age_seconds > 86400
