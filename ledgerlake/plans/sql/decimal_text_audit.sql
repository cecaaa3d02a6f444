-- Decimal text the typed tables could not hold.
WITH v AS (
    SELECT 'trades' AS table_name, 'price' AS column_name, price AS s, 14 AS i, 4 AS f FROM bronze_trades
    UNION ALL SELECT 'positions', 'shares_held', shares_held, 14, 4 FROM bronze_positions
    UNION ALL SELECT 'positions', 'avg_buy_price', avg_buy_price, 14, 4 FROM bronze_positions
    UNION ALL SELECT 'accounts', 'balance', balance, 16, 2 FROM bronze_accounts
    UNION ALL SELECT 'market_prices', 'open_price', open_price, 14, 4 FROM bronze_prices
    UNION ALL SELECT 'market_prices', 'high_price', high_price, 14, 4 FROM bronze_prices
    UNION ALL SELECT 'market_prices', 'low_price', low_price, 14, 4 FROM bronze_prices
    UNION ALL SELECT 'market_prices', 'close_price', close_price, 14, 4 FROM bronze_prices
), c AS (
    SELECT *, regexp_full_match(s, '-?[0-9]+(\.[0-9]+)?') AS ok FROM v
)
SELECT table_name, column_name,
       CAST(count(s) AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE s IS NOT NULL AND NOT ok) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE ok AND length(regexp_extract(s, '\.([0-9]+)$', 1)) > f) AS BIGINT) AS too_precise,
       CAST(count(*) FILTER (WHERE ok AND length(ltrim(regexp_extract(s, '^-?([0-9]*)', 1), '0')) > i) AS BIGINT) AS too_large
FROM c GROUP BY 1, 2
