-- Typed quote snapshots with ticker, close and time present.
SELECT ticker,
       CAST(open_price AS DECIMAL(18,4)) AS open_price,
       CAST(high_price AS DECIMAL(18,4)) AS high_price,
       CAST(low_price AS DECIMAL(18,4)) AS low_price,
       CAST(close_price AS DECIMAL(18,4)) AS close_price,
       volume,
       timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ)) AS fetched_at,
       timezone('UTC', _ingested_at) AS _ingested_at
FROM bronze_prices
WHERE ticker IS NOT NULL AND close_price IS NOT NULL AND fetched_at IS NOT NULL
