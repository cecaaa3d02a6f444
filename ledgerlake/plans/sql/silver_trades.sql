-- First live arrival of each trade, typed.
SELECT trade_id, account_id, ticker, trade_type, quantity,
       CAST(price AS DECIMAL(18,4)) AS price,
       make_timestamp(traded_at) AS traded_at,
       timezone('UTC', _ingested_at) AS _ingested_at,
       _cdc_op
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY trade_id
        ORDER BY _ingested_at, _kafka_partition, _kafka_offset) AS rn
    FROM bronze_trades
    WHERE _cdc_op IS NOT NULL AND _cdc_op NOT IN ('r', 'd') AND trade_id IS NOT NULL
) WHERE rn = 1
