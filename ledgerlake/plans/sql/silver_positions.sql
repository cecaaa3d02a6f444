-- Latest live version per (account, ticker) by event time, open ones only.
SELECT position_id, account_id, ticker,
       CAST(shares_held AS DECIMAL(18,4)) AS shares_held,
       CAST(avg_buy_price AS DECIMAL(18,4)) AS avg_buy_price,
       make_timestamp(last_updated) AS last_updated,
       timezone('UTC', _ingested_at) AS _ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY account_id, ticker
        ORDER BY last_updated DESC NULLS LAST, _ingested_at DESC,
                 _kafka_partition DESC, _kafka_offset DESC) AS rn
    FROM bronze_positions
    WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'd'
      AND position_id IS NOT NULL AND shares_held IS NOT NULL
) WHERE rn = 1 AND CAST(shares_held AS DECIMAL(18,4)) > 0
