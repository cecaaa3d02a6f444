-- Latest ingested live version per account.
SELECT account_id, owner_name, email,
       CAST(balance AS DECIMAL(18,2)) AS balance,
       make_timestamp(created_at) AS created_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY account_id
        ORDER BY _ingested_at DESC, _kafka_partition DESC, _kafka_offset DESC) AS rn
    FROM bronze_accounts
    WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'd' AND account_id IS NOT NULL
) WHERE rn = 1
