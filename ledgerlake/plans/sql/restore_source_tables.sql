-- The last message of each key, checked against the source's rules in order.
WITH a AS (
    SELECT *, CASE WHEN _cdc_op <> 'd' AND (owner_name IS NULL OR email IS NULL OR balance IS NULL OR created_at IS NULL)
                   THEN 'required' END AS own
    FROM (SELECT * FROM bronze_accounts WHERE _cdc_op IS NOT NULL AND account_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY _kafka_topic, _kafka_partition, _kafka_offset ORDER BY _ingested_at) = 1)
    QUALIFY row_number() OVER (PARTITION BY account_id
                               ORDER BY _ingested_at DESC, _kafka_partition DESC, _kafka_offset DESC) = 1
), a2 AS (
    SELECT *, CASE WHEN own IS NOT NULL OR _cdc_op = 'd' THEN own
                   WHEN account_id > min(account_id) FILTER (own IS NULL AND _cdc_op <> 'd') OVER (PARTITION BY email)
                   THEN 'duplicate' END AS rule
    FROM a
), good AS (
    SELECT account_id FROM a2 WHERE rule IS NULL AND _cdc_op <> 'd'
), t AS (
    SELECT *, CASE WHEN _cdc_op = 'd' THEN NULL
                   WHEN account_id IS NULL OR ticker IS NULL OR trade_type IS NULL OR quantity IS NULL
                        OR price IS NULL OR traded_at IS NULL THEN 'required'
                   WHEN trade_type NOT IN ('BUY', 'SELL') OR quantity <= 0 THEN 'invalid'
                   WHEN account_id NOT IN (SELECT account_id FROM good) THEN 'no_account' END AS rule
    FROM (SELECT * FROM bronze_trades WHERE _cdc_op IS NOT NULL AND trade_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY _kafka_topic, _kafka_partition, _kafka_offset ORDER BY _ingested_at) = 1)
    QUALIFY row_number() OVER (PARTITION BY trade_id
                               ORDER BY _ingested_at DESC, _kafka_partition DESC, _kafka_offset DESC) = 1
), p AS (
    SELECT *, CASE WHEN _cdc_op <> 'd' AND (account_id IS NULL OR ticker IS NULL OR shares_held IS NULL
                                            OR last_updated IS NULL) THEN 'required' END AS own
    FROM (SELECT * FROM bronze_positions WHERE _cdc_op IS NOT NULL AND position_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY _kafka_topic, _kafka_partition, _kafka_offset ORDER BY _ingested_at) = 1)
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY last_updated DESC NULLS LAST, _ingested_at DESC,
                                                                 _kafka_partition DESC, _kafka_offset DESC) = 1
), p2 AS (
    SELECT *, CASE WHEN own IS NOT NULL OR _cdc_op = 'd' THEN own
                   WHEN position_id > min(position_id) FILTER (own IS NULL AND _cdc_op <> 'd')
                                      OVER (PARTITION BY account_id, ticker) THEN 'duplicate'
                   WHEN account_id NOT IN (SELECT account_id FROM good) THEN 'no_account' END AS rule
    FROM p
), r AS (
    SELECT 'accounts' AS table_name, account_id AS row_id, _cdc_op, rule, _kafka_partition, _kafka_offset FROM a2
    UNION ALL SELECT 'trades', trade_id, _cdc_op, rule, _kafka_partition, _kafka_offset FROM t
    UNION ALL SELECT 'positions', position_id, _cdc_op, rule, _kafka_partition, _kafka_offset FROM p2
)
SELECT table_name, row_id,
       CASE WHEN _cdc_op = 'd' THEN 'deleted' WHEN rule IS NOT NULL THEN 'rejected' ELSE 'restored' END AS status,
       rule AS broken_rule, _kafka_partition AS kafka_partition, _kafka_offset AS kafka_offset
FROM r
