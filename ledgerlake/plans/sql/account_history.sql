-- Dated versions: messages in order of first arrival, compared with the one before.
WITH m AS (
    SELECT account_id, owner_name, email, CAST(balance AS DECIMAL(18,2)) AS balance, _cdc_op = 'd' AS deleted,
           CAST(_ingested_at AS TIMESTAMP) AS seen, _kafka_partition AS p, _kafka_offset AS o,
           row_number() OVER (PARTITION BY _kafka_topic, _kafka_partition, _kafka_offset ORDER BY _ingested_at) AS k
    FROM bronze_accounts WHERE account_id IS NOT NULL AND _cdc_op IS NOT NULL
), n AS (
    SELECT *, coalesce(lag(deleted) OVER w, true) AS closed,
           owner_name IS NOT DISTINCT FROM lag(owner_name) OVER w AND email IS NOT DISTINCT FROM lag(email) OVER w
           AND balance IS NOT DISTINCT FROM lag(balance) OVER w AS same
    FROM m WHERE k = 1 WINDOW w AS (PARTITION BY account_id ORDER BY seen, p, o)
), t AS (
    SELECT *, lead(seen) OVER (PARTITION BY account_id ORDER BY seen, p, o) AS valid_to
    FROM n WHERE CASE WHEN deleted THEN NOT closed ELSE closed OR NOT same END
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY seen, p, o) AS version,
       owner_name, email, balance, seen AS valid_from, valid_to
FROM t WHERE NOT deleted
