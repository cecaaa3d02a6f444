-- Ignored trade versions whose values differ from the kept first arrival.
WITH e AS (
    SELECT * FROM bronze_trades
    WHERE _cdc_op IS NOT NULL AND _cdc_op NOT IN ('r', 'd') AND trade_id IS NOT NULL
), k AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id
                   ORDER BY _ingested_at, _kafka_partition, _kafka_offset) AS rn FROM e) WHERE rn = 1
), d AS (
    SELECT e.*, k.quantity AS kq, k.price AS kp FROM e JOIN k ON e.trade_id = k.trade_id
    WHERE e.account_id IS DISTINCT FROM k.account_id OR e.ticker IS DISTINCT FROM k.ticker
       OR e.trade_type IS DISTINCT FROM k.trade_type OR e.quantity IS DISTINCT FROM k.quantity
       OR e.price IS DISTINCT FROM k.price OR e.traded_at IS DISTINCT FROM k.traded_at
), l AS (
    SELECT trade_id, quantity AS lq, price AS lp FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_id
               ORDER BY _ingested_at DESC, _kafka_partition DESC, _kafka_offset DESC) AS rn FROM d) WHERE rn = 1
), c AS (
    SELECT trade_id, any_value(kq) AS kq, any_value(kp) AS kp, count(*) AS n
    FROM (SELECT DISTINCT * FROM d) GROUP BY trade_id
)
SELECT c.trade_id, c.kq AS kept_quantity, CAST(c.kp AS DECIMAL(18,4)) AS kept_price,
       l.lq AS last_quantity, CAST(l.lp AS DECIMAL(18,4)) AS last_price,
       CAST(c.n AS BIGINT) AS differing_versions
FROM c JOIN l ON c.trade_id = l.trade_id
