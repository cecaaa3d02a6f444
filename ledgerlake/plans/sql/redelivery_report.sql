-- Repeated rows and redelivered messages per bronze table (whole rows compared).
WITH t AS (
    SELECT 'trades' AS table_name, count(*) AS row_count,
           count(DISTINCT (_kafka_topic, _kafka_partition, _kafka_offset)) AS messages,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_trades)) AS distinct_rows,
           (SELECT count(*) FROM (SELECT 1 FROM bronze_trades GROUP BY _kafka_topic, _kafka_partition, _kafka_offset
                                  HAVING count(DISTINCT _ingested_at) >= 2)) AS redelivered
    FROM bronze_trades
    UNION ALL
    SELECT 'positions', count(*), count(DISTINCT (_kafka_topic, _kafka_partition, _kafka_offset)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_positions)),
           (SELECT count(*) FROM (SELECT 1 FROM bronze_positions GROUP BY _kafka_topic, _kafka_partition, _kafka_offset
                                  HAVING count(DISTINCT _ingested_at) >= 2))
    FROM bronze_positions
    UNION ALL
    SELECT 'accounts', count(*), count(DISTINCT (_kafka_topic, _kafka_partition, _kafka_offset)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_accounts)),
           (SELECT count(*) FROM (SELECT 1 FROM bronze_accounts GROUP BY _kafka_topic, _kafka_partition, _kafka_offset
                                  HAVING count(DISTINCT _ingested_at) >= 2))
    FROM bronze_accounts
    UNION ALL
    SELECT 'market_prices', count(*), count(DISTINCT (_kafka_topic, _kafka_partition, _kafka_offset)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_prices)),
           (SELECT count(*) FROM (SELECT 1 FROM bronze_prices GROUP BY _kafka_topic, _kafka_partition, _kafka_offset
                                  HAVING count(DISTINCT _ingested_at) >= 2))
    FROM bronze_prices
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(messages AS BIGINT) AS messages,
       CAST(row_count - distinct_rows AS BIGINT) AS repeated_rows,
       CAST(redelivered AS BIGINT) AS redelivered_messages,
       CAST(row_count - messages AS BIGINT) AS extra_rows
FROM t
