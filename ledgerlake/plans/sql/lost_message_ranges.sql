-- Each known message compared with the one before it in its topic partition.
WITH k AS (
    SELECT _kafka_topic AS topic, _kafka_partition AS p, _kafka_offset AS o, _ingested_at AS stored, NULL AS sent
    FROM bronze_trades
    UNION ALL SELECT _kafka_topic, _kafka_partition, _kafka_offset, _ingested_at, NULL FROM bronze_positions
    UNION ALL SELECT _kafka_topic, _kafka_partition, _kafka_offset, _ingested_at, NULL FROM bronze_accounts
    UNION ALL SELECT _kafka_topic, _kafka_partition, _kafka_offset, _ingested_at, NULL FROM bronze_prices
    UNION ALL SELECT topic, "partition", "offset", NULL, "timestamp" FROM topic_messages
    WHERE topic IN ('ledgerdb.public.trades', 'ledgerdb.public.positions', 'ledgerdb.public.accounts', 'market_prices')
), m AS (
    SELECT topic, p, o, timezone('UTC', coalesce(min(stored), min(sent))) AS seen FROM k GROUP BY ALL
), s AS (
    SELECT *, lag(o) OVER w AS before, lag(seen) OVER w AS seen_before FROM m
    WINDOW w AS (PARTITION BY topic, p ORDER BY o)
)
SELECT topic, p AS partition, before + 1 AS first_offset, o - 1 AS last_offset, o - before - 1 AS missing,
       seen_before, seen AS seen_after
FROM s WHERE o > before + 1
