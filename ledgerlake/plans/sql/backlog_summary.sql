-- Unread broker backlog per topic and partition.
SELECT topic, "partition", CAST(min("offset") AS BIGINT) AS min_offset, CAST(max("offset") AS BIGINT) AS max_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS messages,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS read_twice,
       CAST(count(DISTINCT "offset") FILTER (WHERE value IS NULL) AS BIGINT) AS tombstones,
       timezone('UTC', min("timestamp")) AS first_timestamp,
       timezone('UTC', max("timestamp")) AS last_timestamp
FROM topic_messages GROUP BY topic, "partition"
