WITH followed AS (
    SELECT partition_id, nullif(msg_key, '') AS msg_key, msg_offset,
           lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY arrival_time, record_id) AS previous_offset
    FROM raw_messages
    UNION ALL BY NAME
    SELECT partition_id FROM topic_partitions WHERE topic = 'transactions.raw'
), unstable AS (
    SELECT msg_key FROM raw_messages WHERE msg_key <> '' GROUP BY ALL HAVING count(DISTINCT partition_id) > 1
), totals AS (
    SELECT count(DISTINCT partition_id) AS partition_count, count(msg_offset) AS messages,
           count(msg_offset) - count(msg_key) AS keyless_messages, count(DISTINCT msg_key) AS distinct_keys,
           (SELECT count(*) FROM unstable) AS unstable_keys,
           count(*) FILTER (msg_offset <= previous_offset) AS order_violations
    FROM followed
)
SELECT *, unstable_keys = 0 AND order_violations = 0 AS is_healthy FROM totals
