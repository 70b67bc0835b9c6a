WITH followed AS (
    SELECT partition_id, nullif(msg_key, '') AS msg_key, msg_offset,
           lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY arrival_time, record_id) AS previous_offset
    FROM raw_messages
    UNION ALL BY NAME
    SELECT partition_id FROM topic_partitions WHERE topic = 'transactions.raw'
)
SELECT partition_id, count(msg_offset) AS messages,
       100.0::DOUBLE * count(msg_offset) / greatest(sum(count(msg_offset)) OVER (), 1) AS share_pct,
       count(DISTINCT msg_key) AS distinct_keys,
       count(*) FILTER (msg_offset <= previous_offset) AS order_violations
FROM followed
GROUP BY partition_id
ORDER BY partition_id
