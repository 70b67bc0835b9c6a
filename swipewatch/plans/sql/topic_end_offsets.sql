WITH positions AS (
    SELECT 'transactions.raw' AS topic, partition_id, msg_offset FROM raw_messages
    UNION ALL SELECT topic, partition_id, msg_offset FROM output_messages
    UNION ALL SELECT topic, partition_id, NULL FROM topic_partitions
)
SELECT topic, partition_id, count(msg_offset) AS messages, count(DISTINCT msg_offset) AS distinct_offsets,
       min(msg_offset) AS first_offset, coalesce(max(msg_offset) + 1, 0) AS end_offset
FROM positions
GROUP BY ALL
