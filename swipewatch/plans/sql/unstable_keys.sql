WITH placed AS (
    SELECT msg_key, partition_id, count(*) AS sent FROM raw_messages WHERE msg_key <> '' GROUP BY ALL
)
SELECT msg_key, list(partition_id ORDER BY partition_id) AS partition_ids, sum(sent)::BIGINT AS messages,
       first(partition_id ORDER BY sent DESC, partition_id) AS main_partition,
       (sum(sent) - max(sent))::BIGINT AS stray_messages
FROM placed
GROUP BY msg_key
HAVING count(*) > 1
