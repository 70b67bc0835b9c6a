WITH placed AS (
    SELECT msg_key, partition_id, count(*) AS sent FROM raw_messages WHERE msg_key <> '' GROUP BY ALL
), cards AS (
    SELECT msg_key, sum(sent)::BIGINT AS messages, max(sent) AS at_home,
           first(partition_id ORDER BY sent DESC, partition_id) AS main_partition
    FROM placed
    GROUP BY msg_key
)
SELECT (row_number() OVER (ORDER BY messages DESC, msg_key))::INTEGER AS hot_rank, msg_key, messages,
       messages / (SELECT count(*) FROM raw_messages) AS topic_share, main_partition,
       at_home / (SELECT count(*) FROM raw_messages WHERE partition_id = main_partition) AS partition_share
FROM cards
ORDER BY hot_rank
LIMIT 20
