SELECT record_id, partition_id, msg_offset,
       lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY arrival_time, record_id) AS previous_offset,
       row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY arrival_time, record_id) > 1 AS is_reread
FROM raw_messages
QUALIFY msg_offset <= previous_offset
