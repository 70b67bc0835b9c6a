SELECT partition_id, msg_key, msg_offset, msg_value,
       count(*) OVER (PARTITION BY partition_id, msg_key) - 1 AS superseded
FROM output_messages
WHERE topic = 'fraud.alerts' AND msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_id, msg_key ORDER BY msg_offset DESC, record_id DESC) = 1
    AND msg_value IS NOT NULL
