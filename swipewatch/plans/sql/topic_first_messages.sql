SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY arrival_time, record_id))::INTEGER AS message_no,
       record_id, msg_key, msg_value
FROM output_messages
QUALIFY message_no <= 5
