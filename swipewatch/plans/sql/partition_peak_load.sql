WITH timed AS (
    SELECT partition_id, msg_key, date_trunc('minute', arrival_time AT TIME ZONE 'UTC') AS peak_minute
    FROM raw_messages
), peaks AS (
    SELECT partition_id, peak_minute::DATE AS arrival_day, peak_minute, count(*) AS peak_messages,
           (sum(count(*)) OVER (PARTITION BY partition_id, peak_minute::DATE))::BIGINT AS messages
    FROM timed
    GROUP BY partition_id, peak_minute
    QUALIFY row_number() OVER (PARTITION BY partition_id, peak_minute::DATE ORDER BY count(*) DESC, peak_minute) = 1
), top_keys AS (
    SELECT partition_id, peak_minute, msg_key AS top_key, count(*) AS sent
    FROM timed
    WHERE msg_key <> ''
    GROUP BY partition_id, peak_minute, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_id, peak_minute ORDER BY count(*) DESC, msg_key) = 1
)
SELECT partition_id, arrival_day, messages, peak_minute, peak_messages, top_key, coalesce(sent, 0) AS top_key_messages
FROM peaks LEFT JOIN top_keys USING (partition_id, peak_minute)
