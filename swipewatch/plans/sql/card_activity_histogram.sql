WITH cards AS (
    SELECT count(*) AS sent, 1::BIGINT << floor(log2(count(*) + 0.5))::INTEGER AS class_floor
    FROM raw_messages
    WHERE msg_key <> ''
    GROUP BY msg_key
)
SELECT class_floor, count(*) AS cards, sum(sent)::BIGINT AS messages,
       sum(sum(sent)) OVER (ORDER BY class_floor DESC) / sum(sum(sent)) OVER () AS share_at_or_above
FROM cards
GROUP BY class_floor
