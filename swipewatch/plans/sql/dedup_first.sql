SELECT event_id, record_id, card_key, event_time AT TIME ZONE 'UTC' AS event_time, amount, status, extras,
       count(*) OVER (PARTITION BY event_id) - 1 AS dropped_copies
FROM card_payments
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
