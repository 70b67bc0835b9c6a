WITH history AS (
    SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time)
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
)
SELECT card_key, event_id, event_time, country,
       lag(event_id) OVER card AS previous_event_id, lag(country) OVER card AS previous_country,
       date_diff('second', lag(event_time) OVER card, event_time) AS gap_seconds,
       date_trunc('minute', lag(event_time) OVER card) = date_trunc('minute', event_time) AS same_window
FROM history
WHERE channel IN ('POS', 'ATM')
WINDOW card AS (PARTITION BY card_key ORDER BY event_time, record_id)
QUALIFY country <> previous_country AND gap_seconds <= 3600
