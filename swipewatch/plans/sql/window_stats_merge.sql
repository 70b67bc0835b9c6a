WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
)
SELECT card_key, date_trunc('hour', window_start) AS hour_start,
       count(*) AS transaction_count, sum(amount)::BIGINT AS amount_sum,
       list_sort(list(DISTINCT country)) AS countries, count(DISTINCT merchant_id) AS merchant_count,
       count(DISTINCT window_start) AS active_minutes,
       count(DISTINCT (arrival_time AT TIME ZONE 'UTC')::DATE) AS loads
FROM history
GROUP BY ALL
