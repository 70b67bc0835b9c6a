WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
)
SELECT card_key, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*) AS transaction_count, sum(amount)::BIGINT AS amount_sum,
       list_sort(list(DISTINCT country)) AS countries, count(DISTINCT merchant_id) AS merchant_count
FROM history
GROUP BY ALL
