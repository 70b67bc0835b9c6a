WITH timed AS (
    SELECT *, arrival_time AT TIME ZONE 'UTC' AS arrival,
           date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start,
           window_start + INTERVAL 60 SECOND AS window_end
    FROM card_payments
)
SELECT card_key, window_start, window_end, count(*) AS transaction_count, sum(amount)::BIGINT AS amount_sum,
       list_sort(list(DISTINCT country)) AS countries, count(DISTINCT merchant_id) AS merchant_count,
       count(*) FILTER (arrival >= window_end) AS late_count
FROM timed
WHERE arrival < window_end + INTERVAL 120 SECOND
GROUP BY ALL
