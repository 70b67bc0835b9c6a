WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), windows AS (
    SELECT card_key, window_start, count(*) AS transaction_count, sum(amount)::BIGINT AS amount_sum,
           count(DISTINCT country) AS country_count, count(DISTINCT merchant_id) AS merchant_count
    FROM history
    GROUP BY ALL
)
SELECT transaction_count >= 6 AS high_frequency, windows.amount_sum > 5000000 AS high_amount,
       country_count >= 2 AS multi_country, merchant_count >= 4 AS multi_merchant,
       count(*) AS window_count, count(DISTINCT card_key) AS cards, sum(windows.amount_sum)::BIGINT AS amount_sum
FROM windows
GROUP BY ALL
