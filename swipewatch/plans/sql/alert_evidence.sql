WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), windows AS (
    SELECT card_key, window_start, count(*) AS transaction_count, sum(amount)::BIGINT AS amount_sum,
           count(DISTINCT country) AS country_count, count(DISTINCT merchant_id) AS merchant_count
    FROM history
    GROUP BY ALL
), tested AS (
    SELECT *,
           list_sort(list_distinct([
               CASE WHEN transaction_count >= 6 THEN 'HIGH_FREQUENCY' END,
               CASE WHEN amount_sum > 5000000 THEN 'HIGH_AMOUNT' END,
               CASE WHEN country_count >= 2 THEN 'MULTI_COUNTRY' END,
               CASE WHEN merchant_count >= 4 THEN 'MULTI_MERCHANT' END
           ])) AS alert_types
    FROM windows
)
SELECT event_id, card_key, window_start, alert_types, row_number() OVER so_far AS payment_no,
       merchant_id, country, amount, (sum(amount) OVER so_far)::BIGINT AS running_amount
FROM history JOIN tested USING (card_key, window_start)
WHERE len(alert_types) > 0
WINDOW so_far AS (PARTITION BY card_key, window_start ORDER BY event_time, record_id)
