WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), windows AS (
    SELECT card_key, window_start, count(*) AS transaction_count, sum(amount)::BIGINT AS amount_sum,
           count(DISTINCT country) AS country_count, count(DISTINCT merchant_id) AS merchant_count,
           list_sort(list(DISTINCT country)) AS countries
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
), alerts AS (
    SELECT card_key, strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
           strftime(tested.window_start + INTERVAL 60 SECOND, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
           unnest(alert_types) AS alert_type, transaction_count, amount_sum, countries, merchant_count
    FROM tested
)
SELECT concat_ws('|', card_key, window_start, window_end, alert_type) AS alert_id, * FROM alerts
