WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), windows AS (
    SELECT card_key, window_start, count(*) AS transaction_count, sum(amount)::BIGINT AS amount_sum,
           count(DISTINCT country) AS country_count, count(DISTINCT merchant_id) AS merchant_count
    FROM history
    GROUP BY ALL
), trials AS (
    SELECT 'HIGH_FREQUENCY' AS alert_type, 'transaction_count' AS metric, unnest([4, 6, 8, 12]) AS threshold
    UNION ALL SELECT 'HIGH_AMOUNT', 'amount_sum', unnest([2500000, 5000000, 10000000, 20000000])
    UNION ALL SELECT 'MULTI_COUNTRY', 'country_count', unnest([2, 3, 4, 5])
    UNION ALL SELECT 'MULTI_MERCHANT', 'merchant_count', unnest([3, 4, 6, 8])
), measured AS (
    UNPIVOT windows ON transaction_count, amount_sum, country_count, merchant_count INTO NAME metric VALUE reached
)
SELECT alert_type, threshold::BIGINT AS threshold, count(card_key) AS alerts, count(DISTINCT card_key) AS cards
FROM trials
LEFT JOIN measured ON measured.metric = trials.metric AND reached >= threshold + (alert_type = 'HIGH_AMOUNT')::INTEGER
GROUP BY ALL
