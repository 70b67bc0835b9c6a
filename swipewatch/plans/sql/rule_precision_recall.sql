WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), labels AS (
    SELECT event_id, is_fraud
    FROM payment_verdicts
    WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY decided_at DESC, verdict_id DESC) = 1
), windows AS (
    SELECT card_key, window_start, count(*) AS transaction_count, sum(amount)::BIGINT AS amount_sum,
           count(DISTINCT country) AS country_count, count(DISTINCT merchant_id) AS merchant_count,
           bool_or(is_fraud) AS is_fraud
    FROM history LEFT JOIN labels USING (event_id)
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
), rules AS (
    SELECT unnest(['HIGH_FREQUENCY', 'HIGH_AMOUNT', 'MULTI_COUNTRY', 'MULTI_MERCHANT', 'ANY']) AS alert_type
), fired AS (
    SELECT unnest(list_append(alert_types, 'ANY')) AS alert_type, is_fraud FROM tested WHERE len(alert_types) > 0
), counts AS (
    SELECT alert_type, count(*) FILTER (is_fraud) AS true_alerts, count(*) FILTER (NOT is_fraud) AS false_alerts,
           (SELECT count(*) FROM windows WHERE windows.is_fraud) - count(*) FILTER (is_fraud) AS missed
    FROM rules LEFT JOIN fired USING (alert_type)
    GROUP BY alert_type
)
SELECT *, true_alerts / nullif(true_alerts + false_alerts, 0) AS precision_rate,
       true_alerts / nullif(true_alerts + missed, 0) AS recall_rate
FROM counts
