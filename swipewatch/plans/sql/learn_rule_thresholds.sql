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
), measured AS (
    UNPIVOT windows ON transaction_count, amount_sum, country_count, merchant_count INTO NAME metric VALUE threshold
), tried AS (
    SELECT metric, threshold, count(*) OVER falling AS flagged,
           (sum(is_fraud::INTEGER) OVER falling)::BIGINT AS true_alerts,
           sum(is_fraud::INTEGER) OVER (PARTITION BY metric) AS frauds
    FROM measured
    WHERE is_fraud IS NOT NULL
    WINDOW falling AS (PARTITION BY metric ORDER BY threshold DESC)
)
SELECT metric, threshold, flagged, true_alerts, 2 * true_alerts / (flagged + frauds) AS f1
FROM tried
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY f1 DESC, threshold DESC) = 1
