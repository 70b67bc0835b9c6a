WITH history AS (
    SELECT *, epoch(event_time) AS event_second
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), rules AS (
    FROM rule_settings WHERE is_enabled AND window_seconds BETWEEN 1 AND 604800
), repeated AS (
    SELECT *, unnest((SELECT list(rule_id) FROM rules)) AS rule_id FROM history
), measured AS (
    SELECT rule_id, card_key, floor(event_second / window_seconds)::BIGINT * window_seconds AS start_second,
           window_seconds, alert_type, threshold, is_inclusive,
           CASE metric
               WHEN 'transaction_count' THEN count(*)
               WHEN 'amount_sum' THEN sum(amount)::BIGINT
               WHEN 'country_count' THEN count(DISTINCT country)
               WHEN 'merchant_count' THEN count(DISTINCT merchant_id)
           END AS metric_value
    FROM repeated JOIN rules USING (rule_id)
    GROUP BY rule_id, card_key, start_second, window_seconds, alert_type, threshold, is_inclusive, metric
)
SELECT rule_id, card_key, make_timestamp(start_second * 1000000) AS window_start,
       make_timestamp((start_second + window_seconds) * 1000000) AS window_end, alert_type, metric_value
FROM measured
WHERE metric_value > threshold OR (is_inclusive AND metric_value = threshold)
