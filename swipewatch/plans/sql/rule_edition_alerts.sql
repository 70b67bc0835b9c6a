WITH history AS (
    SELECT *, epoch(event_time) AS event_second
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), settings AS (
    SELECT *, (SELECT min(effective_at) FROM rule_editions WHERE effective_at > own.effective_at) AS replaced_at
    FROM rule_editions own
    QUALIFY row_number() OVER (PARTITION BY effective_at, rule_id ORDER BY setting_id DESC) = 1
), rules AS (
    FROM settings WHERE is_enabled AND window_seconds BETWEEN 1 AND 604800
), repeated AS (
    SELECT *, unnest((SELECT list(setting_id) FROM rules)) AS setting_id FROM history
), measured AS (
    SELECT effective_at, replaced_at, rule_id, card_key, window_seconds, alert_type, threshold, is_inclusive,
           floor(event_second / window_seconds)::BIGINT * window_seconds + window_seconds AS end_second,
           CASE any_value(metric)
               WHEN 'transaction_count' THEN count(*)
               WHEN 'amount_sum' THEN sum(amount)::BIGINT
               WHEN 'country_count' THEN count(DISTINCT country)
               WHEN 'merchant_count' THEN count(DISTINCT merchant_id)
           END AS metric_value
    FROM repeated JOIN rules USING (setting_id)
    GROUP BY ALL
)
SELECT rule_id, card_key, make_timestamp((end_second - window_seconds) * 1000000) AS window_start,
       make_timestamp(end_second * 1000000) AS window_end, alert_type, metric_value, threshold,
       effective_at::TIMESTAMP AS effective_at
FROM measured
WHERE (metric_value > threshold OR (is_inclusive AND metric_value = threshold))
  AND epoch(effective_at) < end_second AND coalesce(end_second <= epoch(replaced_at), true)
