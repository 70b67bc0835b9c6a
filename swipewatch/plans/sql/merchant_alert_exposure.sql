WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), alerting AS (
    SELECT card_key, window_start
    FROM history
    GROUP BY ALL
    HAVING count(*) >= 6 OR sum(amount) > 5000000 OR count(DISTINCT country) >= 2 OR count(DISTINCT merchant_id) >= 4
)
SELECT merchant_id, count(*) AS payments, count(alerting.card_key) AS flagged_payments,
       coalesce(sum(amount) FILTER (alerting.card_key IS NOT NULL), 0)::BIGINT AS flagged_amount,
       count(DISTINCT alerting.card_key) AS flagged_cards, count(alerting.card_key) / count(*) AS flagged_share
FROM history LEFT JOIN alerting USING (card_key, window_start)
GROUP BY merchant_id
