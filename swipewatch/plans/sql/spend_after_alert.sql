WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), alerting AS (
    SELECT card_key, window_start
    FROM history
    GROUP BY ALL
    HAVING count(*) >= 6 OR sum(amount) > 5000000 OR count(DISTINCT country) >= 2 OR count(DISTINCT merchant_id) >= 4
), firsts AS (
    SELECT card_key, min(window_start) + INTERVAL 60 SECOND AS first_alert_end FROM alerting GROUP BY ALL
)
SELECT firsts.card_key, first_alert_end, count(history.event_id) AS later_payments,
       coalesce(sum(amount) FILTER (status = 'APPROVED'), 0)::BIGINT AS approved_amount,
       count(DISTINCT alerting.window_start) AS later_alert_windows
FROM firsts
LEFT JOIN history ON history.card_key = firsts.card_key
    AND event_time AT TIME ZONE 'UTC' >= first_alert_end
    AND event_time AT TIME ZONE 'UTC' < first_alert_end + INTERVAL 24 HOUR
LEFT JOIN alerting ON alerting.card_key = history.card_key AND alerting.window_start = history.window_start
GROUP BY ALL
