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
), lots AS (
    SELECT window_start::DATE AS sample_day, len(alert_types) > 0 AS is_alerting, card_key, window_start,
           sha256(card_key || '|' || strftime(window_start, '%Y-%m-%dT%H:%M:%SZ')) AS lot
    FROM tested
)
SELECT sample_day, is_alerting, (row_number() OVER (stratum ORDER BY lot))::INTEGER AS draw_no, card_key, window_start,
       count(*) OVER stratum / least(count(*) OVER stratum, 25) AS weight
FROM lots
WINDOW stratum AS (PARTITION BY sample_day, is_alerting)
QUALIFY draw_no <= 25
