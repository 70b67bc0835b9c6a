WITH history AS (
    SELECT *, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS window_start
    FROM card_payments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
), days AS (
    SELECT (arrival_time AT TIME ZONE 'UTC')::DATE AS arrival_day, channel, count(*) AS payments,
           list_sort(list(floor((epoch_us(arrival_time) - epoch_us(event_time)) * 0.001)::BIGINT)) AS delays,
           count(*) FILTER (arrival_time AT TIME ZONE 'UTC' >= window_start + INTERVAL 180 SECOND) AS after_close
    FROM history
    GROUP BY ALL
)
SELECT arrival_day, channel, payments, delays[(payments * 50 + 99) // 100] AS p50_ms,
       delays[(payments * 95 + 99) // 100] AS p95_ms, delays[(payments * 99 + 99) // 100] AS p99_ms, after_close
FROM days
