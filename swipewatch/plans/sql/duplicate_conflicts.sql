WITH firsts AS (
    FROM card_payments QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, record_id) = 1
)
SELECT later.record_id, event_id, firsts.record_id AS first_record_id,
       list_sort(list_distinct([
           CASE WHEN later.amount IS DISTINCT FROM firsts.amount THEN 'amount' END,
           CASE WHEN later.card_key IS DISTINCT FROM firsts.card_key THEN 'card_key' END,
           CASE WHEN later.channel IS DISTINCT FROM firsts.channel THEN 'channel' END,
           CASE WHEN later.country IS DISTINCT FROM firsts.country THEN 'country' END,
           CASE WHEN later.currency IS DISTINCT FROM firsts.currency THEN 'currency' END,
           CASE WHEN later.customer_id IS DISTINCT FROM firsts.customer_id THEN 'customer_id' END,
           CASE WHEN later.event_time IS DISTINCT FROM firsts.event_time THEN 'event_time' END,
           CASE WHEN later.extras IS DISTINCT FROM firsts.extras THEN 'extras' END,
           CASE WHEN later.merchant_id IS DISTINCT FROM firsts.merchant_id THEN 'merchant_id' END,
           CASE WHEN later.schema_version IS DISTINCT FROM firsts.schema_version THEN 'schema_version' END,
           CASE WHEN later.status IS DISTINCT FROM firsts.status THEN 'status' END
       ])) AS changed,
       later.amount - firsts.amount AS amount_change
FROM card_payments AS later JOIN firsts USING (event_id)
WHERE len(changed) > 0
