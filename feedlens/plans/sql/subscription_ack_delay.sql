WITH firsts AS (
    SELECT topic, message_id, min(received_at) AS received_at FROM bus_messages GROUP BY ALL
), first_acks AS (
    SELECT subscription, message_id, min(acked_at) AS acked_at FROM subscription_acks GROUP BY ALL
), delays AS (
    SELECT s.subscription, CAST(f.received_at AT TIME ZONE 'UTC' AS DATE) AS day,
           (epoch_us(a.acked_at) - epoch_us(f.received_at)) / 1e6 AS delay
    FROM subscriptions s JOIN firsts f USING (topic) LEFT JOIN first_acks a USING (subscription, message_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subscription, day ORDER BY delay NULLS LAST) AS place,
           count(delay) OVER (PARTITION BY subscription, day) AS n
    FROM delays
)
SELECT subscription, day, count(*) AS messages, count(delay) AS acked,
       min(delay) FILTER (place * 100 >= 50 * n) AS median_seconds,
       min(delay) FILTER (place * 100 >= 99 * n) AS p99_seconds,
       max(delay) AS max_seconds
FROM ranked GROUP BY subscription, day
