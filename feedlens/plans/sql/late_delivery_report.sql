-- Deliveries, late deliveries (over 60 s) and the longest delay per topic and UTC publish day.
SELECT topic,
       CAST(timezone('UTC', publish_time) AS DATE) AS day,
       count(*) AS deliveries,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(publish_time) > 60000000) AS late,
       max((epoch_us(received_at) - epoch_us(publish_time)) / 1e6) AS max_delay_seconds
FROM bus_messages
GROUP BY 1, 2
