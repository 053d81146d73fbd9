-- Deliveries per topic as stored and UTC publish minute.
SELECT topic, to_timestamp((epoch_us(publish_time) // 60000000) * 60) AS minute, count(*) AS deliveries
FROM bus_messages
GROUP BY 1, 2
