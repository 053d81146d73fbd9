-- Every delivery archived as delivered, with its UTC publish date.
SELECT message_id, topic, data, attributes, ordering_key, publish_time, received_at,
       CAST(timezone('UTC', publish_time) AS DATE) AS publish_date
FROM bus_messages
