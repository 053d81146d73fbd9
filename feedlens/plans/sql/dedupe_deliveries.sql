-- The earliest delivery of every (topic, message_id).
SELECT message_id, topic, data, attributes, ordering_key, publish_time, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, message_id ORDER BY received_at) AS n
  FROM bus_messages
)
WHERE n = 1
