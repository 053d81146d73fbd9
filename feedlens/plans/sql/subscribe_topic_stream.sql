-- Each subscription receives every bus row of its topic.
SELECT s.subscription, b.message_id, b.topic, b.data, b.attributes, b.publish_time
FROM subscriptions s
JOIN bus_messages b ON b.topic = s.topic
