-- Distinct direct messages per sender and recipient, with first and last publish times.
SELECT attributes['fromUser'] AS from_user,
       attributes['toUser'] AS to_user,
       count(DISTINCT message_id) AS messages,
       min(publish_time) AS first_time,
       max(publish_time) AS last_time
FROM bus_messages
WHERE topic = 'message'
GROUP BY 1, 2
